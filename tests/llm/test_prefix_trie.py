"""The prefix trie against one built turn by turn, over invented conversations."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from loanrecon.llm import prefix_trie


def brute_force(rows):
    """Nodes of the trie as ``(conv_id, depth, parent, n_convs, n_children, n_leaves, saved, ends)``."""
    turns = {}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items() if c is not None}
    members = {}
    for c, ts in turns.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(c)
    kids = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}

    def total(p, value):
        return value(p) + sum(total(q, value) for q in kids[p])

    found = []
    for p, convs in members.items():
        ends = sorted(c for c in convs if len(turns[c]) == len(p))
        found.append((
            min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), len(kids[p]), total(p, lambda q: int(not kids[q])),
            total(p, lambda q: (len(members[q]) - 1) * len(q[-1][1].encode()) if q else 0),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None,
        ))
    return sorted(found, key=str)


def spark_trie(conversations):
    ids = conversations.select("conv_id").distinct()
    prefixes = prefix_trie.named_prefixes(prefix_trie.numbered_turns(conversations), ids)
    found = prefix_trie.prefix_trie(prefixes).join(prefix_trie.ending_digests(prefixes), "node", "left").drop("node")
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_brute_force(spark, seed):
    """Made-up chat turns: few different texts, so that many openings are shared; one long conversation and its copy."""
    draw = random.Random(seed)
    rows = []
    for conv in [*range(60), 5000, 70000]:
        length = 45 if conv in (7, 8) else draw.randrange(1, 7)
        for turn in range(length):
            text = f"é{turn}" if conv in (7, 8) else draw.choice(["yes", "no", "", None])
            rows.append((conv, draw.choice([turn, turn, None]), draw.choice(["user", None]), text))
    rows += [(None, 1, "user", "lost"), rows[0], rows[0]]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert spark_trie(conversations.withColumn("node", F.lit("clash")).repartition(5)) == brute_force(rows)


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert spark_trie(empty) == []


def test_members_without_turns_stand_at_the_root(spark):
    turns = prefix_trie.numbered_turns(spark.createDataFrame([(3, 1, "user", "hi")], "conv_id long, turn long, role string, text string"))
    prefixes = prefix_trie.named_prefixes(turns, spark.createDataFrame([(2,), (3,)], "id long"))
    nodes = {(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in prefix_trie.prefix_trie(prefixes).collect()}
    assert nodes == {(2, 0, 2, 1), (3, 1, 1, 1)}
