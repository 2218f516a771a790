"""Prefix trie of conversations: which openings they share, and what storing each opening once saves.

The trie is built by cutting every conversation at half its depth, then both
halves at half theirs, down to single turns; ranges of one length are handled
together, for all conversations in parallel. On the way up each cut learns a
digest of the turns on either side. On the way down the prefix that ends at a
cut gets its name from the name of the prefix before the range and the digest
of the upper half, and the lower half is named below it. Equal names are one
node. Totals travel the other way over the same cuts: the total of a lower half
is grafted onto every turn of the upper one.

A conversation may be of any length: all keys hold a range of turns besides the
conversation, so a very long one is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut

#: Digits of a row number that hold its place in its partition.
PLACE_BITS = 33
#: Digits of an id that are joined in one piece before ids are hashed.
PIECE_BITS = 12


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, step, n_bytes)``: every turn's place from 1, its content's digest, its text's UTF-8 bytes.

    Turns are ordered by ``turn``, null first; equal ones by role and text. A null
    role or text counts as empty, rows without ``conv_id`` are left out, repeated
    rows are turns of their own, and other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 32).alias("opening"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("step"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row"),
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "opening", "step", "row"]
    placed = cut(cut(slim).orderBy(*order).select("conv_id", "step", "n_bytes", F.monotonically_increasing_id().alias("at")))
    placed = placed.withColumn("part", F.shiftright("at", PLACE_BITS))
    # A conversation has one row here for each partition of the sorted turns that it reaches into.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    depth = F.col("at") - F.col("first") + F.col("before") + 1
    return placed.join(parts, ["conv_id", "part"]).select("conv_id", depth.alias("depth"), "step", "n_bytes")


def named_prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, n_bytes)``: the trie's node for every prefix of every conversation.

    ``turns`` are numbered from 1 without gaps, as by ``numbered_turns``. The ids in
    the first column of ``members`` also get the root, of depth 0, when they have no turns.
    """
    id_of = members.columns[0]
    roots = members.select(F.col(id_of).alias("conv_id")).where("conv_id is not null").distinct()
    zero = F.lit(0).cast("long")
    steps = turns.select("conv_id", "depth", F.xxhash64("depth", "step").alias("a"), F.xxhash64("step", "depth").alias("b"), "n_bytes")
    steps = cut(steps.union(roots.select("conv_id", *[zero] * 4)))
    before = _carried(steps, ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    name = lambda a, b: F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0"))
    full = [F.col(c).bitwiseXOR(F.col(f"carried_{c}")) for c in "ab"]
    return before.select(
        "conv_id", "depth", name(*full).alias("node"),
        F.when(F.col("depth") > 0, name(F.col("carried_a"), F.col("carried_b"))).alias("parent"), "n_bytes",
    )


def prefix_trie(prefixes: DataFrame) -> DataFrame:
    """One row per node of ``named_prefixes``.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``n_convs``
    their number, and ``parent_conv_id`` the parent's smallest (null for the root).
    ``n_leaves`` counts the childless nodes of the subtree. ``saved_bytes`` is what the
    subtree saves by holding each node's last text once. Without rows there is no node.
    """
    prefixes = cut(prefixes)
    nodes = cut(
        prefixes.groupBy("depth", "node", "parent")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = cut(nodes.join(children, "node", "left").join(parents, "parent", "left").na.fill(0, ["n_children"]))
    # Every node's own share is entered once, on the path of its smallest member.
    own = nodes.select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf")
    )
    entered = cut(prefixes.select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left").na.fill(0, ["saved", "leaf"]))
    below = _carried(entered, ["saved", "leaf"], F.sum, lambda x, y: x + y, upward=True)
    total = lambda c: F.sum(F.col(c) + F.col(f"carried_{c}"))
    totals = below.groupBy("node").agg(total("leaf").alias("n_leaves"), total("saved").alias("saved_bytes"))
    return nodes.join(totals, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )


def _carried(rows: DataFrame, columns: list[str], total: Callable, merge: Callable[[Column, Column], Column], upward: bool = False) -> DataFrame:
    """``rows`` with ``carried_<column>``: the merged values of the same conversation's rows above (``upward``: below).

    ``depth`` counts from 0 without gaps, and 0 changes nothing when merged.
    """
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    near, far = (1, 0) if upward else (0, 1)
    known = lambda c, half: F.coalesce(F.col(f"{c}_{half}"), F.lit(0))
    halves, level = [], rows
    while deepest > 0:
        sides = [total(F.when(F.col("depth") % 2 == half, F.col(c))).alias(f"{c}_{half}") for c in columns for half in (0, 1)]
        halves.append(cut(level.groupBy("conv_id", F.shiftright("depth", 1).alias("depth")).agg(*sides)))
        level = halves[-1].select("conv_id", "depth", *(merge(known(c, 0), known(c, 1)).alias(c) for c in columns))
        deepest >>= 1
    carried = level.select("conv_id", "depth", *(F.lit(0).cast("long").alias(f"carried_{c}") for c in columns))
    for pair in reversed(halves):
        side = lambda half, value: F.when(
            F.col(f"{columns[0]}_{half}").isNotNull(),
            F.struct((F.col("depth") * 2 + half).alias("depth"), *(value(c).alias(f"carried_{c}") for c in columns)),
        )
        both = F.array(side(near, lambda c: F.col(f"carried_{c}")), side(far, lambda c: merge(F.col(f"carried_{c}"), known(c, near))))
        carried = carried.join(pair, ["conv_id", "depth"]).select("conv_id", F.explode(F.array_compact(both)).alias("half")).select("conv_id", "half.*")
    return rows.join(carried, ["conv_id", "depth"])


def ending_digests(prefixes: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ids of the conversations that end at a node, ascending, joined by commas.

    Nodes where none ends get no row. Ids are joined in pieces of neighbouring ids; one
    task then reads the pieces of a node as a stream, since such a hash has no parts.
    """
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        done = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["node", "ends_sha256"])
        for batch in batches:
            found = []
            for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    digest.update(b"," + piece.encode())
                    continue
                if digest:
                    found.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(piece.encode())
            yield done(found)
        if digest:
            yield done([(node, digest.hexdigest())])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(digests, "node string, ends_sha256 string")
