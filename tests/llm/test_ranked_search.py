"""The ranked search against scores worked out for every pair, over invented words."""

import math
import random
import re
from collections import Counter

import pytest

from loanrecon.llm import ranked_search


def brute_force(docs, items, k=10):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
    rows = []
    for item, text in items:
        scored = []
        for d, c in counted:
            m = 100 - 75 + 75 * c.total() * n_docs // n_terms
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0 and d is not None:
                scored.append((-score, d))
        rows += [(item, n + 1, d, -s) for n, (s, d) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("cells, block", [(4_000_000, 500), (3_000, 7)])
def test_best_documents_equal_brute_force(spark, monkeypatch, cells, block):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    draw = random.Random(cells)
    words = [f"w{n}" for n in range(150)] + ["Über", "über", "a_b", "É1", "x\x0by"]
    text = lambda longest: " ".join(words[min(int(draw.expovariate(0.03)), len(words) - 1)] for _ in range(draw.randrange(longest)))
    docs = [(n, text(60)) for n in range(900)] + [(2000 + n, "w3 w99 tie") for n in range(30)]
    docs += [(5000, None), (5001, ""), (None, "w1 w2 tie"), (5002, "w7 " * 20_000), (4, "w5 w5")]
    items = [(n, text(25)) for n in range(40)] + [(90, None), (91, "nowhere"), (92, "tie tie W3"), (5, "w8 w9")]
    found = ranked_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, query int"), block=block,
    )
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs, items.limit(0)).collect() == []
    assert ranked_search.search(docs.limit(0), items).collect() == []
