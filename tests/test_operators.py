"""Domain-free operators against brute-force versions on rows built here."""

from collections import Counter
from decimal import Decimal as D

from loanrecon.operators.backfill import backfill_nulls, first_per_key
from pyspark.sql import functions as F

from loanrecon.operators.ranking import SortKey, collapse_copies, ordered_copies, sort_rank
from loanrecon.operators.setops import distinct_by_match_form, union_distinct


def test_sort_rank_equals_brute_force_rank(spark):
    # Ties, NULLs on both keys and one group holding a third of the rows.
    rows = [("b", 3), ("a", None), (None, 1), ("a", 2), ("a", 2), ("c", 1), ("b", None), (None, None)]
    rows += [("a", 5)] * 4
    df = spark.createDataFrame(rows, "s string, v int")
    keys = [SortKey("s", ascending=True, nulls_first=True), SortKey("v", ascending=False, nulls_first=False)]
    got = Counter(tuple(r) for r in sort_rank(df, keys).collect())

    def order(r):
        s, v = r
        return (s is not None, s or "", v is None, -(v or 0))

    want = Counter((s, v, 1 + sum(1 for o in rows if order(o) < order((s, v)))) for s, v in rows)
    assert got == want


def test_weighted_rank_of_collapsed_copies_equals_rank_of_rows(spark):
    rows = [("a", 1), ("a", 1), ("a", 1), (None, 2), ("b", None), ("b", None), ("a", 3)]
    df = spark.createDataFrame(rows, "s string, v int")
    keys = [SortKey("s"), SortKey("v", ascending=False, nulls_first=False)]
    want = Counter(tuple(r) for r in sort_rank(df, keys).collect())
    collapsed = sort_rank(collapse_copies(df, "n"), keys, weight="n")
    got = Counter()
    for r in collapsed.collect():
        got[(r.s, r.v, r.sort_rank)] += r.n
    assert got == want


def test_ordered_copies_keeps_every_copy_in_rank_order(spark):
    # One row copied 1000 times, next to a few distinct rows and NULLs.
    rows = [("hot", 5)] * 1000 + [("x", 1), ("x", 1), (None, 2), ("y", None)]
    df = spark.createDataFrame(rows, "s string, v int").repartition(4)
    keys = [SortKey("s"), SortKey("v")]
    ranked = sort_rank(collapse_copies(df, "n"), keys, weight="n")
    out = ordered_copies(ranked, "sort_rank", "n", chunk_rows=100)
    got = out.collect()
    assert Counter((r.s, r.v) for r in got) == Counter(rows)
    ranks = [r.sort_rank for r in got]
    assert ranks == sorted(ranks)
    assert out.columns == ["s", "v", "sort_rank"]
    # The copies are cut into ten chunks, which the range sort spreads out
    # (partition coalescing is off so that tiny ranges stay apart).
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        per_task = out.where("s = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 1000


def test_first_per_key_picks_smallest_with_nulls_last(spark):
    rows = [("k1", None, 5), ("k1", D(2), None), ("k1", D(2), 7), ("k2", None, None), (None, D(1), 1)]
    df = spark.createDataFrame(rows, "k string, a decimal(9,4), b int")
    got = {tuple(r) for r in first_per_key(df, "k", ["a", "b"], ["a", "b"]).collect()}
    assert got == {("k1", D(2), 7), ("k2", None, None)}


def test_backfill_fills_only_nulls_and_keeps_rows(spark):
    target = spark.createDataFrame([("x ", None, 1), ("X", 5, None), ("y", None, None), (None, None, None)],
                                   "k string, a int, b int")
    donors = spark.createDataFrame([("x", 9, 8)], "k string, a int, b int")
    got = Counter(tuple(r) for r in backfill_nulls(target, "k", donors, "k", {"a": "a", "b": "b"}).collect())
    assert got == Counter([("x ", 9, 1), ("X", 5, 8), ("y", None, None), (None, None, None)])


def test_match_form_dedup_keeps_smallest_spelling(spark):
    rows = [("ok ", 1), ("OK", 1), ("Ok", 1), ("ok", 2), (None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "s string, n int")
    got = Counter(tuple(r) for r in distinct_by_match_form(df, ["s"], ["n"]).collect())
    assert got == Counter([("OK", 1), ("ok", 2), (None, 1)])


def test_union_distinct_compares_exactly(spark):
    a = spark.createDataFrame([("x", 1), ("x ", 1)], "s string, n int")
    b = spark.createDataFrame([("x", 1), (None, 2), (None, 2)], "s string, n int")
    assert Counter(tuple(r) for r in union_distinct(a, b).collect()) == Counter([("x", 1), ("x ", 1), (None, 2)])
