"""Streamed review lists: any batching and order gives the batch result; restarts resume."""

from collections import Counter

import pytest

from golden import golden_tables, write_golden
from loanrecon.config import DEFAULT_CONFIG
from loanrecon.plans import portfolio, reviews
from loanrecon.schemas import INPUT_SCHEMAS
from loanrecon.sources.readers import load_tables
from loanrecon.streaming import (
    read_consolidated,
    reconcile_review_stream,
    review_streams,
    start_consolidation,
)
from loanrecon.sources.store import PartitionedTable, table_name
from loanrecon.streaming.reviews import BUCKETED_PORTFOLIO, read_stream_portfolio

LISTS = ("review_afs", "review_ml", "review_il")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def split_lists(spark, source_dir, folder, pieces=3):
    """Each review list as a folder of several files, rows in reverse order."""
    locations = {}
    for name in LISTS:
        df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")
        data = list(reversed(df.collect()))
        for i in range(pieces):
            chunk = data[i::pieces]
            spark.createDataFrame(chunk, INPUT_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
                f"{folder}/{name}"
            )
        locations[name] = f"{folder}/{name}"
    return locations


def test_stream_consolidation_equals_batch_and_resumes(spark, scratch):
    source = write_golden(spark, f"{scratch}/in")
    locations = split_lists(spark, source, f"{scratch}/streams")
    streams = review_streams(spark, locations, DEFAULT_CONFIG, 1)
    start_consolidation(streams, f"{scratch}/log", f"{scratch}/ckpt").awaitTermination()
    expected = rows(reviews.consolidate_reviews(load_tables(spark, source)))
    assert rows(read_consolidated(spark, f"{scratch}/log")) == expected
    restarted = review_streams(spark, locations, DEFAULT_CONFIG, 1)
    start_consolidation(restarted, f"{scratch}/log", f"{scratch}/ckpt").awaitTermination()
    assert rows(read_consolidated(spark, f"{scratch}/log")) == expected


def test_stream_reconciliation_upserts_to_the_batch_portfolio(spark, scratch):
    source = write_golden(spark, f"{scratch}/in")
    tables = golden_tables(spark)
    locations = split_lists(spark, source, f"{scratch}/streams")
    streams = review_streams(spark, locations, DEFAULT_CONFIG, 1)
    store = f"{scratch}/store"
    reconcile_review_stream(tables, streams, store, DEFAULT_CONFIG, buckets=4).awaitTermination()
    expected = rows(portfolio.reconcile(tables))
    assert rows(read_stream_portfolio(tables, store)) == expected
    restarted = review_streams(spark, locations, DEFAULT_CONFIG, 1)
    reconcile_review_stream(tables, restarted, store, DEFAULT_CONFIG, buckets=4).awaitTermination()
    assert rows(read_stream_portfolio(tables, store)) == expected


def test_reviews_arriving_after_a_restart_are_upserted(spark, scratch):
    """Part of the rows arrive, the stream stops, the rest arrive later."""
    source = write_golden(spark, f"{scratch}/in")
    tables = golden_tables(spark)
    early, late = {}, {}
    for name in LISTS:
        data = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{source}/{name}.parquet").collect()
        early[name], late[name] = data[1::2], data[0::2]
    folders = {name: f"{scratch}/streams/{name}" for name in LISTS}
    for name in LISTS:
        spark.createDataFrame(early[name], INPUT_SCHEMAS[name]).coalesce(1).write.parquet(folders[name])
    store = f"{scratch}/store"
    first = review_streams(spark, folders, DEFAULT_CONFIG, 1)
    reconcile_review_stream(tables, first, store, DEFAULT_CONFIG, buckets=4).awaitTermination()
    partial = rows(read_stream_portfolio(tables, store))
    assert partial == rows(portfolio.reconcile(golden_tables(spark, {n: early[n] for n in LISTS})))
    for name in LISTS:
        spark.createDataFrame(late[name], INPUT_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folders[name])
    second = review_streams(spark, folders, DEFAULT_CONFIG, 1)
    reconcile_review_stream(tables, second, store, DEFAULT_CONFIG, buckets=4).awaitTermination()
    assert rows(read_stream_portfolio(tables, store)) == rows(portfolio.reconcile(tables))


def test_restart_keeps_applied_reviews_without_old_commits_and_after_a_broken_write(spark, scratch):
    """Old commit files of the stream are gone, and one bucket lost its files while being written."""
    source = write_golden(spark, f"{scratch}/in")
    tables = golden_tables(spark)
    folders = {name: f"{scratch}/streams/{name}" for name in LISTS}
    data = {n: spark.read.schema(INPUT_SCHEMAS[n]).parquet(f"{source}/{n}.parquet").collect() for n in LISTS}
    store = f"{scratch}/store"
    spark.conf.set("spark.sql.streaming.minBatchesToRetain", "1")
    try:
        for part in range(3):
            for name in LISTS:
                rows_now = data[name][part::3]
                spark.createDataFrame(rows_now, INPUT_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folders[name])
            if part == 2:
                table = PartitionedTable(
                    spark, table_name(store, "portfolio"), f"{store}/portfolio", BUCKETED_PORTFOLIO, ["bucket"]
                )
                touched = spark.createDataFrame([r for n in LISTS[:1] for r in data[n][2::3]], INPUT_SCHEMAS["review_afs"])
                keys = touched.selectExpr("CAST(pmod(xxhash64(upper(rtrim(account_nbr))), 4) AS INT) AS b")
                for row in keys.distinct().collect():
                    table.overwrite_partition(spark.createDataFrame([], BUCKETED_PORTFOLIO), {"bucket": row["b"]})
            streams = review_streams(spark, folders, DEFAULT_CONFIG)
            reconcile_review_stream(tables, streams, store, DEFAULT_CONFIG, buckets=4).awaitTermination()
        streams = review_streams(spark, folders, DEFAULT_CONFIG)
        reconcile_review_stream(tables, streams, store, DEFAULT_CONFIG, buckets=4).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.streaming.minBatchesToRetain")
    assert rows(read_stream_portfolio(tables, store)) == rows(portfolio.reconcile(tables))
    with pytest.raises(ValueError, match="buckets"):
        reconcile_review_stream(tables, streams, store, DEFAULT_CONFIG, buckets=8)
