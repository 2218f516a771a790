"""Review lists read as streams while reviewers keep adding rows.

Consolidation is a streaming aggregation: its state (one entry per review
group) lives in the query's checkpoint, and every micro-batch emits the
groups it changed. ``foreachBatch`` appends those rows to a change log,
one folder per batch id written with overwrite, so a replayed batch after a
restart rewrites the same folder instead of adding rows twice. The current
list is the log re-consolidated: each group keeps its smallest spelling,
and the minimum over batches equals the minimum over all rows, so arrival
order and batching do not matter.

Portfolio maintenance upserts the stored month-end portfolio from the same
stream: each batch recomputes the rows of the loans whose review keys
changed, against the current reviews of those keys, and rewrites only the
hash buckets of the table that hold those keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.functions.text import match_key_sql
from loanrecon.operators.setops import union_all
from loanrecon.plans.portfolio import loan_review_key_sql, open_loans, reconcile_loans
from loanrecon.plans.reviews import conform_review_list, consolidate
from loanrecon.schemas import INPUT_SCHEMAS, PORTFOLIO, PORTFOLIO_COLUMNS, REVIEW_COLUMNS, REVIEWS
from loanrecon.sources.readers import LoanTables, check_files, load_tables, table_paths
from loanrecon.sources.store import (
    PartitionedTable,
    is_directory,
    make_folder,
    new_run_folder,
    path_exists,
    table_name,
)

REVIEW_LOG = StructType(list(REVIEWS.fields) + [StructField("batch_id", LongType())])
BUCKETED_LOG = StructType([*REVIEW_LOG.fields, StructField("bucket", IntegerType())])
BUCKETED_PORTFOLIO = StructType(list(PORTFOLIO.fields) + [StructField("bucket", IntegerType())])


def review_streams(
    spark: SparkSession,
    locations: Mapping[str, str],
    cfg: ReconConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The three review lists as one conformed stream (declared schemas, list tags).

    A location is a folder that new Parquet files land in, or a single
    Parquet file, which is streamed from its folder through a file-name filter.
    A batch takes all files that have arrived, unless a limit is given. Every
    file that is there at the start must hold the declared columns.
    """
    parts = []
    for spec in cfg.review_lists:
        check_files(spark, locations[spec.table], INPUT_SCHEMAS[spec.table], spec.table)
        reader = spark.readStream.schema(INPUT_SCHEMAS[spec.table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        location = locations[spec.table].rstrip("/")
        if not is_directory(spark, location):
            folder, _, name = location.rpartition("/")
            reader, location = reader.option("pathGlobFilter", name), folder
        parts.append(conform_review_list(reader.parquet(location), spec))
    return union_all(*parts)


def _write_log(batch: DataFrame, batch_id: int, log_dir: str) -> None:
    batch.selectExpr(*REVIEW_COLUMNS).write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")


def start_consolidation(streams: DataFrame, log_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start the consolidation of ``streams`` into the change log at ``log_dir``.

    Runs until every available row is read (``availableNow``); started again
    with the same checkpoint it resumes after the last committed batch.
    """
    return (
        consolidate(streams)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: _write_log(batch, batch_id, log_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_review_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every review group change logged so far (empty before the first batch)."""
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], REVIEWS)
    return spark.read.schema(REVIEW_LOG).parquet(log_dir).selectExpr(*REVIEW_COLUMNS)


def read_consolidated(spark: SparkSession, log_dir: str) -> DataFrame:
    """The current consolidated review list from the change log."""
    return consolidate(read_review_log(spark, log_dir))


def review_stream_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate the review lists of ``tables_dir`` read as streams; return the list."""
    run = new_run_folder(spark, "review_stream_consolidation")
    streams = review_streams(spark, table_paths(tables_dir), DEFAULT_CONFIG)
    start_consolidation(streams, f"{run}/review_log", f"{run}/checkpoint").awaitTermination()
    return read_consolidated(spark, f"{run}/review_log")


def _bucket_sql(key_sql: str, buckets: int) -> str:
    return f"CAST(pmod(xxhash64({key_sql}), {buckets}) AS INT)"


def reconcile_review_stream(
    tables: LoanTables,
    streams: DataFrame,
    store_dir: str,
    cfg: ReconConfig = DEFAULT_CONFIG,
    buckets: int = 16,
) -> StreamingQuery:
    """Maintain the stored portfolio of ``cfg.date_key`` from a stream of review rows.

    Before the first batch the table holds every open-loan row without a
    review (included = N). Each batch then logs the review groups it changed
    and rebuilds the table's hash buckets (by review key) that they fall in,
    from the open loans and the logged reviews of those buckets. Stored rows
    are never read, so a batch that was stopped while writing is simply
    repeated. ``buckets`` sets how much of the table a batch of few reviews
    rewrites; it is stored with the table, and a restart must use the same.
    """
    spark = tables.spark
    log_dir, ckpt, seeded = f"{store_dir}/review_log", f"{store_dir}/checkpoint", f"{store_dir}/seeded"
    table = PartitionedTable(
        spark, table_name(store_dir, "portfolio"), f"{store_dir}/portfolio", BUCKETED_PORTFOLIO, ["bucket"]
    )
    bucket = _bucket_sql(match_key_sql(loan_review_key_sql(cfg)), buckets)
    review_bucket = _bucket_sql(match_key_sql("acct_nbr"), buckets)
    loans = open_loans(tables.ledger, cfg)

    if not path_exists(spark, seeded):
        unreviewed = reconcile_loans(loans, spark.createDataFrame([], REVIEWS), tables, cfg)
        table.overwrite_partitions(unreviewed.selectExpr("*", f"{bucket} AS bucket"))
        make_folder(spark, f"{seeded}/buckets={buckets}")
    elif not path_exists(spark, f"{seeded}/buckets={buckets}"):
        raise ValueError(f"the portfolio in {store_dir} was stored with another number of buckets than {buckets}")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        logged = f"{log_dir}/batch_id={batch_id}"
        batch.selectExpr(*REVIEW_COLUMNS, f"{review_bucket} AS bucket").write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(logged)
        touched = [r["bucket"] for r in batch.selectExpr(f"{review_bucket} AS bucket").distinct().collect()]
        log = spark.read.schema(BUCKETED_LOG).parquet(log_dir).where(F.col("bucket").isin(touched))
        reviews = consolidate(log.selectExpr(*REVIEW_COLUMNS))
        fresh = reconcile_loans(loans.where(F.expr(bucket).isin(touched)), reviews, tables, cfg)
        table.overwrite_partitions(fresh.selectExpr("*", f"{bucket} AS bucket"))

    return (
        consolidate(streams)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_portfolio(tables: LoanTables, store_dir: str) -> DataFrame:
    table = PartitionedTable(
        tables.spark,
        table_name(store_dir, "portfolio"),
        f"{store_dir}/portfolio",
        BUCKETED_PORTFOLIO,
        ["bucket"],
    )
    return table.read().select(*PORTFOLIO_COLUMNS)


def review_stream_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the month-end portfolio of ``tables_dir`` from streamed reviews; return it."""
    run = new_run_folder(spark, "review_stream_reconciliation")
    tables = load_tables(spark, tables_dir)
    streams = review_streams(spark, table_paths(tables_dir), DEFAULT_CONFIG)
    reconcile_review_stream(tables, streams, run, DEFAULT_CONFIG).awaitTermination()
    return read_stream_portfolio(tables, run)
