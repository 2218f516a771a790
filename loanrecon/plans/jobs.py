"""Jobs that store their results: the month-end run, reruns, merges, reports.

Stored tables are Parquet under a store folder given by the caller (the
``queries`` module uses a fresh folder in ``spark.checkpoint.dir``).
Month-end results are partitioned by ``date_key`` and each run replaces
exactly the month-ends it rebuilds, so rerunning a job, or running it again
after it stopped part way, leaves the same tables as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.functions.text import match_key, match_key_sql
from loanrecon.operators.backfill import backfill_nulls
from loanrecon.operators.ranking import SortKey, collapse_copies, ordered_copies, sort_rank
from loanrecon.plans.portfolio import (
    enrich_portfolio,
    loan_review_key_sql,
    open_loans_filter,
    output_columns,
    reconcile,
    reviewed_loans,
)
from loanrecon.plans.reviews import consolidate_reviews, review_donors
from loanrecon.schemas import INPUT_SCHEMAS, MONEY, PORTFOLIO, REVIEWS
from loanrecon.sources.readers import LoanTables
from loanrecon.sources.store import PartitionedTable, ensure_checkpoint_dir, materialize, path_exists, table_name

REVIEWS_BY_DATE = StructType(list(REVIEWS.fields) + [StructField("date_key", PORTFOLIO["date_key"].dataType)])
BACKFILLED = {"fico_curr": "fico_curr", "orig_fico": "orig_fico", "orig_ltv": "orig_ltv"}


def portfolio_schema(cfg: ReconConfig = DEFAULT_CONFIG) -> StructType:
    """Stored portfolio columns: the twelve, plus the original balance when the option is on."""
    fields = list(PORTFOLIO.fields)
    if cfg.with_orig_balance:
        at = [f.name for f in fields].index("balance_sheet_category") + 1
        fields.insert(at, StructField("orig_balance", MONEY))
    return StructType(fields)


def portfolio_table(
    tables: LoanTables, store_dir: str, name: str = "portfolio", cfg: ReconConfig = DEFAULT_CONFIG
) -> PartitionedTable:
    """The store's portfolio table, partitioned by ``date_key`` (one shape per store)."""
    return PartitionedTable(
        tables.spark, table_name(store_dir, name), f"{store_dir}/{name}", portfolio_schema(cfg), ["date_key"]
    )


def store_reviews(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the consolidated review list of the close ``cfg.date_key``; return it as stored.

    The list is kept under the close's ``date_key``, so storing it again
    replaces that close's list only.
    """
    d = cfg.date_key
    table = PartitionedTable(
        tables.spark, table_name(store_dir, "reviews"), f"{store_dir}/reviews", REVIEWS_BY_DATE, ["date_key"]
    )
    table.overwrite_partition(consolidate_reviews(tables, cfg).withColumn("date_key", F.lit(d)), {"date_key": d})
    return table.read().where(F.col("date_key") == d).drop("date_key")


def month_end_reconciliation(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the whole close for ``cfg.date_key`` and return the stored portfolio rows.

    1. Every input is read with its declared schema; a mismatch stops the run
       before anything is written.
    2. The consolidated review list is stored under the month-end.
    3. The portfolio is reconciled against the stored reviews and stored
       under the month-end, replacing only that month-end.
    4. Each source report is stored from the stored portfolio, so the
       portfolio is computed once for all three.
    """
    spark = tables.spark
    for name in INPUT_SCHEMAS:
        tables.table(name)
    d = cfg.date_key

    stored_reviews = store_reviews(tables, store_dir, cfg)

    portfolio_t = portfolio_table(tables, store_dir, cfg=cfg)
    portfolio_t.overwrite_partition(reconcile(tables, cfg, reviews=stored_reviews), {"date_key": d})
    stored = portfolio_t.read().where(F.col("date_key") == d)

    reports_schema = StructType(list(portfolio_schema(cfg).fields) + [StructField("report", StringType())])
    reports_t = PartitionedTable(
        spark, table_name(store_dir, "reports"), f"{store_dir}/reports", reports_schema, ["date_key", "report"]
    )
    for source in cfg.sources:
        rows = reviewed_loans(stored, source).withColumn("report", F.lit(source))
        reports_t.overwrite_partition(rows, {"date_key": d, "report": source})
    return stored


def rerun_overwrite(
    tables: LoanTables,
    store_dir: str,
    cfg: ReconConfig = DEFAULT_CONFIG,
    runs: tuple[int, ...] = (20171130, 20171231, 20171231),
) -> DataFrame:
    """Store the portfolio for each month-end in ``runs`` in turn; return the stored table.

    A month-end run again replaces its earlier rows, and a rebuild with no
    rows leaves its month-end empty; other month-ends stay untouched.
    """
    reviews = store_reviews(tables, store_dir, cfg)
    table = portfolio_table(tables, store_dir, cfg=cfg)
    for d in runs:
        table.overwrite_partition(reconcile(tables, cfg.for_date(d), reviews=reviews), {"date_key": d})
    return table.read()


def reconcile_all_month_ends(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reconcile every month-end of the ledger in one job and store it by ``date_key``.

    The lookups are joined to the distinct loan numbers of all month-ends
    together (far fewer than ledger rows). Every month-end of the ledger
    replaces its stored rows, also one that has no open loans any more.
    Stored month-ends that the ledger does not hold are neither changed nor
    returned.
    """
    reviews = store_reviews(tables, store_dir, cfg)
    table = portfolio_table(tables, store_dir, cfg=cfg)
    has_open = F.max(F.expr(open_loans_filter(cfg, all_dates=True))).alias("has_open")
    in_ledger = {r["date_key"]: r["has_open"] for r in tables.ledger.groupBy("date_key").agg(has_open).collect()}
    table.overwrite_partitions(reconcile(tables, cfg, reviews=reviews, all_dates=True))
    for d in {d for d, is_open in in_ledger.items() if not is_open} & table.stored("date_key"):
        table.overwrite_partition(tables.spark.createDataFrame([], table.schema), {"date_key": d})
    return table.read().where(F.col("date_key").isin(sorted(in_ledger)))


def materialize_roundtrip(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the consolidated reviews and the reconciled portfolio, read both back.

    The portfolio is built from the stored reviews and returned as stored.
    """
    reviews = materialize(consolidate_reviews(tables, cfg), f"{store_dir}/consolidated_reviews")
    return materialize(reconcile(tables, cfg, reviews=reviews), f"{store_dir}/portfolio_reconciled")


def backfill_from_donors(portfolio: DataFrame, reviews: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fill NULL FICOs and LTV of a stored portfolio from one donor review per key."""
    return backfill_nulls(
        portfolio, loan_review_key_sql(cfg), review_donors(reviews), "review_key", BACKFILLED
    )


def backfill_stored_portfolio(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the enriched portfolio, then fill it from the review donors (not stored again)."""
    reviews = consolidate_reviews(tables, cfg)
    stored = materialize(enrich_portfolio(tables, cfg, reviews=reviews), f"{store_dir}/portfolio_enriched")
    return backfill_from_donors(stored, reviews, cfg)


def merge_review_backfill(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the enriched portfolio as a table, then update it in place from the reviews.

    The update reads the stored month-end, fills it, checkpoints the result to
    the shared folder (cutting the lineage back to the files it replaces) and
    overwrites the month-end. Row count is kept and a second merge changes
    nothing.
    """
    d = cfg.date_key
    reviews = store_reviews(tables, store_dir, cfg)
    table = portfolio_table(tables, store_dir, "portfolio_enriched", cfg)
    table.overwrite_partition(enrich_portfolio(tables, cfg, reviews=reviews), {"date_key": d})
    merge_backfill(table, reviews, cfg)
    return table.read().where(F.col("date_key") == d)


def merge_backfill(table: PartitionedTable, reviews: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> None:
    """Update one stored month-end in place: fill NULLs from the review donors."""
    d = cfg.date_key
    ensure_checkpoint_dir(table.spark)
    current = table.read().where(F.col("date_key") == d)
    updated = backfill_from_donors(current, reviews, cfg).checkpoint(eager=True)
    table.overwrite_partition(updated, {"date_key": d})


def split_reports(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write one result per source from one computation; return them with their label.

    The reviewed rows are written once, partitioned by report, so each
    report is its own stored result (``<store_dir>/reports/report=AFS`` ...).
    A source without reviewed loans has an empty one.
    """
    columns = output_columns(cfg)
    rows = reviewed_loans(reconcile(tables, cfg)).withColumn("report", match_key("src_type_cd"))
    stored = materialize(rows.select(*columns, "report"), f"{store_dir}/reports", ["report"])
    for source in cfg.sources:
        folder = f"{store_dir}/reports/report={source}"
        if not path_exists(tables.spark, folder):
            tables.spark.createDataFrame([], stored.select(*columns).schema).write.parquet(folder)
    return stored.select("report", *columns)


def order_portfolio(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The reconciled portfolio ranked and ordered by source, category and LTV (descending).

    Exact copies (a double-loaded ledger row, or a lookup row held twice)
    are collapsed into one counted row first, ranked with their counts as
    weights, and expanded again after the sort in bounded chunks, so neither
    the rank joins nor the global sort put a large group of copies in one
    task.
    """
    keys = [
        SortKey(match_key_sql("src_type_cd"), ascending=True, nulls_first=True),
        SortKey(match_key_sql("balance_sheet_category"), ascending=True, nulls_first=True),
        SortKey("orig_ltv", ascending=False, nulls_first=False),
    ]
    collapsed = collapse_copies(reconcile(tables, cfg), "__copies")
    ranked = sort_rank(collapsed, keys, "sort_rank", weight="__copies")
    return ordered_copies(ranked, "sort_rank", "__copies")
