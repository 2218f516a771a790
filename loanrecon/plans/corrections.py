"""Correcting a closed month-end by rebuilding only the loans that late changes touch.

Next to the portfolio a store keeps, per input, a digest of the rows behind each
join key: the month-end's ledger rows of each loan, the lookup rows of each
derived key, the reviews of each review key. A run compares today's digests with
the stored ones. A loan is touched if a digest behind any of its keys differs;
only touched loans are reconciled again, and all others keep their stored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.functions.text import match_key, match_key_sql
from loanrecon.plans.jobs import portfolio_schema
from loanrecon.plans.portfolio import (
    LOAN_IDENTITY,
    LOOKUP_SIDES,
    loan_review_key_sql,
    lookup_key_sql,
    open_loans,
    output_columns,
    reconcile_loans,
)
from loanrecon.plans.reviews import consolidate_reviews
from loanrecon.sources.readers import LoanTables
from loanrecon.sources.store import PartitionedTable, ensure_checkpoint_dir, table_name

DIGESTS = StructType([
    StructField("date_key", IntegerType()),
    StructField("input", StringType()),
    StructField("key", StringType()),
    StructField("rows", LongType()),
    StructField("digest", DecimalType(38, 0)),
])
BUCKETS = 64


def _identity(prefix: str = "") -> str:
    """A loan's source, account and number as one text that tells NULL from empty and keeps spellings apart."""
    return f"to_json(struct({', '.join(prefix + c for c in LOAN_IDENTITY)}), map('ignoreNullFields', 'false'))"


def _bucket(identity: str) -> str:
    return f"CAST(pmod(xxhash64({identity}), {BUCKETS}) AS INT)"


def _digests(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Number and order-free digest of the rows behind each key; a sum, so that repeated rows do not cancel out."""
    value = F.xxhash64(*rows.columns).cast(DecimalType(20, 0))
    keyed = rows.select(F.expr(key).alias("key"), value.alias("value")).where("key is not null")
    return keyed.groupBy(F.lit(name).alias("input"), "key").agg(F.count(F.lit(1)).alias("rows"), F.sum("value").cast(DecimalType(38, 0)).alias("digest"))


def input_digests(tables: LoanTables, reviews: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(input, key, rows, digest)`` for everything the month-end's portfolio is made from."""
    parts = [_digests(open_loans(tables.ledger, cfg), "ledger", _identity())]
    parts += [_digests(tables.table(name), name, match_key_sql(key)) for name, (key, _, _) in LOOKUP_SIDES.items()]
    parts.append(_digests(reviews, "reviews", match_key_sql("acct_nbr")))
    return reduce(DataFrame.unionByName, parts)


def touched_loans(loans: DataFrame, changed: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct identities of ``loans`` that hold a key of ``changed`` (``input``, ``key``), and of changed ledger rows.

    Keys are looked up for distinct loan numbers first, so a number that many loans share counts once.
    """
    numbers = loans.select("loan_nbr_fmt").where("loan_nbr_fmt is not null").distinct().selectExpr("loan_nbr_fmt", *lookup_key_sql())
    behind = [F.struct(F.lit(name).alias("input"), F.col(alias).alias("key")) for name, (_, alias, _) in LOOKUP_SIDES.items()]
    by_number = numbers.select("loan_nbr_fmt", F.explode(F.array(*behind)).alias("k")).select("loan_nbr_fmt", "k.*")
    hit = by_number.join(changed, ["input", "key"], "left_semi").select("loan_nbr_fmt").distinct()
    identity = F.expr(_identity()).alias("identity")
    reviewed = changed.where("input = 'reviews'").select("key")
    return (
        loans.join(hit, "loan_nbr_fmt", "left_semi").select(identity)
        .union(loans.withColumn("key", match_key(loan_review_key_sql(cfg))).join(reviewed, "key", "left_semi").select(identity))
        .union(changed.where("input = 'ledger'").select("key"))
        .distinct()
    )


def correct_month_end(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the stored portfolio of ``cfg.date_key`` up to date; return the rows that changed.

    One row per distinct portfolio row whose number of copies differs, with
    ``copies_before`` and ``copies_after``. The first run stores the whole
    portfolio, and a run without late changes returns nothing. Digests are
    stored last: a run that stopped part way is made good by the next one,
    which rebuilds the same loans.
    """
    spark, d, columns = tables.spark, cfg.date_key, output_columns(cfg)
    ensure_checkpoint_dir(spark)
    bucketed = StructType([*portfolio_schema(cfg).fields, StructField("bucket", IntegerType())])
    portfolio = PartitionedTable(spark, table_name(store_dir, "by_loan"), f"{store_dir}/by_loan", bucketed, ["date_key", "bucket"])
    digests = PartitionedTable(spark, table_name(store_dir, "digests"), f"{store_dir}/digests", DIGESTS, ["date_key"])

    reviews = consolidate_reviews(tables, cfg).checkpoint()
    now = input_digests(tables, reviews, cfg).checkpoint()
    known = digests.read().where(F.col("date_key") == d)
    both = now.join(known.withColumnsRenamed({"rows": "old_rows", "digest": "old_digest"}), ["input", "key"], "full")
    changed = both.where("NOT (rows <=> old_rows AND digest <=> old_digest)").select("input", "key")
    loans = open_loans(tables.ledger, cfg)
    touched = touched_loans(loans, changed, cfg).checkpoint()

    is_touched = lambda df, how: df.withColumn("identity", F.expr(_identity())).join(touched, "identity", how)
    rebuilt = reconcile_loans(is_touched(loans, "left_semi").drop("identity"), reviews, tables, cfg)
    rebuilt = rebuilt.withColumn("bucket", F.expr(_bucket(_identity()))).checkpoint()
    buckets = [r["bucket"] for r in touched.select(F.expr(_bucket("identity")).alias("bucket")).distinct().collect()]
    stored = portfolio.read().where((F.col("date_key") == d) & F.col("bucket").isin(buckets))

    copies = lambda df, before: df.select(*columns, F.lit(int(before)).alias("b"), F.lit(int(not before)).alias("a"))
    changes = (
        copies(is_touched(stored, "left_semi"), True).union(copies(rebuilt, False)).groupBy(*columns)
        .agg(F.sum("b").alias("copies_before"), F.sum("a").alias("copies_after")).where("copies_before <> copies_after")
    ).checkpoint()
    # Rebalancing writes few files for each bucket and splits the buckets that are large.
    fresh = is_touched(stored, "left_anti").select(*portfolio.columns).union(rebuilt.select(*portfolio.columns))
    fresh = fresh.hint("rebalance", "bucket").checkpoint()
    portfolio.overwrite_partitions(fresh)
    filled = {r["bucket"] for r in fresh.select("bucket").distinct().collect()}
    for bucket in set(buckets) - filled:
        portfolio.overwrite_partition(spark.createDataFrame([], bucketed), {"date_key": d, "bucket": bucket})
    digests.overwrite_partition(now.withColumn("date_key", F.lit(d)), {"date_key": d})
    return changes


def corrected_portfolio(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The portfolio of ``cfg.date_key`` as ``correct_month_end`` stored it."""
    return tables.spark.table(table_name(store_dir, "by_loan")).where(F.col("date_key") == cfg.date_key).select(*output_columns(cfg))
