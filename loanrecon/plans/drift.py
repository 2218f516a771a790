"""How scores and LTVs of open loans shift between month-ends, from small summaries stored per month-end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.functions.text import match_key
from loanrecon.plans.portfolio import enriched_with_reviews
from loanrecon.sources.readers import LoanTables
from loanrecon.sources.store import PartitionedTable, table_name

ATTRIBUTES = ("fico_curr", "orig_fico", "orig_ltv")
#: Size of a quantile sketch: ranks are off by some 0.3 points, whatever the number of loans.
SKETCH_SIZE = 1000
#: Two distributions are compared at the values that cut each of them into so many parts.
PARTS = 200
SUMMARIES = StructType([
    StructField("date_key", IntegerType()),
    StructField("source", StringType()),
    StructField("attribute", StringType()),
    StructField("filled", LongType()),
    StructField("missing", LongType()),
    StructField("sketch", BinaryType()),
])


def summary_table(tables: LoanTables, store_dir: str) -> PartitionedTable:
    return PartitionedTable(tables.spark, table_name(store_dir, "summaries"), f"{store_dir}/summaries", SUMMARIES, ["date_key"])


def summarize(enriched: DataFrame) -> DataFrame:
    """One row per month-end, source and attribute: filled and missing values, and a mergeable quantile sketch."""
    values = ", ".join(f"'{a}', CAST({a} AS DOUBLE)" for a in ATTRIBUTES)
    long = enriched.select("date_key", match_key("src_type_cd").alias("source"), F.expr(f"stack({len(ATTRIBUTES)}, {values}) AS (attribute, value)"))
    return long.groupBy("date_key", "source", "attribute").agg(
        F.count("value").alias("filled"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )


def store_summaries(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG, all_dates: bool = False) -> None:
    """Store the summaries of ``cfg.date_key``, or of every month-end, replacing those already there.

    A new month-end is summarized from its own loans only.
    """
    fresh = summarize(enriched_with_reviews(tables, cfg, all_dates=all_dates))
    table = summary_table(tables, store_dir)
    if all_dates:
        table.overwrite_partitions(fresh)
    else:
        table.overwrite_partition(fresh, {"date_key": cfg.date_key})


def distance(quantiles: str, others: str) -> Column:
    """The largest difference, over all numbers, between the shares of values at or below it, to half a point.

    Both columns hold the values that cut a distribution into ``PARTS``.
    """
    below = lambda values, x: F.size(F.filter(values, lambda v: v <= x))
    points = F.array_distinct(F.concat(quantiles, others))
    return F.array_max(F.transform(points, lambda x: F.abs(below(quantiles, x) - below(others, x)))) / PARTS


def drift(summaries: DataFrame) -> DataFrame:
    """Percentiles of each summary and its distance from the latest earlier one of the same source and attribute that has values."""
    earlier = Window.partitionBy("source", "attribute").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = F.array(*(F.lit(n / PARTS) for n in range(1, PARTS + 1)))
    # NULL without values, and so is all that follows from it.
    own = F.when(F.col("filled") > 0, F.kll_sketch_get_quantile_double("sketch", cuts))
    compared = summaries.withColumn("own", own).withColumn("before", F.last("own", ignorenulls=True).over(earlier))
    percentile = lambda p: F.element_at("own", p * PARTS // 100).alias(f"p{p}")
    return compared.select(
        "date_key", "source", "attribute", "filled", "missing", percentile(10), percentile(50), percentile(90),
        distance("own", "before").alias("drift"),
    )


def attribute_drift(tables: LoanTables, store_dir: str, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Summarize every month-end of the ledger into the store, and compare each with the one before."""
    store_summaries(tables, store_dir, cfg, all_dates=True)
    return drift(summary_table(tables, store_dir).read())
