"""Global rank over a sort order without moving all rows to one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """One sort key: a SQL expression, its direction and where NULLs go."""

    expr: str
    ascending: bool = True
    nulls_first: bool = True

    def ordered(self, col: Column) -> Column:
        if self.ascending:
            return col.asc_nulls_first() if self.nulls_first else col.asc_nulls_last()
        return col.desc_nulls_first() if self.nulls_first else col.desc_nulls_last()


def sort_rank(
    df: DataFrame,
    keys: Sequence[SortKey],
    rank_name: str = "sort_rank",
    weight: str | None = None,
) -> DataFrame:
    """Add ``rank_name`` = 1 + the number of rows strictly before the row.

    Tied rows share a rank (SQL ``RANK``). With ``weight``, each row stands
    for that many rows (a column of positive counts, as made by
    ``collapse_copies``). A window with no partition would move every row
    into one task, so the rank is built from counts instead:

    1. count rows per distinct sort key (map-side partial aggregation, so a
       key shared by a third of all rows collapses before the shuffle);
    2. range-partition the distinct keys (no ties, hence balanced ranges) and
       take running sums inside each range;
    3. add each range's offset, from one total per range (a handful of rows);
    4. join the first position of each key back to its rows (one right row per
       key; AQE splits a hot key's partition, small tables are broadcast).
    """
    names = [f"__sk{i}" for i in range(len(keys))]
    keyed = df.selectExpr("*", *[f"{k.expr} AS {n}" for k, n in zip(keys, names)])
    order = [k.ordered(F.col(n)) for k, n in zip(keys, names)]

    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = keyed.groupBy(*names).agg(size.alias("__n"))
    ranged = counts.repartitionByRange(*order).withColumn("__part", F.spark_partition_id())
    within = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__before", F.sum("__n").over(within) - F.col("__n"))

    totals = ranged.groupBy("__part").agg(F.sum("__n").alias("__total"))
    # One row per range partition: a single small window is fine here.
    offsets = totals.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__total").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__part", "__offset")

    starts = local.join(F.broadcast(offsets), "__part").select(
        *names, (F.col("__offset") + F.col("__before") + F.lit(1)).alias(rank_name)
    )
    cond = [keyed[n].eqNullSafe(starts[n]) for n in names]
    joined = keyed.join(starts, cond, "inner")
    return joined.select(*[keyed[c] for c in df.columns], starts[rank_name])


def collapse_copies(df: DataFrame, count_name: str = "__copies") -> DataFrame:
    """One row per distinct row of ``df`` with its number of copies.

    The count is a partial aggregate, so a group of exact copies, however
    large, is reduced to one row per map task before it is shuffled.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def ordered_copies(
    collapsed: DataFrame,
    rank_name: str,
    count_name: str = "__copies",
    chunk_rows: int = 1 << 16,
) -> DataFrame:
    """Rows of ``collapsed`` repeated ``count_name`` times, ordered by rank.

    A global sort sends equal sort values to one range, so a group of copies
    would end up in one task. Here the copies of a row are cut into chunks
    of at most ``chunk_rows``; each chunk is a distinct sort value (rank,
    row hash, chunk number), so the range partitioner spreads a large group
    over many tasks. The chunks are expanded into rows after the sort, which
    keeps their order. Every copy is kept; order among tied rows is open.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    cols = [c for c in collapsed.columns if c != count_name]
    n = F.col(count_name)
    last_chunk = F.floor((n - 1) / chunk_rows).cast("long")
    chunked = collapsed.select(*cols, n, F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("__chunk"))
    sized = chunked.select(
        *cols, F.least(F.lit(chunk_rows).cast("long"), n - F.col("__chunk") * chunk_rows).alias("__rows"), "__chunk"
    )
    ordered = sized.orderBy(rank_name, F.xxhash64(*cols), "__chunk")
    return ordered.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__rows"))).alias("__copy")).drop(
        "__copy"
    )
