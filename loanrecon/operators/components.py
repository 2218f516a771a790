"""Connected components of a link table, by repeated contraction.

In each round every vertex joins the neighbour (or itself) that comes first in
a pseudo-random order drawn for that round, and links between joined vertices
vanish. The order makes the number of rounds logarithmic for chains too. All
state stays in tables: the smaller side of each join is stored first, so that
a vertex with very many links is an ordinary skewed join key, which adaptive
execution splits over several tasks.

Tables are written as Parquet, not checkpointed: a checkpoint keeps the size
estimated for its plan, the product of those of its joins. Over the rounds these
numbers grow to millions of digits and fill the driver's memory; a file's size is known.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrecon.sources.store import materialize, new_run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the first two columns of ``links``.

    ``component`` is the smallest id reachable over the links. Links with a
    null end are ignored; repeated links and links of an id to itself are
    harmless, though an id that only links to itself gets no row. Without
    links the result is empty.
    """
    folder, numbers = new_run_folder(links.sparkSession, "components"), itertools.count()
    stored = lambda df: materialize(df, f"{folder}/{next(numbers)}")
    a, b = links.columns[:2]
    edges = stored(_undirected(links.select(F.col(a).alias("a"), F.col(b).alias("b"))))
    joined = None
    seed = 0
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(seed)).alias("h"), F.col(c).alias("v"))
        ends = F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("w")), F.struct(F.col("b").alias("v"), F.col("a").alias("w")))
        step = stored(
            edges.select(F.explode(ends).alias("e"))
            .select("e.v", "e.w")
            .groupBy("v")
            .agg(F.min(order("w")).alias("first"))
            .select("v", F.array_min(F.array("first", order("v")))["v"].alias("to"))
        )
        edges = stored(
            _undirected(
                edges.join(step.toDF("a", "to_a"), "a")
                .join(step.toDF("b", "to_b"), "b")
                .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            )
        )
        if joined is None:
            joined = step
        else:
            joined = stored(
                joined.join(step.toDF("to", "next"), "to", "left")
                .select("v", F.coalesce("next", "to").alias("to"))
            )
        seed += 1
    if joined is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = stored(joined.groupBy("to").agg(F.min("v").alias("component")))
    return joined.join(smallest, "to").select(F.col("v").alias("id"), "component")


def _undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
