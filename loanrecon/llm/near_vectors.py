"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors are scaled to length one and rotated so that their leading dimensions
carry most of their products. Sorted along these dimensions they form tiles.
Two tiles are compared only if the ranges of their leading dimensions leave
room for a cosine at the threshold. Within a pair of tiles products accumulate
block by block of dimensions; what the remaining ones can add is bounded by the
norms of the suffixes, and rows that can no longer reach the threshold drop
out. Survivors are verified in double precision.

Equal vectors are compared once. A pair of tiles returns link counts and one
link per vector to its local group, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut
from loanrecon.operators.components import connected_components

TILE = 2048
#: Dimensions added to the products at a time.
BLOCK = 16
#: Room for rounding in bounds.
SLACK = 1e-6


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors are linked when their cosine reaches ``threshold``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    vec_id reachable. A vector that is null, zero or has null or non-finite
    components links with nothing; so does one of another length. An empty
    table gives an empty result.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = cut(
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    parts = [_links(distinct.where(F.size("embedding") == r["n"]), r["n"], threshold)
             for r in distinct.select(F.size("embedding").alias("n")).distinct().collect()]
    if not parts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = parts[0]
    for part in parts[1:]:
        links = links.union(part)
    links = cut(links)
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(links.select("id", "other")).withColumnRenamed("id", "of")
    of_distinct = cut(
        distinct.join(counts, "id", "left")
        .join(reached, F.col("id") == F.col("of"), "left")
        .select(
            F.col("embedding").alias("same"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(of_distinct, F.col("embedding") == F.col("same"), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(distinct: DataFrame, width: int, threshold: float) -> DataFrame:
    """``(id, other, links)``: links of each vector found in one pair of tiles, and one vector of its local group."""
    axes = _principal_axes(distinct, width)
    tiled = cut(_tiles(distinct, axes))
    lead = min(8, width)
    spans = tiled.groupBy("tile").agg(
        *(f("y", k).alias(f"{n}{k}") for k in range(lead) for n, f in (("low", _low), ("high", _high)))
    ).orderBy("tile").collect()  # one row for each tile, whatever the vectors
    low = np.array([[r[f"low{k}"] for k in range(lead)] for r in spans]).reshape(-1, lead)
    high = np.array([[r[f"high{k}"] for k in range(lead)] for r in spans]).reshape(-1, lead)
    names, reach = [r["tile"] for r in spans], 2 - 2 * threshold + SLACK
    partners = []
    for n, name in enumerate(names):
        gap = np.maximum(0, np.maximum(low[n:] - high[n], low[n] - high[n:]))
        partners += [(name, names[n + m], m == 0) for m in np.flatnonzero((gap**2).sum(1) <= reach).tolist()]
    pairs = tiled.sparkSession.createDataFrame(
        [(t, f"{a}:{b}", t == b) for a, b, own in partners for t in ((a,) if own else (a, b))],
        "tile long, pair string, second boolean",
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, axes, threshold)

    return (
        tiled.select("tile", "id", "copies", "embedding")
        .join(pairs, "tile")
        .groupBy("pair")
        .applyInArrow(compare, "id long, other long, links long")
    )


def _low(column: str, k: int):
    return F.min(F.get(column, F.lit(k)))


def _high(column: str, k: int):
    return F.max(F.get(column, F.lit(k)))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of a list column as rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _principal_axes(distinct: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes by falling share of the vectors' products, from all vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], ["at", "value"])

    sums = distinct.select("embedding").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(width**2)
    for r in sums.collect():  # width x width numbers
        total[r["at"]] = r["value"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _tiles(distinct: DataFrame, axes: np.ndarray) -> DataFrame:
    """``distinct`` with rotated leading dimensions ``y`` and the number of the tile of at most ``TILE`` neighbours."""
    width, lead = len(axes), min(8, len(axes))

    @F.arrow_udf("array<double>")
    def rotate(x: pa.Array) -> pa.Array:
        y = _matrix(x, width) @ axes[:, :lead]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * lead, pa.int32()), pa.array(y.ravel()))

    coarse = [F.floor(F.get("y", F.lit(k)) / 0.3) for k in range(min(4, lead))]
    placed = cut(distinct.withColumn("y", rotate("embedding")).repartitionByRange(*coarse, "id").sortWithinPartitions(*coarse, "id"))
    nth = F.monotonically_increasing_id()  # partition in the upper bits, row in the lower 33
    return placed.withColumn("tile", F.floor(nth / TILE).cast("long"))


def _compare(table: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    second = table.column("second").to_numpy()
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    x = _matrix(table.column("embedding"), len(axes))
    y = x @ axes
    own = bool(second.all())
    a = np.arange(len(ids)) if own else np.flatnonzero(~second)
    b = a if own else np.flatnonzero(second)
    links, first = np.zeros(len(ids), np.int64), np.arange(len(ids))
    products, done = np.zeros((len(a), len(b))), 0
    while done < len(axes) and len(a) and len(b):
        products += y[a, done : done + BLOCK] @ y[b, done : done + BLOCK].T
        done += BLOCK
        rest = np.outer(np.linalg.norm(y[a, done:], axis=1), np.linalg.norm(y[b, done:], axis=1))
        open_ = products + rest >= threshold - SLACK
        rows, columns = open_.any(1), open_.any(0)
        a, b, products = a[rows], b[columns], products[np.ix_(rows, columns)]
    linked = products >= threshold - SLACK
    close = np.argwhere(linked & (products < threshold + SLACK))
    if len(close):
        linked[close[:, 0], close[:, 1]] = (x[a[close[:, 0]]] * x[b[close[:, 1]]]).sum(1) >= threshold
    if own:
        linked &= a[:, None] != b[None, :]
    links[a] += linked @ copies[b]
    if not own:
        links[b] += linked.T @ copies[a]
    while linked.any():  # the smallest position reachable within this pair of tiles
        new = first.copy()
        new[a] = np.minimum(new[a], np.where(linked, first[b][None, :], len(ids)).min(1))
        new[b] = np.minimum(new[b], np.where(linked, new[a][:, None], len(ids)).min(0))
        if (new == first).all():
            break
        first = new
    hit = np.flatnonzero(links)
    return pa.table({"id": ids[hit], "other": ids[first[hit]], "links": links[hit]})
