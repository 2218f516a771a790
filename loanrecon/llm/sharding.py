"""Shards of bounded size by extendible hashing.

Documents are dealt out by the leading bits of a hash of their id. A directory
says how many bits count: where a bucket exceeds the byte limit, and only
there, another bit splits it. A shard is named by its bits, so an enlarged
corpus splits some shards and leaves all others as they are.

The sizes of all buckets for ``STEP`` further bits come from one aggregation
over cells, and each cell then takes the shortest prefix that fits. Only cells
that are still too large are looked at again, with the next bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut

STEP = 12


def shard_documents(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """``(doc_id, shard, shard_bytes, shard_rows, fits)`` for each row of ``docs``.

    ``shard`` holds the hash bits that name the shard, none if all documents
    fit in one. Sizes count the UTF-8 bytes of ``text``, null as none. Rows with
    one id always share a shard; only a shard that holds a single id can exceed
    the limit, and has ``fits`` false. An empty table gives an empty result.
    """
    rows = cut(
        docs.select("doc_id", F.xxhash64("doc_id").alias("h"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    )
    directory, open_cells, bits = None, rows, 0
    while True:
        found = cut(_shortest_fit(open_cells, bits, min(bits + STEP, 64), max_bytes))
        settled = found.where("depth is not null")
        directory = settled if directory is None else directory.union(settled)
        bits = min(bits + STEP, 64)
        large = found.where("depth is null").select("cell")
        if large.isEmpty():
            break
        open_cells = open_cells.withColumn("cell", _prefix(F.col("h"), bits)).join(large, "cell", "left_semi").drop("cell")
    placed = None
    for depth in range(STEP, bits + STEP, STEP):
        level = directory.where(F.col("level") == min(depth, 64))
        part = rows.withColumn("cell", _prefix(F.col("h"), min(depth, 64))).join(level, "cell")
        placed = part if placed is None else placed.union(part)
    name = F.substring(F.lpad(F.bin("h"), 64, "0"), F.lit(1), F.col("depth"))
    return placed.select(
        "doc_id", name.alias("shard"), "shard_bytes", "shard_rows", (F.col("shard_bytes") <= max_bytes).alias("fits")
    )


def _prefix(hashed: Column, bits: int | Column) -> Column:
    """The leading ``bits`` of a 64-bit hash, at least one."""
    return F.call_function("shiftrightunsigned", hashed, (F.lit(64) - bits).cast("int"))


def _shortest_fit(rows: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """For each cell of ``high`` bits the shortest prefix, from ``low`` bits on, whose bucket fits; null if none does."""
    cells = cut(
        rows.groupBy(_prefix(F.col("h"), high).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), (F.min("h") == F.max("h")).alias("single")
        )
    )
    above = cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")).withColumn(
        "bucket", F.expr(f"if(depth = 0, 0, shiftrightunsigned(cell, {high} - depth))")
    )
    sizes = above.groupBy("depth", "bucket").agg(F.sum("bytes").alias("all_bytes"), F.sum("rows").alias("all_rows"))
    settled = (F.col("all_bytes") <= max_bytes) | (F.col("single") & (F.col("depth") == high))
    first = F.min(F.when(settled, F.struct("depth", "all_bytes", "all_rows")))
    return (
        above.join(cut(sizes), ["depth", "bucket"])
        .groupBy("cell")
        .agg(first.alias("f"))
        .select(
            "cell", F.lit(high).alias("level"), "f.depth", F.col("f.all_bytes").alias("shard_bytes"), F.col("f.all_rows").alias("shard_rows")
        )
    )
