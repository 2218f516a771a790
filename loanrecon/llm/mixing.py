"""Mixing the documents of several sources in the order of target weights.

Every source releases its documents in blocks. A source of weight ``w`` should
have had ``w * t`` blocks in the first ``t`` slots, so its block ``i`` may not
start before slot ``floor(i / w)`` and must be done by ``ceil((i + 1) / w)``.
Serving the released block with the earliest deadline keeps every source less
than one block from its share at any slot (a Pfair schedule).

Such a schedule is made slot by slot, but it can be cut. What was served before a
slot depends only on the blocks whose time spans it, so a run-up as long as the
longest of those times finds it. Tasks therefore schedule separate stretches of
slots, and these fit together as one schedule.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut

#: Slots that a task schedules at a time, unless the rarest source needs longer run-ups.
STRETCH = 1 << 16


def whole_weights(weights: dict[str | None, float]) -> dict[str | None, int]:
    """``weights`` as whole numbers, exact to about one in 2**40 of their sum, so that no rounding adds up over the slots."""
    if any(not w > 0 or math.isinf(w) for w in weights.values()):
        raise ValueError("weights must be positive and finite")
    total = sum(weights.values())
    return {s: max(1, round(w / total * (1 << 40))) for s, w in sorted(weights.items(), key=lambda x: (x[0] is None, x[0] or ""))}


def schedule(weights: list[int], start: int, stop: int) -> Iterator[tuple[int, int]]:
    """The source, by its position in ``weights``, and its block served in each slot from ``start`` to before ``stop``.

    Stretches that are scheduled apart join up without a gap or a repeated block.
    """
    return _serve(weights, _served_before(weights, start), start, stop, _served_before(weights, stop))


def _served_before(weights: list[int], slot: int) -> list[int]:
    """Blocks that each source has had before ``slot``."""
    whole = sum(weights)
    start = max(0, slot + whole // -min(weights))  # no block that is open at ``slot`` was released earlier
    served = [start * w // whole for w in weights]
    begun = [n for n, w in enumerate(weights) if start * w % whole]
    for n in sorted(begun, key=lambda n: -((served[n] + 1) * whole // -weights[n]))[: start - sum(served)]:
        served[n] += 1
    for n, _ in _serve(weights, list(served), start, slot):
        served[n] += 1
    return served


def _serve(weights: list[int], served: list[int], start: int, stop: int, upto: list[int] | None = None) -> Iterator[tuple[int, int]]:
    """Serve released blocks by earliest deadline; with ``upto``, just the blocks before it, all of them by ``stop``."""
    whole = sum(weights)
    waiting = [(block * whole // weights[n], n, block) for n, block in enumerate(served) if not upto or block < upto[n]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    for slot in range(start, stop):
        while waiting and waiting[0][0] <= slot:
            _, n, block = heapq.heappop(waiting)
            due = -((block + 1) * whole // -weights[n])
            heapq.heappush(ready, (min(due, stop) if upto else due, n, block))
        _, n, block = heapq.heappop(ready)
        yield n, block
        if not upto or block + 1 < upto[n]:
            heapq.heappush(waiting, ((block + 1) * whole // weights[n], n, block + 1))


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """Target weight of each source: its number of documents to ``power``, which lifts small sources.

    One row for each source reaches the driver; a null source is a source too.
    """
    return {r["source"]: r["count"] ** power for r in docs.groupBy("source").count().collect()}


def mix(docs: DataFrame, weights: dict[str | None, float], block_rows: int = 32) -> DataFrame:
    """``(doc_id, source, block, slot, place)`` for each row of ``docs``.

    Read in the order of ``slot`` and ``place``, the documents follow the
    target weights. Documents of a source come in a pseudo-random order, in
    blocks of ``block_rows``. All documents are placed: once a source has run
    out its slots stay empty and the others keep their proportions. Repeated
    rows are placed each; a source without weight raises an error. An empty
    table gives an empty result, and other columns of ``docs`` are not read.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("doc_id", "source").alias("h"))
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}  # one row for each source
    missing = set(sizes) - set(weights)
    if missing:
        raise ValueError(f"no target weight for {sorted(map(str, missing))[:5]}")
    # Numbering a source takes two levels, so that no task ever holds a whole source.
    total = sum(sizes.values())
    parts = max(1, total // max(256, math.isqrt(total)))
    rows = cut(rows.withColumn("part", F.pmod(F.shiftright("h", 8), F.lit(parts))))
    within = Window.partitionBy("source", "part").orderBy("h", "doc_id")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("source", "part").count()
    offsets = cut(counts.select("source", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    nth = F.col("nth") + F.col("offset")
    numbered = rows.withColumn("nth", F.row_number().over(within) - 1).alias("r").join(
        offsets.alias("o"), F.expr("r.source <=> o.source and r.part = o.part")
    ).select("doc_id", "r.source", F.floor(nth / block_rows).alias("block"), (nth % block_rows).cast("int").alias("place"))
    blocks = {s: -(-n // block_rows) for s, n in sizes.items()}
    slots = _timetable(docs, weights, blocks).alias("t")
    return numbered.alias("n").join(slots, F.expr("n.source <=> t.source and n.block = t.block")).select(
        "doc_id", "n.source", "n.block", "slot", "place"
    )


def _timetable(docs: DataFrame, weights: dict[str | None, float], blocks: dict[str | None, int]) -> DataFrame:
    """``(source, block, slot)`` for the given number of blocks of each source."""
    whole = whole_weights(weights)
    names, shares = list(whole), list(whole.values())
    end = max((-(n * sum(shares) // -whole[s]) for s, n in blocks.items()), default=0)
    length = max(STRETCH, 4 * sum(shares) // min(shares, default=1))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch.column(0).to_pylist()):
            served = enumerate(schedule(shares, start, min(start + length, end)), start)
            kept = [(names[n], block, slot) for slot, (n, block) in served if block < blocks.get(names[n], 0)]
            columns = zip(*kept) if kept else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["source", "block", "slot"]
            )

    stretches = -(-end // length)
    starts = docs.sparkSession.range(0, end, length, max(1, min(stretches, 10_000)))
    return starts.mapInArrow(slots, "source string, block long, slot long")


def placed(docs: DataFrame, weights: dict[str | None, float], block_rows: int = 32) -> DataFrame:
    """``(row, slot, place)``: every row of ``docs`` and where it stands in the order of :func:`mix`; equal rows share a place.

    The same rows get the same places however they are stored, so the order can be restored at any time.
    """
    digest = F.xxhash64("text")  # ids may be missing or repeat
    rows = docs.select(F.struct("doc_id", digest.alias("digest")).alias("doc_id"), "source")
    order = cut(mix(rows, weights, block_rows).groupBy("doc_id", "source").agg(F.min(F.struct("slot", "place")).alias("at")))
    keyed = docs.select(F.struct("*").alias("row"), digest.alias("digest"))
    same = (
        F.col("row.doc_id").eqNullSafe(F.col("doc_id.doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
        & (keyed["digest"] == F.col("doc_id.digest"))
    )
    return keyed.join(order, same).select("row", "at.slot", "at.place")


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float], block_rows: int = 32) -> DataFrame:
    """All rows of ``docs``, sorted over partitions and within them in the order of :func:`mix`.

    Files do not keep this order when they are read again; :func:`placed` restores it.
    """
    at = placed(docs, weights, block_rows)
    return at.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("row.*")
