"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles. Fingerprints that differ in at most ``max_bits`` bits are
linked. With ``k`` bits changed at least ``8 - k`` of the eight bytes stay as
they are, so the inverted index has one posting list for every choice of
``8 - k`` byte positions and the bytes found there: two fingerprints meet in a
list exactly if they reach the guaranteed number of equal bytes. The count
filter is thus applied while indexing, not by tallying the far longer lists of
single bytes. Pairs that meet are then verified bit by bit.

Members of a list differ in ``k`` bytes only, so for the usual distance of two
bits no list is longer than 65,536 fingerprints, whatever the number of copies.
Lists up to ``SMALL`` members are compared pair by pair; in longer ones each
member is looked up under every allowed change of bits, and links lead to the
group's first member, so that output stays in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrecon.llm.exact_dedup import keep_rows
from loanrecon.llm.shared import cut
from loanrecon.operators.components import connected_components

SEED = 42
SMALL = 48


def fingerprint_of(text: str | None, width: int = 3) -> int:
    """The fingerprint of one text, as an unsigned number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = min(width, len(words))
    starts = np.r_[0, ends[: len(words) - last]].tolist()
    stops = (ends[last - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 16384):
        bits = np.unpackbits(hashes[at : at + 16384].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, width: int = 3) -> Column:
    """Fingerprint as a signed 64-bit number; shingles have ``width`` words, a shorter text is one shingle."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def simhash_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` bits, directly or over others.

    The first column of ``fingerprints`` holds distinct signed 64-bit numbers.
    """
    choices = list(combinations(range(8), 8 - max_bits))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            octets = prints.view(np.uint8).reshape(-1, 8).astype(np.int64)
            for n, chosen in enumerate(choices):
                key = np.full(len(prints), n, np.int64)
                for position in chosen:
                    key = key << 8 | octets[:, position]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints)], ["posting", "print"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy()]
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last list may go on
            yield _links(keys[:whole], prints[:whole], max_bits)
            keys, prints = keys[whole:], prints[whole:]
        yield _links(keys, prints, max_bits)

    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    postings = fingerprints.select(F.col(fingerprints.columns[0]).alias("print")).mapInArrow(
        post, "posting long, print long"
    )
    together = postings.repartition("posting").sortWithinPartitions("posting", "print")
    return together.mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id, component, text_sha256)`` for each row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id reachable over links between fingerprints, the row's own included.
    Null and blank texts have fingerprint zero and are linked like any other.
    A null doc_id never names a component unless all its members lack an id, so
    ``component``, a fingerprint, tells components apart.
    """
    sha = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    made = cut(docs.select("doc_id", simhash(F.col("text"), width).alias("print"), sha))
    prints = cut(made.groupBy("print").agg(F.min("doc_id").alias("first")))
    reached = connected_components(simhash_links(prints.select("print"), max_bits))
    grouped = cut(prints.join(reached, F.col("print") == F.col("id"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    ))
    smallest = cut(grouped.groupBy("component").agg(F.min("first").alias("component_id")))
    named = cut(grouped.join(smallest, "component").select("print", "component", "component_id"))
    return made.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "component", "text_sha256"
    )


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Should several texts of a group carry that id, or none have an id, the one whose SHA-256 comes first stays.
    """
    first = near_duplicates(docs, width, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    texts = first.groupBy("component", "doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("rows"))
    chosen = texts.groupBy("component").agg(F.min(F.struct("text_sha256", "doc_id", "rows")).alias("c"))
    return keep_rows(docs, chosen.select("c.doc_id", "c.text_sha256", "c.rows"))


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Verified links within runs of equal ``keys``."""
    found = [np.empty((0, 2), np.int64)]
    if len(keys):
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        left = np.repeat(sizes, sizes)
        for step in range(1, min(SMALL, int(sizes.max()))):
            a = np.flatnonzero((keys[step:] == keys[:-step]) & (left[step:] <= SMALL))
            near = np.bitwise_count((prints[a] ^ prints[a + step]).view(np.uint64)) <= max_bits
            found.append(np.c_[prints[a[near]], prints[a[near] + step]])
        for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            found.append(_links_of_long_list(prints[start : start + size], max_bits))
    links = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _links_of_long_list(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Each member linked to the first member of its group, for fingerprints that share all but ``max_bits`` bytes."""
    prints = np.sort(prints.view(np.uint64))
    varying = np.bitwise_or.reduce(prints ^ prints[0])
    bits = [np.uint64(1 << k) for k in range(64) if int(varying) >> k & 1]
    changes = [*bits, *(a | b for a, b in combinations(bits, 2))] if max_bits == 2 else bits
    partners = []
    for change in changes:
        at = np.minimum(np.searchsorted(prints, prints ^ change), len(prints) - 1)
        hit = np.flatnonzero(prints[at] == prints ^ change)
        partners.append((hit, at[hit]))
    first = np.arange(len(prints))
    while True:
        new = first.copy()
        for a, b in partners:
            np.minimum.at(new, a, new[b])
        new = new[new]
        if (new == first).all():
            break
        first = new
    linked = np.flatnonzero(first != np.arange(len(prints)))
    return np.c_[prints[first[linked]], prints[linked]].view(np.int64)
