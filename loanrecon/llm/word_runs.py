"""Stretches of words that may repeat elsewhere, found by the MinHash values of short windows.

The MinHash of a window is the smallest hash among its groups of ``GRAM`` words.
Neighbouring windows mostly share it, so a text needs one key for about every
eight words, and any two places with ``GRAM + WINDOW - 1`` equal words in a row
have a key in common, wherever their lines break.

The keys that stand in several places are kept as a bitmap of fixed size. A clash
there only lets a stretch through to the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 6, 15
#: The bitmap has 2 to this power bits.
BITS = 27
BASE = 0x9E3779B97F4A7C15
#: Texts are cut into words together until they have this many bytes.
CHUNK = 1 << 18
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: The constants of XXH64.
PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)

STRETCH = "struct<start int, line int, breaks array<int>, hashes binary, keys array<long>, at array<int>>"


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text, n_words, first_line, stretches)`` for each row with at least ``length`` words.

    ``text`` is the text's hash, ``first_line`` the line of its first word. A stretch is a part of it in which keys repeat
    at most ``length`` words apart, with ``length`` more words at both ends:
    ``start`` is its first word, ``line`` the line of that word, ``breaks`` the
    words at which later lines start, ``hashes`` a 32-bit hash of each word, and
    ``keys`` stand at the words ``at``. All words are counted from the text's start.
    """
    texts = docs.where(F.length("text") >= 2 * length - 1)
    slots = _repeated_keys(texts)
    kind = pa.struct([
        ("start", pa.int32()), ("line", pa.int32()), ("breaks", pa.list_(pa.int32())), ("hashes", pa.binary()),
        ("keys", pa.list_(pa.int64())), ("at", pa.list_(pa.int32())),
    ])

    @F.arrow_udf(f"struct<n_words int, first_line int, stretches array<{STRETCH}>>")
    def noted(column: pa.Array) -> pa.Array:
        counts, firsts, found = [], [], []
        for hashes, starts in _words(column):
            at, keys = _keys(hashes)
            slot = _slot(keys)
            repeated = (slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            at, keys = at[repeated], keys[repeated].view(np.int64)
            counts.append(len(hashes))
            firsts.append(int(np.searchsorted(starts, 0, "right")) - 1)
            found.append([])
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > length) + 1):
                if len(part) > 1:  # a passage of ``length`` words has several keys
                    a, b = max(0, at[part[0]] - length), at[part[-1]] + GRAM + length
                    line = int(np.searchsorted(starts, a, "right")) - 1
                    breaks = starts[line + 1 : np.searchsorted(starts, b)]
                    found[-1].append({
                        "start": a, "line": line, "breaks": breaks, "hashes": hashes[a:b].astype(np.uint32).tobytes(),
                        "keys": keys[part], "at": at[part],
                    })
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int32()), pa.array(firsts, pa.int32()), pa.array(found, pa.list_(kind))], ["n_words", "first_line", "stretches"]
        )

    return texts.select("doc_id", F.xxhash64("text").alias("text"), noted("text").alias("n")).select("doc_id", "text", "n.*").where(F.col("n_words") >= length)


def _repeated_keys(texts: DataFrame) -> np.ndarray:
    """The bitmap of keys that stand in different texts, or several times in one."""

    @F.arrow_udf("array<struct<key long, twice boolean>>")
    def keys(column: pa.Array) -> pa.Array:
        found = [np.unique(_keys(hashes)[1], return_counts=True) for hashes, _ in _words(column)]
        ends = np.cumsum([0, *(len(values) for values, _ in found)])
        values, counts = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.uint64), np.empty(0, int))
        fields = [pa.array(values.view(np.int64)), pa.array(counts > 1)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["key", "twice"]))

    placed = texts.select(F.xxhash64("text").alias("text"), F.explode(keys("text")).alias("k")).select("text", "k.*")
    repeated = placed.groupBy("key").agg(F.min("text").alias("a"), F.max("text").alias("b"), F.max("twice").alias("twice")).where("a < b or twice")
    slot = F.shiftrightunsigned("key", 64 - BITS) + 1  # Spark counts the bits of its bitmaps from 1
    parts = repeated.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    slots = np.zeros(1 << BITS - 3, np.uint8)
    for r in parts.toLocalIterator():  # 16 MB at most
        slots[(r["part"] - 1) * 4096 : r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return slots


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BITS)).astype(np.int64)


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hash of each word, and the word at which each line starts; case does not count."""
    part = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK
    for rows in np.split(np.arange(len(column)), np.flatnonzero(np.diff(part)) + 1):
        texts = [text or b"" for text in column.take(pa.array(rows)).cast(pa.binary()).to_pylist()]
        raw = b"\n".join(texts).lower()
        chars = np.frombuffer(raw, np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[chars], prepend=True, append=True))
        starts, stops = edges[::2], edges[1::2]
        hashes = _hashes(raw, starts, stops)
        lines = np.searchsorted(starts, np.flatnonzero(chars == ord("\n")))
        first = line = 0
        for text in texts:
            last_line = line + text.count(b"\n")
            last = lines[last_line] if last_line < len(lines) else len(hashes)
            yield hashes[first:last], np.concatenate([[0], lines[line:last_line] - first])
            first, line = last, last_line + 1


def _hashes(raw: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """XXH64 of many words at once; the words in ``raw`` that have 32 bytes or more are hashed one by one."""
    turned = lambda x, bits: x << np.uint64(bits) | x >> np.uint64(64 - bits)
    p1, p2, p3, p4, p5 = PRIMES
    size = stops - starts
    hashes = p5 + size.astype(np.uint64)
    at = np.where(size < 32, starts, stops)
    padded = raw + bytes(8)
    eights = np.ndarray(len(raw), "<u8", padded, strides=1)  # the eight bytes from each place on
    while len(left := np.flatnonzero(stops - at >= 8)):
        hashes[left] = turned(hashes[left] ^ turned(eights[at[left]] * p2, 31) * p1, 27) * p1 + p4
        at[left] += 8
    left = np.flatnonzero(stops - at >= 4)
    hashes[left] = turned(hashes[left] ^ (eights[at[left]] & np.uint64(0xFFFFFFFF)) * p1, 23) * p2 + p3
    at[left] += 4
    while len(left := np.flatnonzero(stops > at)):
        hashes[left] = turned(hashes[left] ^ (eights[at[left]] & np.uint64(0xFF)) * p5, 11) * p1
        at[left] += 1
    hashes = (hashes ^ hashes >> np.uint64(33)) * p2
    hashes = (hashes ^ hashes >> np.uint64(29)) * p3
    hashes ^= hashes >> np.uint64(32)
    for n in np.flatnonzero(size >= 32):
        hashes[n] = xxhash.xxh64_intdigest(raw[starts[n] : stops[n]])
    return hashes


def _keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the MinHash keys of all windows, each place once."""
    if len(hashes) < GRAM + WINDOW - 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams *= np.uint64(BASE)
        grams += hashes[k : k + len(grams)]
    grams = (grams ^ grams >> np.uint64(31)) * np.uint64(BASE)
    bits = np.uint64(len(grams).bit_length())
    least, size = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64), 1  # each hash ends in its place
    while size < WINDOW:
        step = min(size, WINDOW - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    at = (least & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    at = at[np.flatnonzero(np.diff(at, prepend=-1))]
    # The smallest hashes crowd the low end, so they are spread again before their first bits choose a slot.
    return at, (grams[at] ^ grams[at] >> np.uint64(29)) * np.uint64(BASE)
