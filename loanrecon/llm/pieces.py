"""Encoding texts into vocabulary pieces and back, with a unigram model.

A text's encoding is the split into pieces with the highest sum of log scores.
Candidate pieces come from a double-array trie over UTF-8 bytes. A piece holds
white space only in front, so the best split of a text is the best split of
each word with the spaces before it; equal words are split once. Words are
split many at a time: one step of the search advances all of them together.

A character that no piece covers becomes one piece for each of its bytes. The
whitespace marker stands for a space only in the vocabulary: should a text hold
the marker itself, it is spelled in bytes, so decoding restores every text.
"""

from __future__ import annotations

import math
import os
import re
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
#: How much less an uncovered character scores than the rarest piece.
UNKNOWN = 10.0
REMEMBERED = 400_000
SEGMENT = re.compile(" *[^ ]+| +")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes with their log scores, the ids of single bytes, and the trie over the pieces."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    unknown: float


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary in a SentencePiece model file, by default the one in the folder TOKENIZER_DIR names.

    A model of merges states ranks, not log scores; a piece of rank ``r`` then
    scores as under Zipf's law, ``-log(r)`` up to a constant.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        content = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    spec = sentencepiece_model_pb2.ModelProto.FromString(content).trainer_spec
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    single = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    scores = {i: model.get_score(i) for i in ids if i not in special and not model.is_byte(i)}
    if spec.model_type == spec.BPE:
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
        scores = {i: -math.log(r + 1) - total for r, i in enumerate(ranked)}
    pieces = [b"" if i in special else model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
    for value, i in single.items():
        pieces[i] = bytes([value])
    return build_vocabulary(pieces, scores, single)


def build_vocabulary(pieces: list[bytes], scores: dict[int, float], single: dict[int, int]) -> Vocabulary:
    """A vocabulary from pieces, the log scores of those used in the search, and the id of each byte's piece."""
    if len(single) != 256:
        raise ValueError("the vocabulary lacks pieces for single bytes")
    if any(b" " in pieces[i].lstrip(b" ") for i in scores):
        raise ValueError("a piece holds white space after other characters")
    tree: dict = {}
    for i in scores:
        node = tree
        for byte in pieces[i]:
            node = node.setdefault(byte + 1, {})
        node[0] = i
    size = 1 << 16
    base, check, owner = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0] = 0
    waiting, free, wide = deque([(0, tree)]), 257, 1  # the first gap, and where nodes with several children go
    while waiting:
        at, node = waiting.popleft()
        owner[at] = node.get(0, -1)
        codes = np.array([c for c in node if c], np.int64)
        if not len(codes):
            continue
        while check[free] >= 0:
            free += 1
        start = max(1, free - int(codes[0])) if len(codes) == 1 else wide
        while True:
            if start + 600 > len(check):
                base, check, owner = (np.r_[x, np.full(len(x), fill, np.int32)] for x, fill in ((base, 0), (check, -1), (owner, -1)))
            if (check[start + codes] < 0).all():
                break
            start += 1
        wide = start if len(codes) > 1 else wide
        base[at] = start
        check[start + codes] = at
        waiting.extend((start + c, node[c]) for c in codes.tolist())
    known = np.append(np.array([scores.get(i, -np.inf) for i in range(len(pieces))]), -np.inf)
    single_ids = np.array([single[b] for b in range(256)], np.int32)
    return Vocabulary(pieces, single_ids, base, check, owner, known[owner], min(scores.values()) - UNKNOWN)


def split_words(vocabulary: Vocabulary, words: list[str], block: int = 200_000) -> list[bytes]:
    """For each word, the ids of its best split as packed 32-bit numbers; of equal splits the longer last piece wins."""
    raw = [w.encode() for w in words]
    order = sorted(range(len(raw)), key=lambda k: len(raw[k]))
    out = [b""] * len(raw)
    while order:  # longest words first, so many at a time that they have ``block`` bytes
        rows = order[-max(1, block // len(raw[order[-1]])) :]
        del order[-len(rows) :]
        for row, ids in zip(rows, _split_block(vocabulary, [raw[k] for k in rows])):
            out[row] = ids
    return out


def _split_block(v: Vocabulary, words: list[bytes]) -> list[bytes]:
    n, sizes = len(words), np.array([len(w) for w in words])
    width = int(sizes.max())
    text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
    inside = np.arange(width) < sizes[:, None]
    codes = np.where(inside, text.astype(np.int64) + 1, 0)
    begins = inside & ((text & 0xC0) != 0x80)
    best = np.full((width + 1, n), -np.inf)
    best[0] = 0
    piece = np.full((width + 1, n), -1, np.int32)
    back = np.tile(np.maximum(np.arange(width + 1) - 1, 0)[:, None], n)  # one byte, unless a piece ends there
    for i in range(width):
        rows = np.flatnonzero(begins[:, i])
        if not len(rows):
            continue
        lead = text[rows, i]
        length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        node, alive, start = np.zeros(len(rows), np.int64), rows, best[i, rows]
        covered = np.zeros(n, bool)
        for j in range(i, width):
            step = v.base[node] + codes[alive, j]
            on = (v.check[step] == node) & (codes[alive, j] > 0)
            if not on.any():
                break
            node, alive, start = step[on], alive[on], start[on]
            score = start + v.scores[node]
            better = score > best[j + 1, alive]
            hit = alive[better]
            best[j + 1, hit], piece[j + 1, hit], back[j + 1, hit] = score[better], v.ids[node[better]], i
            whole = alive[v.ids[node] >= 0]
            covered[whole[length[np.searchsorted(rows, whole)] == j + 1 - i]] = True
        bare = ~covered[rows]
        lost, end = rows[bare], i + length[bare]
        score = best[i, lost] + v.unknown
        better = score > best[end, lost]
        lost, end = lost[better], end[better]
        best[end, lost], piece[end, lost], back[end, lost] = score[better], -1, end - 1
    found, at, steps, rows = [], sizes.copy(), 0, np.arange(n)
    used = np.zeros(n, int)
    while len(rows := rows[at[rows] > 0]):
        here = at[rows]
        ids = piece[here, rows]
        column = np.zeros(n, np.int32)
        column[rows] = np.where(ids >= 0, ids, v.byte_ids[text[rows, here - 1]])
        found.append(column)
        used[rows] += 1
        at[rows] = back[here, rows]
    table = np.array(found[::-1], np.int32).reshape(-1, n).T.copy()
    packed, total = table.tobytes(), table.shape[1]
    return [packed[4 * (k * total + total - u) : 4 * (k + 1) * total] for k, u in enumerate(used.tolist())]


def _words(text: str) -> list[str]:
    """The words of a text, each without one of the spaces before it."""
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [w[1:] for w in SEGMENT.findall(" " + text)]


class Encoder:
    """Encodes and decodes texts; remembers the splits of words it has met, within a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text. A space is put in front, as before any other word; an empty text has no pieces."""
        words = [_words(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, split_words(self.vocabulary, [" " + w for w in new])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put in front; bytes that form no character are replaced."""
        found = b"".join(map(self.vocabulary.pieces.__getitem__, ids.tolist()))
        return found.removeprefix(b" ").decode("utf-8", "replace")


def encode_pieces(text: Column, vocabulary: Vocabulary) -> Column:
    """``struct(ids, restored)``: the piece ids of a text, and whether decoding them gave the text again."""
    encoder = Encoder(vocabulary)

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes, restored = [], [0], []
        for at in range(0, len(texts), 500):
            part = [t or "" for t in texts[at : at + 500].to_pylist()]
            for value, found in zip(part, encoder.encode(part)):
                ids.append(found)
                sizes.append(len(found))
                restored.append(encoder.decode(found) == value)
        flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(flat, pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["ids", "restored"])

    return encode(text)


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of piece ids; null stays null."""
    encoder = Encoder(vocabulary)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([None if x is None else encoder.decode(np.array(x, int)) for x in lists.to_pylist()], pa.string())

    return decode(ids)


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary, *others: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, restored)`` and the columns ``others`` for each row of ``docs``; a null text counts as empty."""
    made = docs.select("doc_id", encode_pieces(F.col("text"), vocabulary).alias("made"), *others)
    return made.select("doc_id", "made.ids", F.size("made.ids").alias("n_tokens"), "made.restored", *others)
