"""Toxicity scores by a support vector machine on a gapped string kernel.

The kernel compares two words by the letter triples they share as
subsequences. A triple counts less for every character skipped inside it, and
characters that are not letters are only ever skipped, so ``mo-r.on`` stays
close to ``moron`` and an unseen ending leaves a word close to its stem.

Training looks at the sentences of labelled texts. A sentence is as toxic as
its worst word, so the label rests on the words that toxic sentences hold in
more surroundings than chance allows; against them stand the clean words most
like them. Nyström landmarks, words drawn from both kinds, turn the kernel into
a short feature vector, and a linear machine is fitted on that.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut

#: Letters are told apart by 5 bits: a-z, and five classes for all other letters.
ALPHABET = 32
#: Weight of a triple for each character skipped inside it.
GAP = 0.6
#: The kernel is this power of the normalised sum over shared triples, so that only close words count.
POWER = 3
#: Words whose normalised sum stays below this for every toxic landmark count as unlike all of them.
NEAR = 0.5
#: A toxic word is held by so many times the share of toxic texts as of clean ones; some labels are wrong, some texts quote.
MORE_OFTEN = 10
#: A toxic word is a landmark of its own unless its normalised sum with an earlier landmark reaches this.
COVERED = 0.75
#: Longer words are compared in overlapping windows of this many characters.
WINDOW = 20
#: Words known to a Python worker before it forgets them all.
REMEMBERED = 400_000
SPELLED_OUT = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted machine: triple weights of each landmark, the landmarks' coefficients, and the offset."""

    landmarks: np.ndarray
    bounds: list[np.ndarray]
    coefficients: np.ndarray
    offset: float

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the boundary, -1 at least; positive is toxic."""
        owner, pieces = _windows(words)
        out = np.full(len(words), -1.0)
        for rows, kernel in _near(pieces, self.landmarks, self.bounds):
            np.maximum.at(out, owner[rows], kernel @ self.coefficients + self.offset)
        return out


#: The model of labels that show no toxic words.
NOTHING_TOXIC = ToxicityModel(np.zeros((ALPHABET**3, 1), np.float32), [np.zeros((ALPHABET**3, 1), np.float32)], np.zeros(1), -1.0)


def _bare(word: Column | str) -> Column:
    return F.btrim(word, F.lit(".,;:!?\"'()[]*-"))


def _usable(word: Column | str) -> Column:
    return F.length(word).between(3, WINDOW)


def _surprise(toxic: Column, clean: Column, rate: float) -> Column:
    """Minus the logarithm of a bound on the chance that so many finds of all are toxic, if each is at ``rate``."""
    both = toxic + clean
    part = lambda n, expected: F.when(n > 0, n * F.log(n / both / expected)).otherwise(0.0)
    return part(toxic, rate) + part(clean, 1 - rate)


def labelled_texts(docs: DataFrame, labels: DataFrame, toxic: int = 20_000, clean: int = 40_000) -> DataFrame:
    """``(text, toxic)`` for at most ``toxic`` toxic and ``clean`` clean rows of ``labels``, drawn by the hash of their ids.

    Both tables have a ``doc_id``, ``labels`` also ``toxic`` (0 or 1). The bounds make a fit cost the
    same at any size: the drawn ids are sent to the documents, and no other text is moved.
    """
    part = lambda kind, most: labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(part(1, toxic).union(part(0, clean))), "doc_id").drop("doc_id")


def fit_toxicity(labelled: DataFrame, max_words: int = 2000, clean_landmarks: int = 50, stem: int = 4, penalty: float = 10.0) -> ToxicityModel:
    """Fit the machine on ``text`` and ``toxic`` (0 or 1) of ``labelled``.

    Words are counted over all labelled texts, copies once. The fit itself takes at most
    ``max_words`` words of either kind, those with most evidence first; every toxic one of
    them has a landmark near it. Rows without label or text are ignored. Without evidence
    of toxic words the model finds no text toxic.
    """
    texts = cut(labelled.where("toxic is not null and text is not null").select("text", "toxic").distinct())
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not totals["toxic"] or totals["toxic"] == totals["all"]:
        return NOTHING_TOXIC
    # A toxic text has clean words too, and near copies repeat them. So a word's evidence is the
    # number of different words it follows in toxic sentences, which copies do not raise.
    sentences = texts.where("toxic = 1").select(F.explode(F.split(F.lower("text"), r"[.!?]\s|\n")).alias("sentence"))
    words = sentences.select(F.split("sentence", " ").alias("words"))
    paired = words.withColumn("before", F.concat(F.array(F.lit("")), "words"))
    follows = paired.select(F.explode(F.arrays_zip("words", "before")).alias("w"))
    found = follows.select(_bare("w.words").alias("word"), F.col("w.before").alias("before")).where(_usable("word")).distinct()
    # Stems are counted along with the words, marked by a star, which no bare word begins with.
    stem_of = lambda word: F.concat(F.lit("*"), F.substring(word, 1, stem))
    surroundings = found.select(F.explode(F.array("word", stem_of("word"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("toxic"))
    held = texts.select("toxic", F.filter(F.array_distinct(F.transform(F.split(F.lower("text"), "[ \n]"), _bare)), _usable).alias("words"))
    holding = (
        held.select("toxic", F.explode(F.array_distinct(F.concat("words", F.transform("words", stem_of)))).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic_texts"), F.sum(1 - F.col("toxic")).alias("clean_texts"))
    )
    counted = cut(holding.join(surroundings, "word", "left").na.fill(0))
    is_stem = F.col("word").startswith("*")
    rate = totals["toxic"] / totals["all"]
    # Evidence this strong is beyond chance for any of the words.
    needed = math.log(20 * max(1, counted.where(~is_stem).count()))
    often = (F.col("toxic_texts") > 0) & (F.col("toxic_texts") * (1 - rate) >= MORE_OFTEN * rate * F.col("clean_texts"))
    evidence = _surprise(F.col("toxic"), F.col("clean_texts"), rate)
    stems = counted.where(is_stem & often & (evidence >= 2 * needed)).select(F.col("word").alias("stem"))
    by_stem = counted.where(~is_stem & often).join(stems, stem_of("word") == F.col("stem"))
    by_word = counted.where(~is_stem & often & (evidence >= needed))
    bad = (
        by_stem.select("word", "toxic").union(by_word.select("word", "toxic")).distinct()
        .orderBy(F.desc("toxic"), "word").limit(max_words).collect()
    )
    if not bad:
        return NOTHING_TOXIC
    toxic_words = [r["word"] for r in bad]
    centres = spread_out(toxic_words)
    table = _features(centres)
    bounds = _bounds(table)

    @F.arrow_udf("double")
    def likeness(words: pa.Array) -> pa.Array:
        out = np.zeros(len(words))
        for rows, kernel in _near(words.to_pylist(), table, bounds):
            out[rows] = kernel.max(1)
        return pa.array(out)

    # Clean words that look like toxic ones teach the most; all clean words are searched for them.
    alike = counted.where(~is_stem & ~often).select("word", likeness("word").alias("alike"))
    good = alike.orderBy(F.desc("alike"), "word").limit(max_words)
    return fit_words(toxic_words, [r["word"] for r in good.collect()], centres, clean_landmarks, penalty)


def spread_out(words: list[str], block: int = 256) -> list[str]:
    """Landmarks for ``words``: each word without an earlier landmark near it, in alphabetical order."""
    chosen: list[str] = []
    table = np.zeros((ALPHABET**3, 0), np.float32)
    for at in range(0, len(words), block):
        part = _features(words[at : at + block])
        among, nearest = part.T @ part, (table.T @ part).max(0, initial=0)
        taken: list[int] = []
        for k in range(part.shape[1]):
            if max(nearest[k], among[k, taken].max(initial=0)) < COVERED:
                taken.append(k)
        chosen += [words[at + k] for k in taken]
        table = np.hstack([table, part[:, taken]])
    return sorted(chosen)


def fit_words(bad: list[str], good: list[str], toxic_landmarks: list[str], clean_landmarks: int, penalty: float) -> ToxicityModel:
    """The machine that parts two lists of words, most telling words first."""
    bounds = _bounds(_features(toxic_landmarks))
    centres = toxic_landmarks + good[:clean_landmarks]
    table = _features(centres)

    def kernel(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(centres)))
        for rows, values in _near(words, table, bounds):
            out[rows] = values
        return out

    values, vectors = np.linalg.eigh(kernel(centres) + 1e-3 * np.eye(len(centres)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = np.vstack([kernel(bad), kernel(good)]) @ whiten
    y = np.r_[np.ones(len(bad)), -np.ones(len(good))]
    cost = np.where(y > 0, len(y) / len(bad), len(y) / max(1, len(good))) * penalty / 2
    ridge = np.eye(len(centres))
    w, offset = np.zeros(len(centres)), -1.0  # a word unlike all landmarks lies at -1
    for _ in range(50):  # Newton steps on the squared hinge loss; they end when the support set is stable
        support = y * (x @ w + offset) < 1
        s, c = x[support], cost[support]
        new = np.linalg.solve(ridge + (s * c[:, None]).T @ s, (s * c[:, None]).T @ (y[support] - offset))
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return ToxicityModel(table, bounds, whiten @ w, offset)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a text from 0 to 1, by its worst word; null and empty texts get the score of no evidence."""
    known: dict[str, float] = {}

    def worst(texts: list[str | None]) -> list[float]:
        words = [{*(t or "").lower().split(), *_spelled_out(t or "")} for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set().union(*words).difference(known))
        known.update(zip(new, model.margins(new).tolist()))
        return [max(map(known.__getitem__, w), default=-1.0) for w in words]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [m for at in range(0, len(texts), 500) for m in worst(texts[at : at + 500].to_pylist())]
        return pa.array(1 / (1 + np.exp(0.85 - 4 * np.clip(np.array(margins, float), -5, 5))), pa.float64())

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for each row of ``docs``, repeated rows included.

    ``predicted`` is 1 from ``threshold`` on. An empty table gives an empty result.
    """
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _spelled_out(text: str) -> list[str]:
    """Words written with a space after each letter."""
    return [m.replace(" ", "").lower() for m in SPELLED_OUT.findall(text)]


def _windows(words: list[str]) -> tuple[np.ndarray, list[str]]:
    owner, pieces = [], []
    for k, word in enumerate(words):
        starts = range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2) if len(word) > WINDOW else (0,)
        for at in starts:
            owner.append(k)
            pieces.append(word[at : at + WINDOW])
    return np.array(owner, int), pieces


@lru_cache(maxsize=None)
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all triples in a word, and their weights."""
    at = np.array(list(combinations(range(length), 3)), int).reshape(-1, 3)
    return at, (GAP ** (at[:, 2] - at[:, 0] - 2.0)).astype(np.float32)


def _triples(words: list[str], block: int = 2_000_000):
    """For words of equal length: their rows, triple codes, and (weights, norms)."""
    lengths = np.fromiter(map(len, words), int, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    letter = np.zeros(len(points), np.int32)
    plain = (points >= 97) & (points <= 122)
    letter[plain] = points[plain] - 96
    other = points >= 0xAA
    letter[other] = 27 + points[other] % 5
    for length in np.unique(lengths[lengths >= 3]):
        at, weight = _places(int(length))
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, max(1, len(rows) * len(at) // block)):
            codes = letter[starts[part][:, None] + np.arange(length)]
            a, b, c = (codes[:, at[:, k]] for k in range(3))
            letters = (a > 0) & (b > 0) & (c > 0)
            norm = np.sqrt(letters @ weight**2)
            yield part, np.where(letters, (a * ALPHABET + b) * ALPHABET + c, 0), (weight, np.maximum(norm, 1e-9))


def _features(words: list[str]) -> np.ndarray:
    """Normalised triple weights of each word, one column a word."""
    table = np.zeros((ALPHABET**3, len(words)), np.float32)
    for rows, triples, (weight, norm) in _triples(words):
        for row, codes, size in zip(rows, triples, norm):
            np.add.at(table[:, row], codes, weight / size)
    table[0] = 0
    return table


def _bounds(toxic: np.ndarray) -> list[np.ndarray]:
    """Per triple the largest weight in all toxic landmarks, and in each group of neighbouring ones.

    Summed over a word's triples these bound its kernel with any of them.
    """
    return [np.ascontiguousarray(np.maximum.reduceat(toxic, np.arange(0, toxic.shape[1], n), 1)) for n in (toxic.shape[1], 6)]


def _near(words: list[str], table: np.ndarray, bounds: list[np.ndarray]):
    """Rows of the words that come near a toxic landmark, and their kernel with all landmarks (columns of ``table``)."""
    for rows, triples, (weight, norm) in _triples(words):
        near = np.arange(len(rows))
        for bound in bounds:
            kept = [part[_sums(bound, triples[part], weight).max(1) >= NEAR * norm[part]] for part in _parts(near, weight, bound)]
            near = np.concatenate(kept)
        for part in _parts(near, weight, table):
            if len(part):
                yield rows[part], (_sums(table, triples[part], weight) / norm[part, None]) ** POWER


def _parts(rows: np.ndarray, weight: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) * len(weight) * table.shape[1] // 4_000_000 + 1)


def _sums(table: np.ndarray, triples: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.matmul(weight, table[triples])
