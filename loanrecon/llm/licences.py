"""Licence notices in texts, found through a positional index of rare words.

One pass over the texts notes where the words of the licence templates stand.
Counts over all texts then tell which word of a template is rarest. Only places
of that word are looked up; the words around it must stand at the template's
relative positions, the mandatory key phrase in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut, lowered

#: Characters that end a word: ASCII other than digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence label, the phrase that must stand in full, and the words usual before it."""

    label: str
    phrase: tuple[str, ...]
    before: tuple[str, ...] = ()


def template(label: str, phrase: str, before: str = "") -> Template:
    return Template(label, tuple(phrase.split()), tuple(before.split()))


#: Phrases whose places are counted in every report.
BASE = (
    template("cc-by", "cc by"),
    template("gpl", "general public license"),
    template("reserved", "all rights reserved"),
)
#: Further licences; the words before a phrase raise the score but are not needed.
NAMED = (
    template("agpl", "affero general public license", "gnu"),
    template("apache", "apache license", "licensed under the"),
    template("bsd", "bsd license", "released under the"),
    template("cc-by-nc", "cc by nc", "licensed under"),
    template("cc-by-nd", "cc by nd", "licensed under"),
    template("cc-by-sa", "cc by sa", "licensed under"),
    template("creative-commons", "creative commons", "licensed under a"),
    template("lgpl", "lesser general public license", "gnu"),
    template("mit", "mit license", "released under the"),
    template("mpl", "mozilla public license", "subject to the terms of the"),
)


def word_places(docs: DataFrame, vocabulary: set[str]) -> DataFrame:
    """``(doc_id, n_words, hits)`` for each row: how many words a text has, and where those of ``vocabulary`` stand."""
    words = F.split(lowered(F.col("text")), BETWEEN)
    first_empty = (F.get(words, F.lit(0)) == "").cast("int")
    hit = lambda w, i: F.when(w.isin(sorted(vocabulary)), F.struct(i.alias("at"), w.alias("word")))
    hits = F.filter(F.transform(words, hit), lambda h: h.isNotNull())
    noted = docs.select(
        "doc_id",
        F.size(F.array_remove(words, "")).cast("long").alias("n_words"),
        first_empty.alias("shift"),
        hits.alias("hits"),
    )
    return cut(noted)


def scan_licences(docs: DataFrame, named: tuple[Template, ...] = NAMED) -> DataFrame:
    """One row for each row of ``docs`` with its licence labels.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of the
    ``BASE`` phrases, words counted from 0; ``base_labels`` and ``labels`` are
    distinct, sorted and comma-joined, empty without any. ``score`` is the
    largest share of a template's words found in place, 0 without a label.
    A null text counts as empty; repeated rows get equal results.
    """
    templates = [*BASE, *named]
    common = {"a", "of", "the", "this", "to"}  # too frequent to be worth noting
    vocabulary = {w for t in templates for w in (*t.phrase, *t.before)} - common
    noted = word_places(docs, vocabulary)
    frequency = {
        r["word"]: r["count"]
        for r in noted.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count().collect()
    }
    places = [_places(t, frequency) for t in templates]
    found = noted.select(
        "doc_id", "n_words", "shift", *(p.alias(f"p{n}") for n, p in enumerate(places))
    )
    base = F.concat(*(F.transform(f"p{n}", lambda p: p["at"]) for n in range(len(BASE))))
    label = lambda count: F.array_join(
        F.array_sort(F.array_compact(F.array(*(F.when(F.size(f"p{n}") > 0, F.lit(templates[n].label)) for n in range(count))))), ","
    )
    scores = F.flatten(F.array(*(F.transform(f"p{n}", lambda p: p["score"]) for n in range(len(templates)))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        (F.array_min(base) - F.col("shift")).cast("long").alias("first_word"),
        (F.array_max(base) - F.col("shift")).cast("long").alias("last_word"),
        label(len(BASE)).alias("base_labels"),
        label(len(templates)).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def _places(t: Template, frequency: dict[str, int]) -> Column:
    """Starts of the template's phrase in ``hits``, each with the share of the template's words in place.

    All words of a phrase are noted, so a phrase in full is a run of entries
    of ``hits``, and the entry of its rarest word leads to the others.
    """
    rarest = min(range(len(t.phrase)), key=lambda k: frequency.get(t.phrase[k], 0))
    usual = [(k - len(t.before), w) for k, w in enumerate(t.before) if w not in ("a", "of", "the", "this", "to")]

    def start(h: Column, i: Column) -> Column:
        entry = lambda k: F.get("hits", i + k - rarest)
        full = h["word"] == t.phrase[rarest]
        for k, word in enumerate(t.phrase):
            if k != rarest:
                full = full & (entry(k)["word"] == word) & (entry(k)["at"] == h["at"] + k - rarest)
        near = F.slice("hits", F.greatest(i - rarest - len(t.before) + 1, F.lit(1)), F.greatest(F.least(i - rarest, F.lit(len(t.before))), F.lit(0))) if usual else None
        share = F.lit(float(len(t.phrase)))
        for offset, word in usual:
            at = h["at"] - rarest + offset
            share = share + F.when(F.array_contains(near, F.struct(at.alias("at"), F.lit(word).alias("word"))), 1.0).otherwise(0.0)
        found = F.struct((h["at"] - rarest).alias("at"), (share / (len(t.phrase) + len(usual))).alias("score"))
        return F.when(i >= rarest, F.when(full, found))

    return F.filter(F.transform("hits", start), lambda p: p.isNotNull())
