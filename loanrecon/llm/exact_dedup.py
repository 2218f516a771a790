"""Exact deduplication of documents by content-defined chunk recipes.

Each text is cut where its own characters say so, which gives the same chunks
for the same passage wherever it stands. A chunk gets a short identifier, and
the chunk dictionary verifies it: where two different chunks (by SHA-256) share
one short identifier, both get longer ones. A document is then the ordered list
of its chunk identifiers, and documents with equal lists are equal. Texts never
cross a shuffle; only identifiers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut

#: A chunk ends after a line break or one of these character pairs, once it has
#: ``CHUNK_MIN`` characters, and after ``CHUNK_MAX`` characters in any case.
CHUNK_ENDS = "\\n|[,.;] [aeiou]|th[ae]|en[dt]|es "
CHUNK_MIN = 512
CHUNK_MAX = 4096


def chunks(text: Column) -> Column:
    """The chunks of ``text`` in order; joined together they are the text."""
    pattern = f"(?s).{{{CHUNK_MIN},{CHUNK_MAX - 2}}}?(?:{CHUNK_ENDS})|.{{1,{CHUNK_MAX}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def recipes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256, recipe)`` for every row of ``docs``.

    ``recipe`` lists the verified identifiers of the text's chunks. A null text
    counts as empty and has an empty recipe.
    """
    text = F.coalesce("text", F.lit(""))
    digests = F.transform(chunks(text), lambda c: F.unhex(F.sha2(c, 256)))
    cuts = cut(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), digests.alias("digests")))
    short = lambda digest: F.substring(digest, 1, 8)
    shared = (
        cuts.select(F.explode("digests").alias("digest"))
        .groupBy(short(F.col("digest")).alias("short"))
        .agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("short")
    )
    ambiguous = cut(shared)
    if ambiguous.isEmpty():
        return cuts.select("doc_id", "text_sha256", F.transform("digests", short).alias("recipe"))
    # The rare documents that hold an ambiguous short identifier keep whole digests,
    # and so does every copy of them, as it holds the same chunks.
    touched = (
        cuts.select("digests", F.explode("digests").alias("digest"))
        .join(ambiguous, short(F.col("digest")) == F.col("short"), "left_semi")
        .select("digests")
        .distinct()
        .withColumn("whole", F.lit(True))
    )
    return cuts.join(cut(touched), "digests", "left").select(
        "doc_id",
        "text_sha256",
        F.when(F.col("whole"), F.col("digests")).otherwise(F.transform("digests", short)).alias("recipe"),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, dropped ones too, with the row that stays for its text.

    Columns: ``doc_id``, ``keep_id`` (largest doc_id among equal texts),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.
    Texts are equal when their bytes are; null counts as empty. Repeated rows
    count each time, and all rows with the id that stays are marked as kept.
    A null doc_id stays only if no row with that text has an id. An empty table
    gives an empty result.
    """
    made = cut(recipes(docs))
    groups = cut(
        made.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return made.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, chosen as in :func:`exact_duplicates`.

    Of repeated rows with one id and text, one stays.
    """
    chosen = exact_duplicates(docs).where("kept")
    return keep_rows(docs, chosen.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("rows")))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each row ``(doc_id, text_sha256, rows)`` of ``chosen``.

    ``rows`` says how many rows of ``docs`` have that id and text. ``docs`` may have any further columns.
    """
    stay = cut(chosen)
    keyed = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256"))
    met = keyed.join(stay, same, "left_semi")
    if not stay.where("rows > 1").isEmpty():  # ids are unique as a rule; texts then cross one shuffle only
        met = met.withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "sha"])
    return met.select("row.*")
