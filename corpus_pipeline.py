"""From raw documents to a training corpus: filter, deduplicate, mix and encode.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables, and returns documents; the last one returns
their piece ids and places in the mix. Every stage's result is written as
Parquet and read again, so a lost executor costs part of one stage, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrecon.llm import exact_dedup, mixing, pieces, queries, simhash_dedup, toxicity
from loanrecon.llm.shared import read
from loanrecon.sources.store import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = queries.toxicity_model(spark, sf_dir, docs)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text, the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked, the one with the smallest id."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that follows the target weights of their sources."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with its ``slot`` and ``place`` in the mixed order.

    Spark reads files back in an order of its own; sorted by these two columns the documents follow the target weights.
    """
    placed = mixing.placed(docs.select("doc_id", "source", "text"), mixing.tempered_weights(docs))
    return pieces.tokenize_documents(placed.select("row.doc_id", "row.text", "slot", "place"), pieces.load_vocabulary(), "slot", "place")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, with stage results in the session's checkpoint folder."""
    docs = read(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
