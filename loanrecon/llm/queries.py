"""The operators applied to whole tables of a folder, one function ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrecon.llm import (
    exact_dedup, licences, mixing, near_vectors, pieces, ranked_search, secret_ledger, sharding, simhash_dedup, toxicity,
)
from loanrecon.llm.shared import read
from loanrecon.sources.store import new_run_folder


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on labelled documents outside the held-out quarter."""
    return toxicity.fit_toxicity(toxicity.labelled_texts(docs, read(spark, folder, "labels").where(~held_out())))


def held_out():
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, folder, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays for the text of every document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    return simhash_dedup.near_duplicates(read(spark, folder, "documents")).drop("component", "text_sha256")


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources: ``doc_id, source, block, slot, place``."""
    docs = read(spark, folder, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, decoded again as a check: ``doc_id, ids, n_tokens, restored``."""
    return pieces.tokenize_documents(read(spark, folder, "documents"), pieces.load_vocabulary())


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding: ``vec_id, n_links, component_id, kept``."""
    return near_vectors.near_vectors(read(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document: ``doc_id, shard, shard_bytes, shard_rows, fits``."""
    return sharding.shard_documents(read(spark, folder, "documents"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licences.scan_licences(read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists all findings as ``rule:start:end``; the digest covers those of the three base rules, which are also counted.
    """
    found = secret_ledger.scan_versions(read(spark, folder, "documents"), f"{new_run_folder(spark, 'secrets')}/ledger")
    base = [r.name for r in secret_ledger.BASE_RULES]
    of = lambda names: F.filter("found", lambda f: f["rule"].isin(*names))
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
    counts = [F.size(of([name])).cast("long").alias(f"n_{name}") for name in base]
    return found.select("doc_id", *counts, F.sha2(listed(of(base)), 256).alias("base_sha256"), listed("found").alias("spans"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item: ``item_id, rank, doc_id, score``."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
