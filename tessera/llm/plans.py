"""Jobs of ``(spark, data_folder)`` that run one operator over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    cover_tree,
    exact_copies,
    license_scans,
    mixture,
    near_copies,
    pieces,
    quality,
    seating_model,
    surrogates,
    token_links,
)
from tessera.sources.tables import read_table


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word runs."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), similarity=0.8)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all that have the same text."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the others, against unigrams."""
    return seating_model.score_texts(read_table(spark, folder, "documents"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with rotating source weights takes from every document."""
    mixed, totals = mixture.mix_sources(read_table(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.join(F.broadcast(totals), mixed.sources[0].eqNullSafe(totals.source)).select(
        "doc.doc_id", "size", "source_size", "target", taken
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under trusted text, and whether it is good enough."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    judged = quality.judge_quality(docs, labels)
    return judged.select("doc_id", "lang", "perplexity", "perplexity_limit", "accepted")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors closest to every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return cover_tree.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded piece ids of every document, and the text that they decode to."""
    return pieces.decode_pieces(pieces.encode_pieces(read_table(spark, folder, "documents")))


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced by consistent surrogates."""
    return surrogates.replace_private_data(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a 4096-token context."""
    return pieces.count_tokens(read_table(spark, folder, "documents"), limit=4096)


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over every document, and how usual their pairs are."""
    return token_links.link_tokens(read_table(spark, folder, "documents")).drop("n_shared")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return license_scans.summarize_licenses(license_scans.scan_licenses(read_table(spark, folder, "documents")))
