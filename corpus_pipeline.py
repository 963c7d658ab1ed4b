"""A corpus from raw documents to token ids: filter, de-duplicate, mix and encode.

Each stage takes the documents that the stage before it kept and returns the same columns with
the same values, whatever their names; the last one returns token ids. Null texts count as
empty, and an empty table gives an empty one. A stage's result is stored and read back before
the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import materialize, run_dir
from tessera.llm import exact_copies, mixture, near_copies, pieces, quality
from tessera.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity under trusted text is within the limit of their language."""
    held = docs.select("doc_id", "text", "lang", F.struct("*").alias("doc"))
    return quality.judge_quality(held, read_table(spark, folder, "labels")).where("accepted").select("doc.*")


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of all that have the same text but for white space."""
    return exact_copies.drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class linked by a similarity of 0.8 or more."""
    return near_copies.drop_near_copies(docs, similarity=0.8)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, or up to three times."""
    mixed, _ = mixture.mix_sources(docs)
    repeated = mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document that is left; copies of a document are cut differently."""
    return pieces.encode_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_of_equal),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_by_source),
    ("SentencePiece encoding and decoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{i}")
    return docs
