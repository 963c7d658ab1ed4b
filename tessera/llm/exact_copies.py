"""Exact de-duplication by block naming: every text gets one integer name, and only its own.

A text is cut into blocks of fixed size. Distinct blocks are sorted and numbered; then
adjacent numbers are paired, distinct pairs are sorted and numbered again, until one number
per text is left. Two texts of equal depth get the same number only if they are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.context import materialize, run_dir

WHITESPACE = r"[\x20\x09-\x0D]+"


def normalized_text() -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE, " ")


def integer_names(items: DataFrame, columns: list[str], path: str) -> DataFrame:
    """``items`` with ``name``: the number of its values of ``columns`` in a sorted list.

    Copies are merged before the shuffle. The numbered list is stored, so that a task that
    is run again reads the same numbers, and so that the planner can split a value that
    many items share when it joins them.
    """
    values = items.select(*columns).distinct().sortWithinPartitions(*columns)
    numbered = materialize(values.withColumn("name", F.monotonically_increasing_id()), path)
    return items.join(numbered, columns).drop(*columns)


def _spell(blocks: DataFrame, work: str) -> DataFrame:
    """Blocks with the hash as short spelling; blocks whose hash is shared keep their text."""
    distinct = blocks.select("hash", "block").distinct()
    shared = distinct.groupBy("hash").count().where("count > 1").select("hash", F.lit(True).alias("shared"))
    shared = materialize(shared, f"{work}/shared")
    if shared.isEmpty():
        return blocks.withColumn("rest", F.lit("")).drop("block")
    rest = F.when(F.col("shared"), F.col("block")).otherwise("")
    return blocks.join(shared, "hash", "left").withColumn("rest", rest).drop("block", "shared")


def exact_copies(
    docs: DataFrame,
    block_chars: int = 4096,
    block_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Groups of texts that are equal once white-space runs count as one space.

    Returns one row per input row: doc_id, keep_id (the doc_id of the row that stays),
    group_size, kept and text_sha256 (of the normalized text, lower-case hex). The row with
    the smallest doc_id stays; rows without doc_id come last, and of rows that repeat a
    doc_id and text only one stays. Null texts equal empty ones. Other columns of ``docs``
    are left out.

    All distinct blocks are compared in full once. Where two different blocks share a
    ``block_hash``, their own text tells them apart, so names never collide.
    """
    work = run_dir(docs.sparkSession, "exact-copies")
    text = F.regexp_extract_all("normalized", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    rows = docs.select("doc_id", normalized_text().alias("normalized")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("normalized", 256).alias("text_sha256"),
        F.when(F.length("normalized") > 0, text).otherwise(F.array(F.lit(""))).alias("blocks"),
    )
    blocks = rows.select(
        "row",
        "doc_id",
        "text_sha256",
        F.size("blocks").alias("n_blocks"),
        F.posexplode("blocks").alias("place", "block"),
    ).withColumn("hash", block_hash(F.col("block")))
    first = F.col("place") == 0
    spelled = _spell(
        blocks.withColumn("doc_id", F.when(first, F.col("doc_id")))
        .withColumn("text_sha256", F.when(first, F.col("text_sha256"))),
        work,
    )
    spelled = materialize(spelled, f"{work}/blocks")

    items = spelled.select("row", "place", "n_blocks", "hash", "rest")
    names = materialize(integer_names(items, ["hash", "rest"], f"{work}/names-0"), f"{work}/level-0")
    deepest = names.agg(F.max("n_blocks")).first()[0] or 1
    finished = [names.where("n_blocks = 1").select("row", F.lit(0).alias("depth"), "name")]
    for depth in range(1, (deepest - 1).bit_length() + 1):
        longer = names.where(F.col("n_blocks") > 2 ** (depth - 1))
        even = F.col("place") % 2 == 0
        pairs = longer.groupBy("row", "n_blocks", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
        )
        named = integer_names(pairs, ["left", "right"], f"{work}/names-{depth}")
        names = materialize(named, f"{work}/level-{depth}")
        done = names.where(F.col("n_blocks") <= 2**depth)
        finished.append(done.select("row", F.lit(depth).alias("depth"), "name"))

    identities = finished[0]
    for more in finished[1:]:
        identities = identities.unionByName(more)
    heads = spelled.where("place = 0").select("row", "doc_id", "text_sha256")
    texts = materialize(heads.join(identities, "row"), f"{work}/texts")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = texts.groupBy("depth", "name").agg(
        F.min(order).alias("keep"), F.count("*").alias("group_size")
    )
    groups = materialize(groups, f"{work}/groups")
    return texts.join(groups, ["depth", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that :func:`exact_copies` doesn't keep, all columns as they are."""
    kept = exact_copies(docs, **options).where("kept").select("doc_id", "text_sha256")
    held = docs.select(F.struct("*").alias("doc"), "doc_id", F.sha2(normalized_text(), 256).alias("sha"))
    same = held.doc_id.eqNullSafe(kept.doc_id) & (held.sha == kept.text_sha256)
    # rows that repeat both id and text all match; one of them is enough
    place = F.row_number().over(Window.partitionBy(held.doc_id, "sha").orderBy(F.lit(0)))
    return held.join(kept, same).withColumn("place", place).where("place = 1").select("doc.*")
