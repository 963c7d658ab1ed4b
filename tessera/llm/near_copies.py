"""Similarity join of documents: MinHash bands find candidates, full n-gram sets decide.

Documents with equal n-gram sets are one text. Texts that share a band hash are linked to
the smallest text of that band, and the connected groups of these links hold every
candidate pair. Inside a group all pairs are compared on their n-gram sets with array
arithmetic; large groups are cut into blocks, and each pair of blocks is one piece of work.
Only numbers of links and links to one neighbour leave a task, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import materialize, run_dir, ship_package
from tessera.llm.words import hash_words, split_words, text_slices
from tessera.operators.components import connected_components

WORDS = 5
#: N-grams in a piece of work, where each text counts for at least TEXT_WEIGHT of them.
GROUP_WEIGHT = 1_000_000
TEXT_WEIGHT = 500
RARE = 8


def choose_bands(similarity: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band: most rows for which ``hashes`` hash functions suffice.

    Two sets of the given similarity share a band with probability ``recall`` or more.
    """
    best = None
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows > hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("too few hashes for this similarity and recall")
    return best


def ngram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and how many each text has.

    A text of one to four words has one n-gram, made of all its words.
    """
    words, lengths = split_words(texts)
    hashed = np.append(hash_words(words)[words.indices.to_numpy()], np.zeros(WORDS, np.uint64))
    counts = np.where(lengths > 0, np.maximum(lengths - WORDS + 1, 1), 0)
    starts = np.cumsum(lengths) - lengths
    at = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    ends = np.repeat(starts + lengths, counts)
    mixed = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        word = np.where(at + k < ends, hashed[at + k], np.uint64(0))
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed, counts


def signatures(docs: DataFrame, bands: int, rows: int, seed: int = 0) -> DataFrame:
    """doc_id, text_key (hash of the n-gram set), n_grams and one hash per band."""
    ship_package(docs.sparkSession)
    factors = np.random.default_rng(seed).integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                yield sign_part(part)

    def sign_part(part):
        grams, counts = ngram_hashes(part.column(1))
        cuts = np.cumsum(counts)[:-1]
        sets = [np.unique(g) for g in np.split(grams, cuts)]
        keys = np.array([g.sum(dtype=np.uint64) ^ np.uint64(len(g)) for g in sets], np.uint64).view(np.int64)
        filled = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[filled]
        short = (grams >> np.uint64(32)).astype(np.uint32)
        hashes = np.zeros((bands, part.num_rows), np.uint64)
        for i, factor in enumerate(factors):
            if len(filled):
                least = np.minimum.reduceat(short * factor, starts)
                band = hashes[i // rows, filled] + least + np.uint64(i // rows + 1)
                hashes[i // rows, filled] = (band ^ band >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
        flat = np.ascontiguousarray(hashes.T[filled]).ravel().view(np.int64)
        return pa.RecordBatch.from_arrays(
            [
                part.column(0),
                pa.array(keys),
                pa.array([len(g) for g in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            ],
            names=["doc_id", "text_key", "n_grams", "bands"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {id_type}, text_key long, n_grams long, bands array<long>"
    )


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of the sets.

    N-grams in few sets are counted pair by pair, the others by matrix products.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    uses = np.diff(np.append(starts, len(grams)))
    shared = np.zeros(n * n, np.int64)
    for k in range(2, RARE + 1):
        first = starts[uses == k]
        for i in range(k):
            for j in range(i + 1, k):
                shared += np.bincount(owner[first + i] * n + owner[first + j], minlength=n * n) if len(first) else 0
    shared = shared.reshape(n, n)
    shared += shared.T
    common = np.flatnonzero(uses > RARE)
    for part in np.array_split(common, 1 + len(common) // 2048) if len(common) else ():
        column = np.repeat(np.arange(len(part)), uses[part])
        place = np.arange(len(column)) - np.repeat(np.cumsum(uses[part]) - uses[part], uses[part])
        held = np.zeros((n, len(part)), np.float32)
        held[owner[np.repeat(starts[part], uses[part]) + place], column] = 1
        shared += (held @ held.T).astype(np.int64)
    return shared


def link_texts(sets: list[np.ndarray], sides: np.ndarray | None, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each set, and the first member of its linked group.

    With ``sides``, only sets on different sides are linked, so none if one side is empty.
    """
    sizes = np.array([len(s) for s in sets])
    shared = shared_ngrams(sets)
    near = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    if sides is not None:
        near &= sides[:, None] != sides[None, :]
    np.fill_diagonal(near, False)
    links = near.sum(axis=1)
    group = np.arange(len(sets))
    while True:
        lower = np.minimum(group, np.where(near, group[None, :], len(sets)).min(axis=1))
        if (lower == group).all():
            return links, group
        group = lower


def near_copies(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9995, group_weight: int = GROUP_WEIGHT) -> DataFrame:
    """Classes of documents linked by Jaccard similarity of their sets of five-word n-grams.

    Returns one row per input row: doc_id, class_id (the smallest doc_id that can be
    reached over links of ``similarity`` or more), copies (rows with the same n-gram set,
    itself included) and links (other n-gram sets at ``similarity`` or more). ``recall`` is
    the least share of pairs right at ``similarity`` that become candidates.

    Words are runs without ASCII white space, A-Z in lower case. Null texts equal empty
    ones; texts without words form one class. Rows without doc_id join the class of their
    n-gram set, but such a set is compared with others only if a row with doc_id has it
    too. Other columns of ``docs`` are left out.
    """
    work = run_dir(docs.sparkSession, "near-copies")
    signed = materialize(signatures(docs, *choose_bands(similarity, recall)), f"{work}/signatures")
    texts = signed.groupBy("text_key").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("copies"), F.max("n_grams").alias("n_grams")
    )
    texts = materialize(texts, f"{work}/texts")

    placed = signed.select("text_key", F.explode("bands").alias("band")).distinct()
    leaders = placed.groupBy("band").agg(F.min("text_key").alias("low"), F.count("*").alias("n")).where("n > 1")
    candidates = placed.join(leaders, "band").where("text_key <> low")
    groups = connected_components(candidates.select(F.col("text_key").alias("a"), F.col("low").alias("b")))

    members = texts.join(groups.withColumnRenamed("node", "text_key"), "text_key").where("head is not null")
    weight = F.sum(F.greatest("n_grams", F.lit(TEXT_WEIGHT)))
    blocks = members.groupBy("component").agg(F.ceil(weight / group_weight).alias("blocks"), weight.alias("weight"))
    blocks = materialize(blocks, f"{work}/blocks")
    packs = 1 + (blocks.agg(F.sum("weight")).first()[0] or 0) // group_weight
    own = F.pmod(F.xxhash64("text_key"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    work_items = members.join(blocks, "component").withColumn("own", own).withColumn("other", other)
    work_items = work_items.select(
        "text_key",
        F.col("head").alias("doc_id"),
        "component",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component")).alias("pack"),
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).alias("side"),
        (F.col("blocks") > 1).alias("large"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        across = rows["i"].iloc[0] != rows["j"].iloc[0]
        for _, group in rows.groupby("component"):
            grams, counts = ngram_hashes(pa.array(group["text"], pa.string()))
            sets = [np.unique(g) for g in np.split(grams, np.cumsum(counts)[:-1])]
            keys = np.array([g.sum(dtype=np.uint64) ^ np.uint64(len(g)) for g in sets], np.uint64).view(np.int64)
            # an id that stands for several texts brings them all; each set counts once
            right = np.flatnonzero(keys == group["text_key"].to_numpy())
            right = right[np.unique(keys[right], return_index=True)[1]]
            sides = group["side"].to_numpy(bool)[right] if across else None
            links, first = link_texts([sets[i] for i in right], sides, similarity)
            keys = keys[right]
            found.append(pd.DataFrame({"text_key": keys, "links": links, "neighbour": keys[first]})[links > 0])
        return pd.concat(found)

    linked = docs.select("doc_id", "text").join(work_items, "doc_id").drop("doc_id").groupBy("large", "pack", "i", "j")
    linked = linked.applyInPandas(compare, "text_key long, links long, neighbour long")
    linked = materialize(linked, f"{work}/links")
    classes = connected_components(linked.select(F.col("text_key").alias("a"), F.col("neighbour").alias("b")))
    links = linked.groupBy("text_key").agg(F.sum("links").alias("links"))
    texts = (
        texts.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
        .join(links, "text_key", "left")
        .withColumn("component", F.coalesce("component", "text_key"))
    )
    texts = materialize(texts, f"{work}/classes")
    heads = texts.groupBy("component").agg(F.min("head").alias("class_id"))
    named = texts.join(heads, "component").select("text_key", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    named = materialize(named, f"{work}/named")
    return signed.select("doc_id", "text_key").join(named, "text_key").select("doc_id", "class_id", "copies", "links")


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest doc_id.

    Texts that share a doc_id are judged apart from each other. Rows without doc_id stay. All
    columns are returned as they are.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    copies = near_copies(docs.select(key.alias("doc_id"), "text"), **options).where("doc_id <> class_id")
    held = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return held.join(copies.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("doc.*")
