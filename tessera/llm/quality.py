"""Quality filter: perplexity under a modified Kneser-Ney model of trusted text.

The model predicts characters from the three before them, per language, over all characters
that trusted text has. Spark counts the n-grams of a bounded sample of trusted texts, and
joins each order's counts to those of its contexts and of the next lower order. Executors
hold the n-grams that were seen; all others follow from shorter ones. A word that repeats
the word before it counts as a single special character, which makes stuttering text as
surprising as it is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.context import materialize, run_dir, ship_package

#: The characters of an n-gram; the last one is predicted.
GRAM = ["c1", "c2", "c3", "c4"]
REPEAT = "\0"
#: Characters of average text that are added to each text, so that short ones judge mildly.
PRIOR = 60
#: Characters scored at once, so that the longest text takes bounded memory.
STRETCH = 1 << 20
REST = ""
"""Name of the model that serves all languages without one of their own."""


def mark_repeats(text: str) -> str:
    """The text with each word that repeats the one before it as one special character."""
    words = text.split(" ")
    return " ".join([REPEAT if a == b and a else b for a, b in zip(["", *words], words)])


def lesson(text: str) -> str:
    """The text as models learn it: of a run of repeats, only the first is left."""
    return re.sub(f"({REPEAT} )+{REPEAT}", REPEAT, mark_repeats(text))


def code_points(text: str) -> np.ndarray:
    """Characters as numbers, after three spaces that stand for the start."""
    padded = " " * (len(GRAM) - 1) + text
    return np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_keys(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit number for each n-gram, given its characters by place."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = key * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1)
    return key


def kneser_ney(counts: DataFrame) -> list[DataFrame]:
    """Interpolated modified Kneser-Ney probabilities of all n-grams seen, from one character up.

    ``counts`` has lang, c1 to c4 and n. Lower orders count the distinct characters before an
    n-gram instead of its occurrences; each order has its own three discounts per language.
    Each result has lang, the characters, p, and ``back``: the weight of the next lower order
    after the n-gram's context.
    """
    work = run_dir(counts.sparkSession, "kneser-ney")
    orders = [materialize(counts, f"{work}/counts-{len(GRAM)}")]
    for k in range(len(GRAM) - 1, 0, -1):
        fewer = orders[0].groupBy("lang", *GRAM[-k:]).agg(F.count("*").alias("n"))
        orders.insert(0, materialize(fewer, f"{work}/counts-{k}"))
    # every character seen and one that stands for all others
    lower = orders[0].groupBy("lang").agg((1 / (F.count("*") + 1)).alias("lower"))
    out = []
    for k, order in enumerate(orders, 1):
        seen = [F.greatest(F.lit(1), F.count_if(F.col("n") == i)).alias(f"n{i}") for i in range(1, 5)]
        y = F.expr("n1 / (n1 + 2 * n2)")
        cuts = [
            F.greatest(F.lit(0.1), F.least(F.lit(i - 0.1), i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}")))
            for i in (1, 2, 3)
        ]
        discounts = order.groupBy("lang").agg(*seen).select("lang", F.array(*cuts).alias("cuts"))
        cut = order.join(F.broadcast(discounts), "lang").withColumn("cut", F.expr("cuts[int(least(n, 3)) - 1]"))
        context = ["lang", *GRAM[-k:-1]]
        totals = cut.groupBy(context).agg(F.sum("n").alias("total"), F.sum("cut").alias("rest"))
        joined = cut.join(totals, context).join(lower, ["lang", *GRAM[len(GRAM) - k + 1 :]])
        back = F.col("rest") / F.col("total")
        share = (F.col("n") - F.col("cut")) / F.col("total") + back * F.col("lower")
        known = joined.select("lang", *GRAM[-k:], "n", share.alias("p"), back.alias("back"))
        out.append(materialize(known, f"{work}/order-{k}"))
        lower = out[-1].select("lang", *GRAM[-k:], F.col("p").alias("lower"))
    return out


class Bits:
    """Numbers by key, in sorted arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, first = np.unique(keys, return_index=True)
        self.values = values[first].astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key, 0 for unknown ones, and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(keys), np.float32), np.zeros(len(keys), bool)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[place] == keys
        return np.where(known, self.values[place], np.float32(0)), known


@dataclass
class LanguageModel:
    """Bits of all n-grams seen and of stepping back from their contexts, from one character up."""

    grams: list[Bits] = field(default_factory=list)
    backs: list[Bits] = field(default_factory=list)
    unseen: float = 0.0
    average: float = 0.0

    def bits(self, points: np.ndarray) -> np.ndarray:
        """Bits of each character after the first three."""
        out = np.zeros(max(0, len(points) - len(GRAM) + 1))
        left = np.arange(len(out))
        for k in range(len(self.grams), 0, -1):
            columns = [points[left + i] for i in range(len(GRAM) - k, len(GRAM))]
            found, known = self.grams[k - 1].find(gram_keys(columns))
            out[left] += found
            left = left[~known]
            if k > 1:
                out[left] += self.backs[k - 1].find(gram_keys([c[~known] for c in columns[:-1]]))[0]
        out[left] += self.unseen
        return out

    def perplexity(self, text: str) -> float:
        points, total = code_points(mark_repeats(text)), PRIOR * self.average
        n = len(points) - len(GRAM) + 1
        for start in range(0, n, STRETCH):
            total += self.bits(points[start : start + STRETCH + len(GRAM) - 1]).sum()
        return float(2.0 ** (total / (n + PRIOR)))


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each ``lang``."""

    def count(batches):
        for batch in batches:
            for lang, group in batch.groupby("lang")["text"]:
                grams = [np.lib.stride_tricks.sliding_window_view(code_points(lesson(t)), len(GRAM)) for t in group]
                found = pd.DataFrame(np.concatenate(grams).astype(np.int32), columns=GRAM)
                yield found.groupby(GRAM).size().reset_index(name="n").assign(lang=lang)[["lang", *GRAM, "n"]]

    counted = texts.mapInPandas(count, f"lang string, {', '.join(f'{c} int' for c in GRAM)}, n long")
    return counted.groupBy("lang", *GRAM).agg(F.sum("n").alias("n"))


def build_models(counts: DataFrame) -> dict[str, LanguageModel]:
    """A model for each ``lang`` of the counted n-grams."""
    models: dict[str, LanguageModel] = {}
    for k, order in enumerate(kneser_ney(counts), 1):
        for lang, found in order.toPandas().groupby("lang"):
            model = models.setdefault(lang, LanguageModel())
            columns, bits = [found[c].to_numpy() for c in GRAM[-k:]], -np.log2(found["p"].to_numpy())
            back = -np.log2(found["back"].to_numpy())
            model.grams.append(Bits(gram_keys(columns), bits))
            if k == 1:
                model.backs.append(Bits(np.zeros(0, np.uint64), np.zeros(0)))
                model.unseen = float(back[0] + np.log2(len(found) + 1))
            else:
                model.backs.append(Bits(gram_keys(columns[:-1]), back))
            model.average = float(np.average(bits, weights=found["n"]))
    return models


def train_models(
    docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, max_characters: int = 8_000_000, min_texts: int = 20
) -> dict[str, LanguageModel]:
    """Models of the languages with ``min_texts`` trusted texts, and one for all text under ``REST``.

    Trusted texts are those with quality 1; of these, half by a hash of their id may train
    models, ``max_texts`` with ``max_characters`` in all at most, while the other half is left
    for thresholds. Texts longer than a hundredth of that train none. The bound also holds for
    what executors keep in memory. The sample goes to the models of its languages and to the
    common one.
    """
    work = run_dir(docs.sparkSession, "quality")
    ship_package(docs.sparkSession)
    draw = F.xxhash64("doc_id")
    chosen = labels.where((F.col("quality") == 1) & (draw % 2 == 0)).select("doc_id").distinct()
    chosen = chosen.orderBy(draw, "doc_id").limit(max_texts)
    texts = docs.select(draw.alias("draw"), "doc_id", F.coalesce("lang", F.lit(REST)).alias("lang"), F.col("text"))
    texts = texts.where(F.length("text").between(1, max_characters // 100)).join(F.broadcast(chosen), "doc_id", "left_semi")
    texts = materialize(texts, f"{work}/trusted")
    running = F.sum(F.length("text")).over(Window.orderBy("draw"))
    last = texts.select("draw", running.alias("upto")).where(F.col("upto") <= max_characters).agg(F.max("draw")).first()[0]
    texts = texts.where(F.col("draw") <= F.lit(last))
    own = texts.where(F.col("lang") != REST).groupBy("lang").count().where(F.col("count") >= min_texts)
    names = [r.lang for r in own.collect()]
    both = F.explode(F.array_distinct(F.array(F.when(F.col("lang").isin(names), F.col("lang")).otherwise(REST), F.lit(REST))))
    return {REST: LanguageModel()} | build_models(count_grams(texts.select(both.alias("lang"), "text")))


def perplexity(spark: SparkSession, models: dict[str, LanguageModel]) -> Column:
    """Perplexity per character of the columns ``text`` and ``lang``."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def score(langs: pd.Series, texts: pd.Series) -> pd.Series:
        rest = shared.value[REST]
        return pd.Series([shared.value.get(lang, rest).perplexity(text) for lang, text in zip(langs, texts)])

    return score(F.coalesce("lang", F.lit(REST)), F.coalesce("text", F.lit("")))


def judge_quality(
    docs: DataFrame, labels: DataFrame, quantile: float = 0.98, margin: float = 1.2, **training
) -> DataFrame:
    """All columns of ``docs`` with perplexity, its limit in the language, and ``accepted``.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id and quality (1: trusted). The
    limit of a language is ``margin`` times the ``quantile`` of perplexity among all its
    trusted texts that trained no model; languages without a model share one limit. Without
    any trusted text every document is accepted. Null and empty texts have average perplexity
    and stay. Repeated rows stay and get equal results.
    Columns of ``docs`` named like the three new ones are replaced.
    """
    work = run_dir(docs.sparkSession, "quality-limits")
    models = train_models(docs, labels, **training)
    score = perplexity(docs.sparkSession, models)
    docs = docs.drop("perplexity", "perplexity_limit", "accepted")
    group = F.when(F.col("lang").isin(list(models)), F.col("lang")).otherwise(REST)
    # texts are scored where they are, so that only their scores meet the labels
    key = F.col("doc_id").cast(labels.schema["doc_id"].dataType)
    scores = docs.where(F.xxhash64(key) % 2 != 0).select("doc_id", group.alias("model"), score.alias("p"))
    scores = materialize(scores, f"{work}/scores")
    trusted = scores.join(labels.where(F.col("quality") == 1).select("doc_id"), "doc_id", "left_semi")
    top = F.percentile_approx("p", quantile, 10_000) * margin
    limits = trusted.groupBy("model").agg(top.alias("limit"))
    limits = {r.model: r.limit for r in limits.collect()}
    common = trusted.agg(top).first()[0]
    rest = limits.get(REST, common if common is not None else float("inf"))
    by_model = F.create_map(*(F.lit(x) for pair in ({REST: rest} | limits).items() for x in pair))
    limit = F.coalesce(by_model[group], F.lit(rest))
    return docs.withColumns({"perplexity": score, "perplexity_limit": limit}).withColumn(
        "accepted", F.col("perplexity") <= F.col("perplexity_limit")
    )
