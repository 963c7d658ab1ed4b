"""Scoring text with a hierarchical Pitman-Yor language model.

Every word is a context with a restaurant of its own; all restaurants share one parent, the
restaurant of all words. Words sit at tables as in the Chinese restaurant process, and each
table is one customer of the parent. Gibbs sweeps seat the customers of one dish anew, given
the seats of all others. A text's probability is averaged over several sweeps.

Words are numbered first, frequent ones low, and numbers travel packed, so that the model
moves less than the texts themselves. Pairs of a word and its context are counted in shards
of bounded size. A pair seen once always has one table, so only pairs seen again are seated.
After every sweep, the shards send the tables they added to the homes of the words, which
return the totals. Only a few numbers about the whole corpus pass through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import materialize, run_dir, ship_package
from tessera.llm.words import hash_words, split_words, text_slices

#: Stands for the hash of the text end, which is also the context of a text's first word.
END = np.uint64(0)
STRENGTH = 1.0


def seat(counts: np.ndarray, mass: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables of dishes with ``counts`` customers each, who are seated one after another.

    ``mass`` is the weight of a new table, (strength + discount * tables) * parent
    probability. From the 33rd customer on, a sixteenth of those seated come in together.
    """
    order = np.argsort(-counts, kind="stable")
    counts, mass = counts[order], mass[order]
    tables = np.minimum(counts, 1).astype(np.float64)
    seated, most = 1, counts[0] if len(counts) else 0
    while seated < most:
        n = np.searchsorted(-counts, -seated)
        coming = np.minimum(max(1, seated // 16 if seated >= 32 else 1), counts[:n] - seated)
        new = mass[:n] / (mass[:n] + np.maximum(seated - discount * tables[:n], 1e-9))
        tables[:n] += draw.binomial(coming, new)
        seated += max(1, seated // 16 if seated >= 32 else 1)
    out = np.empty(len(counts), np.int64)
    out[order] = tables
    return out


@dataclass
class Totals:
    """Customers and tables of each restaurant; the parent's customers and dishes."""

    customers: np.ndarray
    tables: np.ndarray
    parent: float
    dishes: int
    discount: float

    def fresh(self) -> np.ndarray:
        """Share that each restaurant hands to its parent; 1 where there is no restaurant."""
        share = (STRENGTH + self.discount * self.tables) / (STRENGTH + self.customers)
        return np.where(self.customers > 0, share, 1.0)

    def parent_share(self, customers: np.ndarray) -> np.ndarray:
        """Parent probability of dishes by their customers there; one table serves a dish.

        All that is left is the probability of the one event that a word is unknown.
        """
        unknown = (STRENGTH + self.discount * self.dishes) / (STRENGTH + self.parent)
        return np.where(customers > 0, (customers - self.discount) / (STRENGTH + self.parent), unknown)


@dataclass
class Seats:
    """(word, context) pairs with counts, and customers whom other shards send to the parent."""

    direct: np.ndarray
    pair_word: np.ndarray
    pair_context: np.ndarray
    pair_count: np.ndarray
    tables: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.tables = np.minimum(self.pair_count, 1)

    def at_parent(self) -> np.ndarray:
        return self.direct + np.bincount(self.pair_word, self.tables, len(self.direct))

    def sweep(self, totals: Totals, seed: int | list[int]) -> None:
        share = totals.parent_share(self.at_parent())[self.pair_word]
        mass = (STRENGTH + totals.discount * totals.tables[self.pair_context]) * share
        self.tables = seat(self.pair_count, mass, totals.discount, np.random.default_rng(seed))

    def pair_share(self, totals: Totals) -> np.ndarray:
        """Probability of the pairs' dishes at the tables of their own restaurant."""
        left = np.maximum(self.pair_count - totals.discount * self.tables, 0)
        return left / (STRENGTH + totals.customers[self.pair_context])


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of each, then the next."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd") if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _join(column: pd.Series, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([unpack(x, kind) for x in column])


def _deal(places: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs in ``places``, with the positions where it does, in order."""
    order = np.argsort(places.astype(np.min_scalar_type(parts)), kind="stable")
    cuts = np.searchsorted(places[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)):
        yield int(part), order[cuts[part] : cuts[part + 1]]


#: Of each home's words, so many of the most frequent have their pairs spread over all shards.
SPREAD = 16
TEXT_SCHEMA = (
    "batch long, words binary, uses binary, tokens binary, "
    "doc_ids array<long>, n_tokens array<long>, held_out array<boolean>"
)
TEXT_TYPES = [pa.int64(), *[pa.binary()] * 3, *[pa.list_(t) for t in (pa.int64(), pa.int64(), pa.bool_())]]
WORD_SCHEMA = "home long, batch long, words binary, uses binary"
#: The numbers of a batch's words at one home; batch -1 is the home's own list of uses.
NUMBER_SCHEMA = "home long, batch long, numbers binary, uses binary, facts array<long>"
PAIR_SCHEMA = "shard long, batch long, contexts binary, words binary, counts binary"
SHARD_SCHEMA = (
    "shard long, keys binary, pair_word binary, pair_context binary, pair_count binary, "
    "seen binary, as_word binary, as_context binary, entries array<struct<batch: long, pairs: binary>>"
)
#: Tables by word and by context on their way from ``shard`` to ``home`` or back. Home -1 is
#: the shard's own state, shard -1 the totals of all words of the home.
SUMS_SCHEMA = "shard long, home long, keys binary, as_word binary, as_context binary, total long"
ANSWER_SCHEMA = "batch long, home long, shard long, numbers binary, answer binary"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in re.split(r", (?![^<]*>)", schema)]


def _pack_texts(docs: DataFrame, batch_tokens: int) -> DataFrame:
    """Batches of texts, each with its distinct words and every token's place among them."""

    def run(batches):
        parts, size = [], 0
        for batch in batches:
            for part in text_slices(batch, 2):
                parts.append(read(part))
                size += len(parts[-1][2])
                if size >= batch_tokens:
                    yield merge(parts)
                    parts, size = [], 0
        if parts:
            yield merge(parts)

    def read(part):
        words, lengths = split_words(part.column(2))
        hashes = np.append(np.maximum(hash_words(words), np.uint64(1)), END)
        # the end of each text is one more token
        token = np.full(len(words) + len(lengths), len(hashes) - 1, np.int32)
        token[np.delete(np.arange(len(token)), np.cumsum(lengths + 1) - 1)] = words.indices.to_numpy()
        held = part.column(3).to_numpy(zero_copy_only=False).astype(bool)
        return part.column(0)[0].as_py(), hashes, token, part.column(1).to_pylist(), lengths + 1, held

    def merge(parts):
        first, hashes, tokens, doc_ids, lengths, held = zip(*parts)
        words, place = np.unique(np.concatenate(hashes), return_inverse=True)
        places = np.split(place, np.cumsum([len(h) for h in hashes])[:-1])
        token = np.concatenate([p[t] for p, t in zip(places, tokens)])
        lengths, held = np.concatenate(lengths), np.concatenate(held)
        order = np.argsort(-np.bincount(token, minlength=len(words)), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        token = rank[token]
        uses = np.bincount(token[np.repeat(~held, lengths)], minlength=len(words))
        row = (first[0], pack(words[order]), pack(uses), pack(token), sum(doc_ids, []), lengths, held)
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, TEXT_TYPES)], names=_names(TEXT_SCHEMA))

    return docs.mapInArrow(run, TEXT_SCHEMA)


def number_words(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Numbers for the words of one home, by falling use; they leave the home on division."""
    home = int(rows["home"].iloc[0])
    parts = [unpack(x, np.uint64) for x in rows["words"]]
    words, place = np.unique(np.concatenate(parts), return_inverse=True)
    uses = np.bincount(place, _join(rows["uses"])).astype(np.int64)
    order = np.argsort(-uses, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order)) * shards + home
    replies = np.split(number[place], np.cumsum([len(p) for p in parts])[:-1])
    out = [(home, b, pack(x), None, None) for b, x in zip(rows["batch"], replies)]
    facts = [int(x) for x in (uses.sum(), (uses > 0).sum(), (uses == 1).sum(), (uses == 2).sum())]
    out.append((home, -1, None, pack(uses[order]), facts))
    return pd.DataFrame(out, columns=_names(NUMBER_SCHEMA))


class Batch:
    """A batch's tokens and distinct pairs, given what the homes say about its words."""

    def __init__(self, text: pd.Series, replies: pd.DataFrame, shards: int):
        words, token = unpack(text["words"], np.uint64), unpack(text["tokens"], np.int32)
        self.homes = dict(_deal((words % np.uint64(shards)).astype(np.int64), shards))
        self.numbers = np.empty(len(words), np.int64)
        for home, numbers in zip(replies["home"], replies["numbers"]):
            self.numbers[self.homes[home]] = unpack(numbers)
        order = np.argsort(self.numbers)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.lengths, self.held = np.array(text["n_tokens"]), np.array(text["held_out"], bool)
        # the first word of a text follows the end of the text before, as the last one's end does
        pair = rank[np.append(np.int32(token[-1]), token[:-1])] * len(words)
        pair += rank[token]
        pairs, self.pair = np.unique(pair, return_inverse=True)
        context, word = np.divmod(pairs, len(words))
        self.context, self.word = order[context], order[word]
        number, spread = self.numbers[self.word], self.numbers[self.context]
        self.shard = (number + np.where(number < SPREAD * shards, spread, 0)) % shards


def ask_pairs(text: pd.DataFrame, replies: pd.DataFrame, shards: int) -> pd.DataFrame:
    """A batch's distinct pairs for each shard, with their counts in training texts."""
    batch = Batch(text.iloc[0], replies, shards)
    counts = np.bincount(batch.pair, np.repeat(~batch.held, batch.lengths), len(batch.word)).astype(np.int64)
    out = []
    for shard, take in _deal(batch.shard, shards):
        contexts = np.diff(batch.numbers[batch.context[take]], prepend=0)
        words = batch.numbers[batch.word[take]]
        out.append((shard, text["batch"].iloc[0], pack(contexts), pack(words), pack(counts[take])))
    return pd.DataFrame(out, columns=_names(PAIR_SCHEMA))


def gather_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard: its pairs seen more than once, the tables of all pairs, and who asks for them.

    A batch's entries are 0 for pairs that training texts lack, 1 for those seen once, and
    from 2 on the places of the others.
    """
    contexts, context = np.unique(np.concatenate([np.cumsum(unpack(x)) for x in rows["contexts"]]), return_inverse=True)
    words, word = np.unique(_join(rows["words"]), return_inverse=True)
    context *= len(words)
    context += word
    del word
    pairs, entry = np.unique(context, return_inverse=True)
    del context
    counts = [unpack(x) for x in rows["counts"]]
    count = np.bincount(entry, np.concatenate(counts), len(pairs)).astype(np.int64)
    context, word = np.divmod(pairs, len(words))
    again = count > 1
    code = np.where(again, np.cumsum(again) + 1, count)
    entries = np.split(code[entry].astype(np.int32), np.cumsum([len(c) for c in counts])[:-1])
    seen, place = np.unique(np.concatenate([words[word[count > 0]], contexts[context[count > 0]]]), return_inverse=True)
    as_word, as_context = (np.bincount(p, minlength=len(seen)) for p in np.split(place, 2))
    keys, place = np.unique(np.concatenate([words[word[again]], contexts[context[again]]]), return_inverse=True)
    packed = [keys, *np.split(place.astype(np.int32), 2), count[again], np.diff(seen, prepend=0), as_word, as_context]
    asked = [{"batch": b, "pairs": pack(e)} for b, e in zip(rows["batch"], entries)]
    return pd.DataFrame([(rows["shard"].iloc[0], *map(pack, packed), asked)], columns=_names(SHARD_SCHEMA))


def add_up(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Totals of the tables at one home, returned to each shard in the order in which it asked."""
    whole = rows["shard"] == -1
    home, sent, base = int(rows["home"].iloc[0]), rows[~whole], rows[whole]
    keys = [unpack(x) // shards for x in sent["keys"]]
    totals = []
    for side in ("as_word", "as_context"):
        known = unpack(base[side].iloc[0]) if len(base) else np.zeros(0, np.int64)
        if keys:
            more = np.bincount(np.concatenate(keys), _join(sent[side]), len(known)).astype(np.int64)
            more[: len(known)] += known
            known = more
        totals.append(known)
    out = [(s, home, None, *(pack(t[k]) for t in totals), None) for s, k in zip(sent["shard"], keys) if len(base)]
    out.append((-1, home, None, *map(pack, totals), int(totals[0].sum())))
    return pd.DataFrame(out, columns=_names(SUMS_SCHEMA))


class Shard:
    """A shard's pairs that were seen more than once, with their seats."""

    def __init__(self, row: pd.Series, shards: int, state: pd.DataFrame | None = None):
        self.number, self.keys = int(row["shard"]), unpack(row["keys"])
        self.homes = list(_deal(self.keys % shards, shards))
        places = [unpack(row[c], np.int32) for c in ("pair_word", "pair_context")]
        self.seats = Seats(np.zeros(len(self.keys)), *places, unpack(row["pair_count"]))
        self.sampled = np.zeros(len(places[0]), np.int64)
        if state is not None:
            self.seats.tables, self.sampled = (unpack(state[c].iloc[0]) for c in ("as_word", "as_context"))

    def sweep(self, replies: pd.DataFrame, numbers: tuple, seed: list[int]) -> None:
        totals = np.zeros((2, len(self.keys)), np.int64)
        replies = replies.set_index("home")
        for home, places in self.homes:
            totals[:, places] = [unpack(replies.at[home, c]) for c in ("as_word", "as_context")]
        self.seats.direct = totals[0] - self.seats.at_parent()
        # seats depend on the tables of a restaurant, not on its number of customers
        self.seats.sweep(Totals(np.zeros(len(self.keys)), totals[1], *numbers), seed)

    def messages(self) -> pd.DataFrame:
        """The tables beyond the first of each pair, by word and by context, and the own state."""
        seats = self.seats
        rows = [(self.number, -1, None, pack(seats.tables), pack(self.sampled), None)]
        sums = [np.bincount(p, seats.tables - 1, len(self.keys)).astype(np.int64) for p in (seats.pair_word, seats.pair_context)]
        rows += [(self.number, h, pack(self.keys[p]), *(pack(x[p]) for x in sums), None) for h, p in self.homes]
        return pd.DataFrame(rows, columns=_names(SUMS_SCHEMA))


def score_texts(
    docs: DataFrame, seed: int = 0, samples: int = 3, burn_in: int = 1, shard_tokens: int = 3_000_000
) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from six sevenths of them.

    Texts whose crc32 of the doc_id as text leaves 2 on division by 7 are held out; those
    without doc_id are learned from. Tokens are lower-case words and one end per text, so
    null and empty texts have one token. A token that training texts lack is one event,
    "unknown word", in both scores. Returns one row per input row: doc_id (long), held_out,
    n_tokens, n_known, train_tokens, base_score (add-one unigrams) and score.

    Words are told apart by a 64-bit hash. Texts are packed in batches, and pairs dealt to
    shards, of about ``shard_tokens`` tokens. Other columns of ``docs`` are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = run_dir(spark, "seating-model")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text", held.alias("held"))
    # one file a batch, so that no task has to hold several at once
    _pack_texts(texts, shard_tokens).write.option("maxRecordsPerFile", 1).parquet(f"{work}/texts")
    texts = spark.read.schema(TEXT_SCHEMA).parquet(f"{work}/texts")
    size = texts.select(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    shards = 1 + size // shard_tokens

    def deal_words(batches):
        for rows in batches:
            for batch, words, uses in zip(rows["batch"], rows["words"], rows["uses"]):
                words, uses = unpack(words, np.uint64), unpack(uses)
                dealt = _deal((words % np.uint64(shards)).astype(np.int64), shards)
                yield pd.DataFrame([(h, batch, pack(words[p]), pack(uses[p])) for h, p in dealt], columns=_names(WORD_SCHEMA))

    words = texts.select("batch", "words", "uses").mapInPandas(deal_words, WORD_SCHEMA)
    numbered = materialize(
        words.groupBy("home").applyInPandas(lambda rows: number_words(rows, shards), NUMBER_SCHEMA), f"{work}/numbers"
    )
    facts = [r.facts for r in numbered.where("batch = -1").select("facts").collect()]
    train_tokens, dishes, once, twice = (int(x) for x in np.sum([[0] * 4, *facts], axis=0))
    discount = float(min(0.95, max(0.1, once / max(1.0, once + 2 * twice))))

    replies = numbered.where("batch >= 0").select("batch", "home", "numbers")
    asked = texts.groupBy("batch").cogroup(replies.groupBy("batch")).applyInPandas(
        lambda text, replies: ask_pairs(text, replies, shards), PAIR_SCHEMA
    )
    gathered = asked.groupBy("shard").applyInPandas(gather_shard, SHARD_SCHEMA)
    gathered.write.option("maxRecordsPerFile", 1).parquet(f"{work}/shards")
    table = spark.read.schema(SHARD_SCHEMA).parquet(f"{work}/shards")
    # dealt out once, so that only sums move between the sweeps
    columns = ["shard", "keys", "pair_word", "pair_context", "pair_count"]
    pairs = table.select(*columns).repartition(shards, "shard").persist(StorageLevel.DISK_ONLY)

    def first_tables(batches):
        for rows in batches:
            for row in rows.itertuples():
                keys, sums = np.cumsum(unpack(row.seen)), [unpack(row.as_word), unpack(row.as_context)]
                dealt = _deal(keys % shards, shards)
                out = [(row.shard, h, pack(keys[p]), *(pack(x[p]) for x in sums), None) for h, p in dealt]
                yield pd.DataFrame(out, columns=_names(SUMS_SCHEMA))

    def totals_of(sent: DataFrame, name: str) -> tuple[DataFrame, int]:
        """What the homes return, and the number of all tables."""
        added = sent.groupBy("home").applyInPandas(lambda rows: add_up(rows, shards), SUMS_SCHEMA)
        added = materialize(added, f"{work}/{name}")
        return added, added.where("shard = -1").agg(F.sum("total")).first()[0] or 0

    first = table.select("shard", "seen", "as_word", "as_context").mapInPandas(first_tables, SUMS_SCHEMA)
    base, parent = totals_of(first, "first")
    sent = materialize(
        pairs.groupBy("shard").applyInPandas(lambda rows: Shard(rows.iloc[0], shards).messages(), SUMS_SCHEMA), f"{work}/sums-0"
    )
    sampled = []
    for step in range(1, burn_in + samples + 1):
        added, parent = totals_of(sent.where("home >= 0").unionByName(base), f"totals-{step}")
        numbers = (float(parent), dishes, discount)
        if step > burn_in + 1:
            sampled.append((added, parent))

        def sweep(rows: pd.DataFrame, arrived: pd.DataFrame) -> pd.DataFrame:
            shard = Shard(rows.iloc[0], shards, arrived[arrived["home"] == -1])
            shard.sweep(arrived[arrived["home"] >= 0], numbers, [seed, shard.number, step])
            if step > burn_in:
                shard.sampled = shard.sampled + shard.seats.tables
            return shard.messages()

        arrived = added.where("shard >= 0").unionByName(sent.where("home = -1"))
        both = pairs.groupBy("shard").cogroup(arrived.groupBy("shard"))
        sent = materialize(both.applyInPandas(sweep, SUMS_SCHEMA), f"{work}/sums-{step}")
    sampled.append(totals_of(sent.where("home >= 0").unionByName(base), "totals"))
    pairs.unpersist()
    parents = [float(parent) for _, parent in sampled]

    def answer_pairs(rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        """Customers of the asked pairs less their discounts, summed over the samples."""
        row = rows.iloc[0]
        left = samples * unpack(row["pair_count"]) - discount * unpack(state["as_context"].iloc[0])
        left = np.append([0, samples * (1 - discount)], left).astype(np.float32)
        out = [(e["batch"], None, row["shard"], None, pack(left[unpack(e["pairs"], np.int32)])) for e in row["entries"]]
        return pd.DataFrame(out, columns=_names(ANSWER_SCHEMA))

    def answer_words(asked: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        """Uses of the asked words, and their tables as words and as contexts in each sample."""
        uses = unpack(asked.loc[asked["batch"] == -1, "uses"].iloc[0])
        facts = np.zeros((1 + 2 * samples, len(uses)), np.int64)
        facts[0] = uses
        for row in totals.itertuples():
            for side, tables in enumerate((unpack(row.as_word), unpack(row.as_context))):
                facts[1 + 2 * row.sample + side, : len(tables)] = tables
        out = []
        for row in asked[asked["batch"] >= 0].itertuples():
            own = facts[:, unpack(row.numbers) // shards]
            out.append((row.batch, row.home, None, row.numbers, pack(own.ravel())))
        return pd.DataFrame(out, columns=_names(ANSWER_SCHEMA))

    def finish(text: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        by_word = answers[answers["home"].notna()]
        batch = Batch(text.iloc[0], by_word, shards)
        facts = np.empty((1 + 2 * samples, len(batch.numbers)), np.int64)
        for home, answer in zip(by_word["home"], by_word["answer"]):
            facts[:, batch.homes[home]] = unpack(answer).reshape(len(facts), -1)
        by_shard = answers[answers["shard"].notna()].set_index("shard")["answer"]
        share = np.empty(len(batch.word))
        for shard, places in _deal(batch.shard, shards):
            share[places] = unpack(by_shard[shard], np.float32)
        uses = facts[0]
        share /= STRENGTH + uses[batch.context]
        for parent, as_word, as_context in zip(parents, facts[1::2], facts[2::2]):
            # every token of a training text is also the context of one
            totals = Totals(uses, as_context, parent, dishes, discount)
            share += totals.parent_share(as_word)[batch.word] * totals.fresh()[batch.context]
        doc = np.repeat(np.arange(len(batch.lengths)), batch.lengths)
        add = lambda values: np.bincount(doc, values[batch.pair], len(batch.lengths))
        return pd.DataFrame(
            {
                "doc_id": pd.array([None if pd.isna(i) else int(i) for i in text["doc_ids"].iloc[0]], "Int64"),
                "held_out": batch.held,
                "n_tokens": batch.lengths,
                "n_known": add((uses > 0)[batch.word]).astype(np.int64),
                "train_tokens": train_tokens,
                "base_score": add(np.log10(uses + 1)[batch.word]) - batch.lengths * np.log10(train_tokens + dishes + 1),
                "score": add(np.log10(share / samples)),
            }
        )

    own = [t.where("shard = -1").select("home", "as_word", "as_context", F.lit(i).alias("sample")) for i, (t, _) in enumerate(sampled)]
    totals = reduce(DataFrame.unionByName, own)
    to_words = numbered.groupBy("home").cogroup(totals.groupBy("home")).applyInPandas(answer_words, ANSWER_SCHEMA)
    asked = table.select("shard", "pair_count", "entries").groupBy("shard")
    to_pairs = asked.cogroup(sent.where("home = -1").groupBy("shard")).applyInPandas(answer_pairs, ANSWER_SCHEMA)
    return texts.groupBy("batch").cogroup(to_words.unionByName(to_pairs).groupBy("batch")).applyInPandas(
        finish,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
