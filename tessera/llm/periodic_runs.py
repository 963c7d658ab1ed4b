"""Periodic runs of words: stretches of text that repeat the same words three times or more.

Periods below 12 are found by comparing the words with themselves, shifted. Longer ones come
from string synchronising sets at the scales 8, 16, 32, ...: positions chosen by the hashes
of the words that follow, so that equal surroundings are chosen alike. A run repeats its
chosen positions one period later, and two neighbours with an equal context propose their
distance as a period. Where a text repeats within a third of a scale nothing is chosen; the
periods there are those of runs found at smaller scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import ship_package
from tessera.llm.words import split_words, text_slices

REPEATS = 3
#: Synchronising sets start at this scale and find periods from 1.5 times the scale.
FIRST_SCALE = 8
NOTHING = np.uint64(2**64 - 1)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashes."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def short_runs(words: np.ndarray, below: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of stretches with a period under ``below``, three times or more."""
    found = []
    for period in range(1, min(below, len(words))):
        edges = np.flatnonzero(words[period:] != words[:-period])
        edges = np.concatenate([[-1], edges, [len(words) - period]])
        equal = np.diff(edges) - 1
        for i in np.flatnonzero(equal >= (REPEATS - 1) * period):
            found.append((int(edges[i]) + 1, int(equal[i]) + period, period))
    return found


def synchronising_set(names: np.ndarray, scale: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Positions whose choice depends on the next ``2 * scale`` words alone.

    ``names`` are hashes of the ``scale`` words from each position on. A position is chosen if
    the lowest name within ``scale`` places is its own or the last one. Names of stretches
    with a period of at most a third of the scale, which lie in ``runs``, don't count.
    """
    cover = np.zeros(len(names) + 1, np.int32)
    for start, length, period in runs:
        if 3 * period <= scale <= length:
            cover[start] += 1
            cover[start + length - scale + 1] -= 1
    names = np.where(np.cumsum(cover[:-1]) > 0, NOTHING, names)
    lowest, width = names, 1
    while width < scale:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:-1], lowest[1:])
    chosen = (lowest == names[:-scale]) | (lowest == names[scale:])
    return np.flatnonzero(chosen & (lowest != NOTHING))


def repeated_contexts(places: np.ndarray, contexts: np.ndarray, shortest: int, longest: int) -> set[tuple[int, int]]:
    """``(period, place)`` for neighbours with equal contexts whose distance is in the range."""
    order = np.argsort(contexts, kind="stable")
    contexts, places = contexts[order], places[order]
    period = np.diff(places)
    near = (contexts[1:] == contexts[:-1]) & (period >= shortest) & (period <= longest)
    return set(zip(period[near].tolist(), places[:-1][near].tolist()))


def equal_words(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal those a period later."""
    done, size = 0, 64
    while True:
        if step > 0:
            left, right = words[at + done : at + done + size], words[at + done + period : at + done + period + size]
            left = left[: len(right)]
        else:
            stop = at + 1 - done
            first = max(0, stop - size)
            left, right = words[first:stop][::-1], words[first + period : stop + period][::-1]
        other = left != right
        if other.any():
            return done + int(other.argmax())
        done += len(left)
        if len(left) < size:
            return done
        size *= 2


def find_runs(words: np.ndarray, longest: int, min_length: int = 24) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence of numbered words, in order.

    A run has its smallest period, holds it at least three times, has ``min_length`` words or
    more, and can't be extended. No run is longer than ``longest``. Every proposed period is
    checked on the words themselves, so that hashes decide only where to look.
    """
    runs = short_runs(words, 3 * FIRST_SCALE // 2)
    with np.errstate(over="ignore"):
        names, scale = mix(words.astype(np.uint64), np.uint64(1)), 1
        while 9 * scale <= 2 * longest:
            if scale >= FIRST_SCALE:
                places = synchronising_set(names, scale, runs)
                double = mix(names[:-scale], names[scale:])
                pairs = repeated_contexts(places, double[places], 3 * scale // 2, 2 * scale)
                # a context as long as the period makes the nearest equal one lie a period away
                places = places[places < len(names) - 2 * scale]
                triple = mix(double[places], names[places + 2 * scale])
                pairs |= repeated_contexts(places, triple, 2 * scale + 1, 3 * scale - 1)
                last, end = 0, 0
                for period, place in sorted(pairs):
                    if period == last and place < end:
                        continue
                    start = place + 1 - equal_words(words, place, period, -1)
                    last, end = period, place + equal_words(words, place, period, 1)
                    if end - start >= (REPEATS - 1) * period:
                        runs.append((start, end - start + period, period))
            names, scale = mix(names[:-scale], names[scale:]), 2 * scale
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in runs:
        if length >= min_length:
            smallest[start, length] = min(period, smallest.get((start, length), period))
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut to its first period.

    Words are runs of characters other than ASCII white space, numbered from 0, and differ by
    case. Returns doc_id, n_words, ``runs`` array<start, length, period> by start, then period, and
    ``text``: the words that no run repeats, joined by one space. One row per input row,
    repeated and null ids included; a null or empty text has no runs and gives an empty text.
    Other columns of ``docs`` are left out, whatever their names.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                yield search_part(part)

    def search_part(part: pa.RecordBatch) -> pa.RecordBatch:
        words, lengths = split_words(part.column(1), lower=False)
        ends = np.cumsum(lengths)
        # each text ends with a number of its own, so that no run goes on into the next text
        numbers = np.insert(words.indices.to_numpy().astype(np.int64), ends, -1 - np.arange(len(ends)))
        runs = np.array(find_runs(numbers, int(lengths.max()), min_length), np.int64).reshape(-1, 3)
        first = ends - lengths + np.arange(len(ends))
        doc = np.searchsorted(first, runs[:, 0], side="right") - 1
        repeats = np.zeros(len(words) + 1, np.int32)
        np.add.at(repeats, runs[:, 0] + runs[:, 2] - doc, 1)
        np.add.at(repeats, runs[:, 0] + runs[:, 1] - doc, -1)
        kept = np.cumsum(repeats[:-1]) == 0
        offsets = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
        text = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)).dictionary_decode()), " "
        )
        columns = [pa.array(c) for c in (runs[:, 0] - first[doc], runs[:, 1], runs[:, 2])]
        cuts = np.searchsorted(doc, np.arange(len(ends) + 1))
        found = pa.ListArray.from_arrays(
            pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        )
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(lengths, pa.int64()), found, text], names=["doc_id", "n_words", "runs", "text"]
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search,
        f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string",
    )


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the run repeated most often, and SHA-256 digests of runs and text.

    Takes the result of :func:`collapse_runs`. Of runs with an equal exponent (length by
    period), the first one counts, then the one with the smaller period; without runs its columns are null.
    """
    more = "case when b.length * a.period > a.length * b.period then b else a end"
    best = F.expr(f"aggregate(slice(runs, 2, size(runs)), runs[0], (a, b) -> {more})")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return collapsed.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
