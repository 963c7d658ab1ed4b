"""Finding the sound records of framed files, whatever damage lies between them.

A record is sound when its length and payload both match their checksums and it ends
within the file. Reading goes from one sound record to the next; after damage it looks for
the next offset at which a sound record starts, so damage costs only the records it hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import materialize, ship_package
from tessera.operators.ordering import positions, quantile_bucket
from tessera.sources.frames import _TABLE, crc32c_many, mask

HEADER, TRAILER = 12, 4
WINDOW = 1 << 16
RUN_BYTES = 1 << 22
RANGE_BYTES = 1 << 22

Reader = Callable[[int, int], bytes]
"""Bytes of a file from an offset on, at most so many."""


def sound_lengths(data: bytes) -> np.ndarray:
    """Offsets in ``data`` at which 8 bytes are followed by their masked checksum."""
    raw = np.frombuffer(data, np.uint8)
    n = len(raw) - HEADER + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    crc = np.full(n, 0xFFFFFFFF, np.uint32)
    for k in range(8):
        crc = _TABLE[(crc ^ raw[k : k + n]) & 0xFF] ^ (crc >> np.uint32(8))
    stored = sum(raw[8 + k : 8 + k + n].astype(np.uint32) << np.uint32(8 * k) for k in range(4))
    return np.flatnonzero(mask(crc ^ np.uint32(0xFFFFFFFF)) == stored)


def _run(read: Reader, offset: int, size: int) -> list[tuple[int, bytes]]:
    """Sound records from ``offset`` on, one right after the other, about RUN_BYTES at most."""
    found, stored, at = [], [], offset
    while at + HEADER + TRAILER <= size and at - offset < RUN_BYTES:
        header = read(at, HEADER)
        length = int.from_bytes(header[:8], "little")
        if at + HEADER + length + TRAILER > size or not len(sound_lengths(header)):
            break
        body = read(at + HEADER, length + TRAILER)
        found.append((at, body[:-TRAILER]))
        stored.append(int.from_bytes(body[-TRAILER:], "little"))
        at += HEADER + length + TRAILER
    right = mask(crc32c_many([payload for _, payload in found])) == np.array(stored, np.uint32)
    return found if right.all() else found[: int(np.argmin(right))]


def _next_start(read: Reader, offset: int, size: int) -> int:
    """The first offset from ``offset`` on at which a sound record starts, or ``size``."""
    while offset + HEADER + TRAILER <= size:
        window = read(offset, WINDOW + HEADER - 1)
        for i in sound_lengths(window):
            start = offset + int(i)
            length = int.from_bytes(window[i : i + 8], "little")
            if start + HEADER + length + TRAILER <= size:
                body = read(start + HEADER, length + TRAILER)
                if mask(crc32c_many([body[:-TRAILER]]))[0] == int.from_bytes(body[-TRAILER:], "little"):
                    return start
        offset += WINDOW
    return size


def scan(read: Reader, size: int) -> Iterator[tuple[int, int, bytes | None]]:
    """(start, end, payload) of every record and, with None, of every range between them."""
    at = 0
    while at < size:
        records = _run(read, at, size)
        for start, payload in records:
            at = start + HEADER + len(payload) + TRAILER
            yield start, at, payload
        if not records:
            start, at = at, _next_start(read, at + 1, size)
            yield start, at, None


def range_records(data: bytes, start: int, length: int) -> Iterator[tuple[int, int, bytes | None]]:
    """(start, end, payload) of every sound record that starts in the first ``length`` bytes.

    ``data`` begins at offset ``start`` of its file and goes on for a while after the range. A
    record that ends beyond ``data`` has no payload yet, and only its length is known to be sound.
    Records inside of another's payload count too.
    """
    for i in map(int, sound_lengths(data[: length + HEADER - 1])):
        size = int.from_bytes(data[i : i + 8], "little")
        end = i + HEADER + size + TRAILER
        if end > len(data):
            yield start + i, start + end, None
        elif mask(crc32c_many([data[i + HEADER : end - TRAILER]]))[0] == int.from_bytes(data[end - TRAILER : end], "little"):
            yield start + i, start + end, data[i + HEADER : end - TRAILER]


def highest_before(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Adds the highest ``value`` of all rows of the file with a lower byte_offset, 0 at first.

    Rows are compared within their ``range``; what comes from earlier ranges is worked out on a
    table with one row per range.
    """
    valued = df.withColumn("_value", value)
    per_range = valued.groupBy("source_file", "range").agg(F.max("_value").alias("_carried"))
    earlier = Window.partitionBy("source_file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.withColumn("_carried", F.max("_carried").over(earlier))
    inside = Window.partitionBy("source_file", "range").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    own = valued.withColumn("_own", F.max("_value").over(inside))
    highest = F.coalesce(F.greatest("_own", "_carried"), F.lit(0))
    return own.join(carried, ["source_file", "range"]).withColumn(name, highest).drop("_value", "_own", "_carried")


def inner_records(records: DataFrame) -> DataFrame:
    """``(source_file, byte_offset)`` of the sound records that reading from the start skips.

    A record that starts after the end of all earlier ones is always read. Those up to the next
    such record overlap; there, reading goes on at the first one after the end of the last one read.
    """
    reached = highest_before(records.select("source_file", "range", "byte_offset", "end_offset"), F.col("end_offset"), "reach")
    free = F.when(F.col("byte_offset") >= F.col("reach"), F.col("byte_offset"))
    led = highest_before(reached, free, "leader").withColumn("leader", F.coalesce(free, "leader"))
    held = led.filter(F.col("byte_offset") < F.col("reach")).select("source_file", "leader").distinct()
    groups = led.join(held, ["source_file", "leader"], "left_semi").groupBy("source_file", "leader").agg(
        F.sort_array(F.collect_list(F.struct("byte_offset", "end_offset"))).alias("records")
    )
    skipped = F.expr(
        "aggregate(records, named_struct('end', 0L, 'skipped', cast(array() as array<bigint>)), (s, r) -> "
        "if(r.byte_offset >= s.end, named_struct('end', r.end_offset, 'skipped', s.skipped), "
        "named_struct('end', s.end, 'skipped', array_append(s.skipped, r.byte_offset)))).skipped"
    )
    return groups.select("source_file", F.explode(skipped).alias("byte_offset"))


def scan_files(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(source_file, byte_offset, end_offset, payload)`` of all records and gaps.

    ``files`` has source_file and content. A gap, a byte range that belongs to no record,
    has a null payload. Files are cut into ranges of ``range_bytes``, which are searched apart from
    each other; what they find is kept under ``folder`` until it is settled which records lie inside
    of others.
    """
    ship_package(files.sparkSession)
    sized = files.select("source_file", "content", F.length("content").cast("long").alias("size"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    # a second range's length of look-ahead holds most records that go across the border
    size = F.lit(2 * range_bytes + HEADER)
    pieces = F.transform(starts, lambda at: F.struct(at.alias("start"), F.substring("content", (at + 1).cast("int"), size).alias("data")))
    # the outer form cuts a file once; the plain one would first cut it to see if there is anything
    pieces = sized.filter("size > 0").select("source_file", "size", F.explode_outer(pieces).alias("p"))
    pieces = pieces.select("source_file", "size", "p.start", "p.data").repartition("source_file", "start")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, size, start, data in batch.itertuples(index=False):
                rows = [
                    (name, start, at, end, payload)
                    for at, end, payload in range_records(bytes(data), start, range_bytes)
                    if end <= size
                ]
                yield pd.DataFrame(rows, columns=["source_file", "range", "byte_offset", "end_offset", "payload"])

    schema = "source_file string, range bigint, byte_offset bigint, end_offset bigint, payload binary"
    found = materialize(pieces.mapInPandas(search, schema), f"{folder}/found")

    # the few records longer than the look-ahead are cut from their file one by one
    long = found.filter(F.col("payload").isNull()).drop("payload").join(files.select("source_file", "content"), "source_file")
    frame = F.substring("content", (F.col("byte_offset") + 1).cast("int"), (F.col("end_offset") - F.col("byte_offset")).cast("int"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start, at, end, data in batch.itertuples(index=False):
                rows = [(name, start, at, end, p) for _, _, p in range_records(bytes(data), at, 1) if p is not None]
                yield pd.DataFrame(rows, columns=["source_file", "range", "byte_offset", "end_offset", "payload"])

    checked = long.select("source_file", "range", "byte_offset", "end_offset", frame.alias("data")).mapInPandas(check, schema)
    sound = found.filter(F.col("payload").isNotNull()).unionByName(materialize(checked, f"{folder}/long"))
    read = sound.join(inner_records(sound), ["source_file", "byte_offset"], "left_anti")

    ends = sized.select("source_file", F.lit(None).cast("long").alias("range"), "size")
    last = read.groupBy("source_file").agg(F.max("end_offset").alias("last"))
    tails = ends.join(last, "source_file", "left").select("source_file", F.coalesce("last", F.lit(0)).alias("byte_offset"), F.col("size").alias("end_offset"))
    before = highest_before(read.drop("payload"), F.col("end_offset"), "reach")
    gaps = before.select("source_file", F.col("reach").alias("byte_offset"), F.col("byte_offset").alias("end_offset"))
    gaps = gaps.unionByName(tails).filter("byte_offset < end_offset").withColumn("payload", F.lit(None).cast("binary"))
    return read.drop("range").select("source_file", "byte_offset", "end_offset", "payload").unionByName(gaps)


def numbered_records(scanned: DataFrame) -> DataFrame:
    """The records of :func:`scan_files` with their rank in the file, from 0."""
    records = scanned.filter(F.col("payload").isNotNull()).drop("end_offset")
    bucketed = quantile_bucket(records, ["source_file"], "byte_offset")
    numbered = positions(bucketed, ["source_file"], [], ["byte_offset"], name="record_no")
    return numbered.select("source_file", "record_no", "byte_offset", "payload")
