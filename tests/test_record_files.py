"""Reading raw framed record files back into frame rows."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from tessera.context import run_dir
from tessera.plans.ingest import record_scan
from tessera.sources.frames import crc32c_many, decode_frames, decode_payload, mask
from tessera.sources.record_files import read_record_files
from tessera.sources.record_scan import scan, scan_files
from tessera.sources.tables import read_table


def _write_files(rows, root):
    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r.source_file, []).append((r.byte_offset, bytes(r.frame)))
    for name, frames in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            for _, frame in sorted(frames):
                out.write(frame)
    return files


def test_round_trip_of_table_frames(spark, data_root):
    base = f"{data_root}/sf0.01"
    frames = read_table(spark, base, "record_frames").dropDuplicates(["source_file", "byte_offset"])
    rows = frames.collect()
    root = tempfile.mkdtemp(prefix="record-files-")
    files = _write_files(rows, root)
    # Files whose frames tile them exactly must come back frame for frame.
    tiled = {
        name
        for name, fr in files.items()
        if all(off == sum(len(f) for o, f in sorted(fr) if o < off) for off, _ in fr)
        and all(len(f) >= 12 and len(f) == 16 + int.from_bytes(f[:8], "little") for _, f in fr)
    }
    assert tiled
    got = {
        (r.source_file, r.byte_offset, bytes(r.frame))
        for r in read_record_files(spark, root).collect()
        if r.source_file in tiled
    }
    want = {(r.source_file, r.byte_offset, bytes(r.frame)) for r in rows if r.source_file in tiled}
    assert got == want


def _frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    crc = lambda data: int(mask(crc32c_many([data]))[0]).to_bytes(4, "little")
    return length + crc(length) + payload + crc(payload)


def _plain_scan(data: bytes) -> list[tuple[int, bytes]]:
    """Try every offset in turn; a record makes the next try start after it."""
    found, at = [], 0
    while at < len(data):
        length = int.from_bytes(data[at : at + 8], "little")
        whole = data[at : at + 16 + length]
        if len(whole) == 16 + length and whole == _frame(whole[12:-4]):
            found.append((at, whole[12:-4]))
            at += len(whole)
        else:
            at += 1
    return found


def test_damage_costs_only_the_frames_it_hits(spark):
    # Made up for the test: sound frames with every kind of damage between them.
    sound = [_frame(bytes([i]) * (i * 7 % 50)) for i in range(30)]
    top_bit = bytearray(sound[3])
    top_bit[7] |= 0x80
    changed = bytearray(sound[9])
    changed[14] ^= 1
    pieces = [*sound[:3], bytes(top_bit), *sound[4:9], bytes(changed), *sound[10:15], b"\0" * 300, sound[15][:-6]]
    pieces += [*sound[16:20], sound[20][:20] + sound[20][25:], sound[21], b"stray", *sound[22:], sound[1][:15]]
    data = b"".join(pieces)
    wanted = _plain_scan(data)
    assert len(wanted) == 26
    scanned = list(scan(lambda at, n: data[at : at + n], len(data)))
    assert [(s, p) for s, _, p in scanned if p is not None] == wanted
    assert [s for s, _, _ in scanned] == [0, *(e for _, e, _ in scanned[:-1])] and scanned[-1][1] == len(data)
    root = tempfile.mkdtemp(prefix="record-files-")
    with open(os.path.join(root, "f.rec"), "wb") as out:
        out.write(data)
    with open(os.path.join(root, "empty.rec"), "wb"):
        pass
    statuses = {r.byte_offset: r.status for r in decode_frames(read_record_files(spark, root)).collect()}
    assert all(statuses[at] in ("ok", "undecodable") for at, _ in wanted)
    assert statuses[sum(map(len, pieces[:3]))] == "bad_size"


def test_table_scan_equals_trying_every_offset(spark, small):
    files = {r.source_file: bytes(r.content) for r in read_table(spark, small, "record_files").collect()}
    wanted = {(f, n, at, p) for f, data in files.items() for n, (at, p) in enumerate(_plain_scan(data))}
    found = [(r.source_file, r.record_no, r.byte_offset, bytes(r.payload)) for r in record_scan(spark, small).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


@pytest.mark.parametrize("range_bytes", [100, 4096])
def test_ranges_find_the_records_that_reading_in_order_finds(spark, range_bytes):
    # Made up for the test: records across range borders, damaged and inside of each other.
    draw = random.Random(range_bytes)
    files = {"empty": b"", "noise": draw.randbytes(500)}
    for name in range(6):
        parts = []
        for _ in range(60):
            inner = b"".join(_frame(draw.randbytes(draw.randint(0, 30))) for _ in range(draw.randint(0, 5)))
            frame = bytearray(_frame(draw.choice([inner, draw.randbytes(draw.randint(0, 300)), b"ab" + inner + b"c"])))
            if draw.random() < 0.3:
                frame[draw.randrange(len(frame))] ^= 1 << draw.randrange(8)
            parts += [bytes(frame), draw.randbytes(draw.choice([0, 0, 0, 7, 150]))]
        files[str(name)] = b"".join(parts)[: -draw.randint(1, 40)]
    table = spark.createDataFrame(list(files.items()), "source_file string, content binary")
    rows = scan_files(table, run_dir(spark, "ranges"), range_bytes).collect()
    for name, data in files.items():
        own = sorted((r.byte_offset, r.end_offset, r.payload) for r in rows if r.source_file == name)
        assert [(at, bytes(p)) for at, _, p in own if p is not None] == _plain_scan(data)
        assert [at for at, _, _ in own] == [0, *(end for _, end, _ in own)][: len(own)]
        assert not own or own[-1][1] == len(data)


def test_lists_in_pieces_are_joined():
    field = lambda number, body: bytes([number << 3 | 2, len(body)]) + body
    pieces = field(3, field(1, b"\5\6")) + field(3, field(1, b"\7"))
    entry = field(1, field(1, b"index") + field(2, pieces))
    assert decode_payload(field(1, entry)) == {"index": [("int64", [5, 6, 7])]}
    replaced = field(1, field(1, b"index") + field(2, pieces + field(2, b"")))
    assert decode_payload(field(1, replaced)) == {"index": [("float", [])]}
