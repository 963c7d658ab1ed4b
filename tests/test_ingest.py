"""Record frames: checksums, payload decoding and idempotent ingest."""

from __future__ import annotations

import struct
import uuid

import duckdb
import pytest

from tessera.context import checkpoint_root
from tessera.plans import ingest as I
from tessera.sources import frames as fr
from tessera.sources.tables import table_path

# One record with label -1, index [0, 2] and value [1.0, 2.0], written out by hand.
RECORD = bytes.fromhex(
    "4300000000000000" "b18525a0" "0a41"
    "0a0f0a05696e64657812061a040a020002"
    "0a170a056c6162656c120e1a0c0a0affffffffffffffffff01"
    "0a150a0576616c7565120c120a0a080000803f00000040"
    "8a0343f3"
)


def _varint(v: int) -> bytes:
    v &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        out.append(b | (0x80 if v else 0))
        if not v:
            return bytes(out)


def _len_field(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    crc_head = fr.mask(fr.crc32c_many([head]))[0]
    crc_body = fr.mask(fr.crc32c_many([payload]))[0]
    return head + struct.pack("<I", crc_head) + payload + struct.pack("<I", crc_body)


def _example(features: list[tuple[str, bytes]]) -> bytes:
    entries = b"".join(_len_field(1, _len_field(1, k.encode()) + _len_field(2, v)) for k, v in features)
    return _len_field(1, entries)


def test_crc32c_check_value():
    assert fr.crc32c_many([b"123456789"])[0] == 0xE3069283


def test_written_record_decodes():
    assert len(RECORD) == 16 + 0x43
    _, status, n_labels, label, index, value = fr.check_frame(RECORD, True, True)
    head_ok = fr.mask(fr.crc32c_many([RECORD[:8]]))[0] == int.from_bytes(RECORD[8:12], "little")
    body_ok = fr.mask(fr.crc32c_many([RECORD[12:-4]]))[0] == int.from_bytes(RECORD[-4:], "little")
    assert head_ok and body_ok
    assert (status, n_labels, label, index, value) == ("ok", 1, -1, [0, 2], [1.0, 2.0])


def test_packed_unpacked_and_split_lists_agree():
    packed = _len_field(3, _len_field(1, b"".join(_varint(v) for v in [5, 7, 9])))
    unpacked = _len_field(3, b"".join(_varint(1 << 3) + _varint(v) for v in [5, 7, 9]))
    split = _len_field(3, _len_field(1, _varint(5)) + _varint(1 << 3) + _varint(7) + _len_field(1, _varint(9)))
    floats = _len_field(2, _len_field(1, struct.pack("<3f", 1.0, 0.5, 2.0)))
    label = _len_field(3, _len_field(1, _varint(1)))
    decoded = []
    for index in (packed, unpacked, split):
        # Key order varies; an unknown feature name is ignored.
        payload = _example([("value", floats), ("source", floats), ("index", index), ("label", label)])
        decoded.append(fr.check_frame(_frame(payload), True, True))
    assert all(d[1:] == ("ok", 1, 1, [5, 7, 9], [1.0, 0.5, 2.0]) for d in decoded)


def test_bad_frames(spark):
    good = _frame(_example([("label", _len_field(3, _len_field(1, _varint(1))))]))
    corrupt_body = good[:-5] + bytes([good[-5] ^ 1]) + good[-4:]
    corrupt_head = good[:8] + bytes([good[8] ^ 1]) + good[9:]
    wrong_kind = _frame(_example([("label", _len_field(4, b""))]))
    garbage = _frame(b"\x0f\xff\xff")
    rows = [("f", i, f) for i, f in enumerate([good, corrupt_body, corrupt_head, good[:-1], good[:5], wrong_kind, garbage])]
    df = spark.createDataFrame(rows, "source_file string, byte_offset bigint, frame binary")
    got = {r.byte_offset: (r.status, r.payload_bytes) for r in fr.decode_frames(df).collect()}
    n = len(good) - 16
    assert got == {
        0: ("ok", n), 1: ("bad_payload_crc", n), 2: ("bad_length_crc", n), 3: ("bad_size", n),
        4: ("bad_size", None), 5: ("undecodable", len(wrong_kind) - 16), 6: ("undecodable", 3),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spark_decode_matches_direct_decode(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = I.frame_check(spark, base).toPandas().set_index(["source_file", "byte_offset"]).sort_index()
    raw = duckdb.sql(
        f"SELECT DISTINCT source_file, byte_offset, frame FROM read_parquet('{table_path(base, 'record_frames')}')"
    ).fetchall()
    assert len(got) == len(raw)
    for source, offset, frame in raw:
        f = bytes(frame)
        sized = len(f) >= 16 and len(f) == 16 + int.from_bytes(f[:8], "little")
        head = sized and fr.mask(fr.crc32c_many([f[:8]]))[0] == int.from_bytes(f[8:12], "little")
        body = sized and fr.mask(fr.crc32c_many([f[12:-4]]))[0] == int.from_bytes(f[-4:], "little")
        expected = fr.check_frame(f, bool(head), bool(body))
        row = got.loc[(source, offset)]
        assert row.status == expected[1]
        assert (row.payload_bytes if row.payload_bytes == row.payload_bytes else None) == expected[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_is_idempotent_and_numbers_records(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    root = f"{checkpoint_root(spark)}/ingest-{uuid.uuid4().hex}"
    first = I.example_ingest(spark, base, f"{root}/ex", f"{root}/q").toPandas()
    again = I.example_ingest(spark, base, f"{root}/ex", f"{root}/q").toPandas()
    assert len(first) == len(again) > 0
    assert not first.duplicated(["source_file", "byte_offset"]).any()
    checks = I.frame_check(spark, base).toPandas()
    ranks = checks.sort_values(["source_file", "byte_offset"]).groupby("source_file").cumcount()
    checks = checks.assign(rank=ranks.reindex(checks.index))
    merged = first.merge(checks, on=["source_file", "byte_offset"])
    assert (merged.record_no == merged["rank"]).all()
    assert first.label.isin([1, -1]).all()
    assert (first["index"].map(len) == first["value"].map(len)).all()
    rejected = spark.read.parquet(f"{root}/q").toPandas()
    assert len(rejected) + len(first) == len(checks)
    assert set(rejected.reason) <= {"bad_size", "bad_length_crc", "bad_payload_crc", "undecodable",
                                    "missing_label", "multiple_labels", "bad_label", "length_mismatch",
                                    "index_out_of_range"}
