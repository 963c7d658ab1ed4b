"""Framed record files: structure and checksum checks, and decoding of example payloads.

A frame is an 8-byte little-endian payload length L, the masked CRC-32C of those 8 bytes,
L payload bytes and the masked CRC-32C of the payload (masked c = rotr32(c, 15) +
0xa282ead8). The payload is an example message: field 1 holds a feature map whose entries
pair a name (field 1) with a feature (field 2); a feature is a bytes list (1), a float
list (2) or an int64 list (3), each with its values in field 1, packed or not.

Decoding runs in Arrow batches inside ``mapInPandas``: checksums are computed for a whole
batch at once with NumPy, and each payload is walked once by a small wire-format reader.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import ship_package

CRC32C_POLY = 0x82F63B78
"""Castagnoli polynomial, bit-reflected."""
CRC_MASK_DELTA = 0xA282EAD8
"""Constant added when masking a checksum."""

DECODED_SCHEMA = (
    "source_file string, byte_offset bigint, payload_bytes bigint, status string, "
    "n_labels int, label bigint, index array<bigint>, value array<float>"
)

# Frame statuses, in the order they are tested.
STATUSES = ("bad_size", "bad_length_crc", "bad_payload_crc", "undecodable", "ok")


def _crc_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for n in range(256):
        c = n
        for _ in range(8):
            c = (c >> 1) ^ CRC32C_POLY if c & 1 else c >> 1
        table[n] = c
    return table


_TABLE = _crc_table()


def crc32c_many(buffers: list[bytes], budget: int = 1 << 24) -> np.ndarray:
    """CRC-32C of every buffer, computed for many buffers at once.

    Buffers are sorted by length and processed in groups whose padded size stays under
    ``budget`` bytes; within a group, byte k of every still-active buffer is folded in by
    one vectorized table lookup.
    """
    n = len(buffers)
    out = np.zeros(n, dtype=np.uint32)
    if n == 0:
        return out
    lengths = np.fromiter((len(b) for b in buffers), dtype=np.int64, count=n)
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < n:
        longest = int(lengths[order[start]])
        size = max(1, min(n - start, budget // max(longest, 1)))
        group = order[start : start + size]
        glen = lengths[group]
        matrix = np.zeros((len(group), max(longest, 1)), dtype=np.uint8)
        for row, idx in enumerate(group):
            data = buffers[idx]
            if data:
                matrix[row, : len(data)] = np.frombuffer(data, dtype=np.uint8)
        crc = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
        active = len(group)
        for k in range(longest):
            while active and glen[active - 1] <= k:
                active -= 1
            c = crc[:active]
            crc[:active] = _TABLE[(c ^ matrix[:active, k]) & 0xFF] ^ (c >> np.uint32(8))
        out[group] = crc ^ np.uint32(0xFFFFFFFF)
        start += size
    return out


def mask(crc: np.ndarray) -> np.ndarray:
    """The masked form of CRC values, as stored in frames."""
    c = crc.astype(np.uint64)
    rotated = ((c >> np.uint64(15)) | (c << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rotated + np.uint64(CRC_MASK_DELTA)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


class WireError(ValueError):
    """The payload is not a well-formed example message."""


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        if pos >= len(buf):
            raise WireError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7
        if shift >= 70:
            raise WireError("varint too long")


def _fields(buf: bytes):
    """Yields ``(field, wire_type, value)``: an int for varints, bytes otherwise."""
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        field, wire = key >> 3, key & 7
        if field == 0:
            raise WireError("field number 0")
        if wire == 0:
            value, pos = _varint(buf, pos)
        elif wire == 2:
            size, pos = _varint(buf, pos)
            if pos + size > end:
                raise WireError("length past end")
            value, pos = buf[pos : pos + size], pos + size
        elif wire in (1, 5):
            width = 8 if wire == 1 else 4
            if pos + width > end:
                raise WireError("fixed field past end")
            value, pos = buf[pos : pos + width], pos + width
        else:
            raise WireError(f"wire type {wire}")
        yield field, wire, value


def _signed64(v: int) -> int:
    v &= (1 << 64) - 1
    return v - (1 << 64) if v >= 1 << 63 else v


def _int64_list(buf: bytes) -> list[int]:
    values: list[int] = []
    for field, wire, v in _fields(buf):
        if field != 1:
            continue
        if wire == 0:
            values.append(_signed64(v))
        elif wire == 2:
            pos = 0
            while pos < len(v):
                x, pos = _varint(v, pos)
                values.append(_signed64(x))
        else:
            raise WireError("int64 list with wrong wire type")
    return values


def _float_list(buf: bytes) -> list[float]:
    values: list[float] = []
    for field, wire, v in _fields(buf):
        if field != 1:
            continue
        if wire == 5:
            values.append(struct.unpack("<f", v)[0])
        elif wire == 2:
            if len(v) % 4:
                raise WireError("packed floats not a multiple of 4 bytes")
            values.extend(struct.unpack(f"<{len(v) // 4}f", v))
        else:
            raise WireError("float list with wrong wire type")
    return values


def _bytes_list(buf: bytes) -> None:
    for field, wire, _ in _fields(buf):
        if field == 1 and wire != 2:
            raise WireError("bytes list with wrong wire type")


def _feature(buf: bytes) -> tuple[str, list]:
    """Kind and values of a feature.

    A list sent in several pieces is put together again; a list of another kind replaces
    what came before it.
    """
    kind, values = None, []
    for field, wire, v in _fields(buf):
        if field not in (1, 2, 3) or wire != 2:
            raise WireError("feature is not a bytes, float or int64 list")
        if field == 1:
            _bytes_list(v)
            found, more = "bytes", []
        elif field == 2:
            found, more = "float", _float_list(v)
        else:
            found, more = "int64", _int64_list(v)
        kind, values = found, values + more if found == kind else more
    if kind is None:
        raise WireError("feature without a list")
    return kind, values


def decode_payload(payload: bytes) -> dict[str, list[tuple[str, list]]]:
    """Feature name -> list of (kind, values), one per occurrence of the name."""
    features: dict[str, list[tuple[str, list]]] = {}
    for field, wire, body in _fields(payload):
        if field != 1:
            continue
        if wire != 2:
            raise WireError("features with wrong wire type")
        for f2, w2, entry in _fields(body):
            if f2 != 1:
                continue
            if w2 != 2:
                raise WireError("feature map entry with wrong wire type")
            name, value = "", b""
            for f3, w3, x in _fields(entry):
                if f3 in (1, 2) and w3 != 2:
                    raise WireError("map entry field with wrong wire type")
                if f3 == 1:
                    try:
                        name = bytes(x).decode("utf-8")
                    except UnicodeDecodeError as err:
                        raise WireError("feature name is not UTF-8") from err
                elif f3 == 2:
                    value += x
            features.setdefault(name, []).append(_feature(value))
    return features


def _values(features: dict, name: str, kind: str) -> list:
    out: list = []
    for k, values in features.get(name, []):
        if k == kind:
            out.extend(values)
    return out


def check_frame(frame: bytes, crc_ok_length: bool, crc_ok_payload: bool) -> tuple:
    """(payload_bytes, status, n_labels, label, index, value) of one frame."""
    if len(frame) < 8:
        return None, "bad_size", None, None, None, None
    length = int.from_bytes(frame[:8], "little")
    if len(frame) < 12 or len(frame) != 16 + length:
        # a damaged length can be beyond a signed 64-bit number; the largest stands for it
        return min(length, 2**63 - 1), "bad_size", None, None, None, None
    if not crc_ok_length:
        return length, "bad_length_crc", None, None, None, None
    if not crc_ok_payload:
        return length, "bad_payload_crc", None, None, None, None
    try:
        features = decode_payload(frame[12 : 12 + length])
    except WireError:
        return length, "undecodable", None, None, None, None
    labels = _values(features, "label", "int64")
    label = labels[0] if len(labels) == 1 else None
    return (
        length,
        "ok",
        len(labels),
        label,
        _values(features, "index", "int64"),
        _values(features, "value", "float"),
    )


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        frames = [bytes(f) for f in pdf["frame"]]
        sized = [len(f) >= 16 and len(f) == 16 + int.from_bytes(f[:8], "little") for f in frames]
        heads = [f[:8] if ok else b"" for f, ok in zip(frames, sized)]
        bodies = [f[12:-4] if ok else b"" for f, ok in zip(frames, sized)]
        head_ok = mask(crc32c_many(heads)) == np.array(
            [int.from_bytes(f[8:12], "little") if ok else 0 for f, ok in zip(frames, sized)], dtype=np.uint32
        )
        body_ok = mask(crc32c_many(bodies)) == np.array(
            [int.from_bytes(f[-4:], "little") if ok else 0 for f, ok in zip(frames, sized)], dtype=np.uint32
        )
        results = [check_frame(f, bool(h), bool(b)) for f, h, b in zip(frames, head_ok, body_ok)]
        cols = list(zip(*results)) if results else [[] for _ in range(6)]
        yield pd.DataFrame(
            {
                "source_file": pdf["source_file"].to_numpy(),
                "byte_offset": pdf["byte_offset"].to_numpy(),
                "payload_bytes": pd.array(cols[0], dtype="Int64"),
                "status": list(cols[1]),
                "n_labels": pd.array(cols[2], dtype="Int32"),
                "label": pd.array(cols[3], dtype="Int64"),
                "index": list(cols[4]),
                "value": list(cols[5]),
            }
        )


def decode_frames(record_frames: DataFrame) -> DataFrame:
    """One decoded row per distinct ``(source_file, byte_offset)``; see ``DECODED_SCHEMA``.

    Rows repeated exactly in the input are read once. Lists are null unless the status is
    'ok'; values are kept as stored, with no range, sign or length check.
    """
    ship_package(record_frames.sparkSession)
    distinct = record_frames.dropDuplicates(["source_file", "byte_offset"])
    return distinct.select("source_file", "byte_offset", "frame").mapInPandas(
        _decode_batches, DECODED_SCHEMA
    )


def acceptance(num_features: int) -> F.Column:
    """Why a decoded frame is rejected, or 'accepted': the checks in order."""
    out_of_range = F.exists(F.col("index"), lambda f: (f < 0) | (f >= F.lit(num_features)))
    return (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("n_labels") == 0, F.lit("missing_label"))
        .when(F.col("n_labels") > 1, F.lit("multiple_labels"))
        .when(~F.col("label").isin(1, -1), F.lit("bad_label"))
        .when(F.size("index") != F.size("value"), F.lit("length_mismatch"))
        .when(out_of_range, F.lit("index_out_of_range"))
        .otherwise(F.lit("accepted"))
    )
