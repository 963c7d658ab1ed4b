"""Token counts and encodings against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece

from tessera.llm.piece_batches import merge_rows
from tessera.llm.pieces import (
    count_tokens,
    decode_pieces,
    default_model,
    dropped_merges,
    encode_pieces,
    marked,
    merge_symbols,
    seeded_pieces,
)

# Made-up texts with odd spacing, scripts, marks and the names of special tokens.
ODD = [
    None,
    "",
    " ",
    "  a   b ",
    "<s>hi</s> <unk> <0x41>",
    "a▁b ▁▁ c",
    "日本 x​𝒳 m².½ é é ﬁ\x00",
    "one\n\n two\t \r\n",
    "x" * 3000 + " " * 50,
    "12345 3.14 _a_ ._x }_{y",
]


@pytest.fixture(scope="module")
def texts(spark, small):
    real = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    letters = "aeinrst ▁.,1_²\n"
    noise = ["".join(random.Random(i).choices(letters, k=60)) for i in range(200)]
    return ODD + ODD + real + noise


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, piece_ids int")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_counts_equal_the_library(docs, texts, library):
    found = {r.doc_id: r for r in count_tokens(docs, limit=900).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        row = found[i]
        assert (row.n_tokens, row.n_bytes) == (n, len((text or "").encode())), text
        assert row.over_limit == (n > 900)


def test_encoding_without_dropout_equals_the_library(docs, texts, library):
    found = {r.doc_id: r.piece_ids for r in encode_pieces(docs, dropout=0.0).collect()}
    for i, text in enumerate(texts):
        if "▁" not in (text or ""):
            assert found[i] == library.encode(text or ""), text


def test_dropout_varies_repeats_and_decodes(docs, texts):
    first = encode_pieces(docs, dropout=0.3, seed=1).cache()
    again = {r.doc_id: r.piece_ids for r in encode_pieces(docs.repartition(3), dropout=0.3, seed=1).collect()}
    other = {r.doc_id: r.piece_ids for r in encode_pieces(docs, dropout=0.3, seed=2).collect()}
    rows = {r.doc_id: r.piece_ids for r in first.collect()}
    assert rows == again
    assert sum(rows[i] != other[i] for i in rows) > len(ODD)
    back = {r.doc_id: r.text for r in decode_pieces(first).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_each_use_of_a_word_is_cut_anew(spark):
    text = " ".join(["understanding"] * 200)
    docs = spark.createDataFrame([(i, text) for i in range(20)], "doc_id long, text string")
    rows = decode_pieces(encode_pieces(docs, dropout=0.3)).collect()
    assert len({tuple(r.piece_ids) for r in rows}) == 20 and {r.text for r in rows} == {text}
    ids, sizes = seeded_pieces(open(default_model(), "rb").read()).encode([(i, ["▁understanding"]) for i in range(200)], 0.3)
    assert len({tuple(x) for x in np.split(ids, np.cumsum(sizes)[:-1])}) > 10
    assert len(set(dropped_merges(1, 200, 0.3) % 256)) > 50


def test_copies_that_follow_each_other_are_cut_differently(spark):
    docs = spark.createDataFrame([(7, "several understanding words " * 9)] * 3, "doc_id long, text string").coalesce(1)
    rows = decode_pieces(encode_pieces(docs)).collect()
    assert len({tuple(r.piece_ids) for r in rows}) == 3 and len({r.text for r in rows}) == 1


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6])
def test_rows_are_merged_as_by_the_agenda(texts, dropout):
    seeded = seeded_pieces(open(default_model(), "rb").read())
    words = [w for t in texts for w in seeded.vocabulary.words(marked(t or ""))][:20_000]
    words = [w for w in words if len(w) <= 32] + ["▁aaaaaaaaaaaaaaaa", "▁日本é", "abab" * 8]
    masks = dropped_merges(9, len(words), dropout)
    characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbols, sizes = merge_rows(characters, np.array([len(w) for w in words]), masks, seeded.pairs)
    ids = seeded.vocabulary.ids
    for word, mask, own in zip(words, masks.tolist(), np.split(symbols, np.cumsum(sizes)[:-1])):
        steps = iter(range(64))
        plain = merge_symbols(word, seeded.vocabulary.ranks, lambda piece, at: mask >> next(steps) & 1)
        assert [ids[s] if s in ids else seeded.pairs.n + ord(s) for s in plain] == own.tolist(), word


@pytest.mark.parametrize("dropout", [0.1, 0.5, 0.77])
def test_merges_are_dropped_with_the_given_probability(dropout):
    bits = np.unpackbits(dropped_merges(5, 20_000, dropout).view(np.uint8)).reshape(-1, 64)
    assert abs(bits.mean() - dropout) < 0.003
    assert np.abs(bits.mean(axis=0) - dropout).max() < 0.02
    assert abs(np.corrcoef(bits[:-1, 3], bits[1:, 3])[0, 1]) < 0.03


def test_empty_table(docs):
    none = docs.where("false")
    assert count_tokens(none).count() == 0
    assert decode_pieces(encode_pieces(none)).count() == 0
