"""SentencePiece BPE on whole texts: token counts, seeded encoding with merge dropout, decoding.

Merging works on an agenda: a heap of adjacent symbol pairs, best score first and leftmost
first among equals, over a doubly linked list of symbols. Texts are cut first at points
that no piece of the vocabulary spans, so every distinct word is merged once per worker
and then looked up.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tessera.context import ship_package
from tessera.llm.piece_batches import SHORT, merge_rows, pair_table
from tessera.llm.words import text_slices

SPACE = "▁"
#: Stands for a space mark in the text itself, which no piece may take for a space.
LITERAL = "\ud800"
CACHED_WORDS = 1_000_000
POSITION_BITS = 32
#: Stands after the last symbol; no piece holds it.
END = "\0\0"


def default_model() -> str:
    """The 32k-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Scores, ids and byte pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.surfaces.append(bytes([value]))
            elif processor.is_control(i) or processor.is_unknown(i):
                self.surfaces.append(b"")
            else:
                self.scores[piece] = processor.get_score(i)
                self.ids[piece] = i
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces, so it can't keep unknown characters")
        self.ranks = rank_pieces(self.scores)
        self.words = word_finder(self.ids)


def rank_pieces(scores: dict[str, float]) -> dict[str, int]:
    """Place of each piece by score, best first, with room below it for a position."""
    place = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: place[score] << POSITION_BITS for piece, score in scores.items()}


def word_finder(pieces: Iterable[str]) -> Callable[[str], list[str]]:
    """A function that cuts a marked text only at points where no piece lies across.

    It cuts before space marks, between letters and other characters, and around line
    ends, after checking the vocabulary for pieces that span such points.
    """
    signs = {c for piece in pieces for c in piece if re.match(r"[^\W\d_]", c) and not c.isalpha()}
    letter = r"[^\W\d_" + "".join(sorted(signs)) + "]"
    other = rf"(?:(?!{letter})[^{SPACE}\n])"
    across = re.compile(f"[^{SPACE}]{SPACE}|{letter}(?!{letter}).|{other}{letter}|.\n|\n.", re.DOTALL)
    if any(across.search(piece) for piece in pieces):
        raise ValueError("the model joins words, or letters and other characters")
    return re.compile(f"{SPACE}*{letter}+|{SPACE}*{other}+|{SPACE}+|\n").findall


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a serialized model, read once per Python worker."""
    return Vocabulary(model)


def merge_symbols(
    word: str, ranks: dict[str, int], skip: Callable[[str, int], bool] | None = None
) -> list[str]:
    """The symbols left when no pair of neighbours in ``word`` can be merged any more.

    ``skip(piece, position)`` may turn down a candidate merge when it comes up; the pair
    then stays apart unless one of its sides grows and makes a new candidate.
    """
    rank = ranks.get
    pairs = map(str.__add__, word, word[1:])
    agenda = [r + i for i, r in enumerate(map(rank, pairs)) if r is not None]
    heapq.heapify(agenda)
    end = len(word)
    symbols = [*word, END]
    following = list(range(1, end + 2))
    previous = list(range(-1, end))
    while agenda:
        top = heapq.heappop(agenda)
        left = top & (1 << POSITION_BITS) - 1
        right = following[left]
        piece = symbols[left] + symbols[right]
        if not symbols[left] or rank(piece) != top - left:
            continue  # one side has been merged elsewhere since
        if skip is not None and skip(piece, left):
            continue
        symbols[left], symbols[right] = piece, ""
        after = following[left] = following[right]
        previous[after] = left
        if (r := rank(piece + symbols[after])) is not None:
            heapq.heappush(agenda, r + left)
        before = previous[left]
        if before >= 0 and (r := rank(symbols[before] + piece)) is not None:
            heapq.heappush(agenda, r + before)
    return [s for s in symbols[:end] if s]


def count_merges(word: str, ranks: dict[str, int]) -> int:
    """How many merges the agenda makes in ``word``."""
    return len(word) - len(merge_symbols(word, ranks))


class TokenCounts(dict):
    """Tokens per word, worked out when a word first comes up; emptied when it grows too long."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        known = self.vocabulary.ids
        spelled = sum(len(c.encode()) - 1 for c in word if c not in known)
        n = len(word) + spelled - count_merges(word, self.vocabulary.ranks)
        if len(word) < 100:
            self[word] = n
        return n


#: Candidate merges of a word that one number decides about; longer words draw one by one.
LANES = 64
#: Binary digits of the dropout probability that count.
DIGITS = 16


def keyed_hash(keys: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each key, whose bits all depend on all bits of the key."""
    with np.errstate(over="ignore"):
        x = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def dropped_merges(document: int, n: int, dropout: float, first: int = 0) -> np.ndarray:
    """For ``n`` words of a document, from number ``first`` on, which merges are dropped.

    Bit m of a word's number decides about the m-th candidate merge that comes up in it. The
    bits of several keyed hashes are joined so that each one is set with probability
    ``dropout``: an "or" for a binary digit 1 of the probability, an "and" for a 0.
    """
    if dropout <= 0 or dropout >= 1:
        return np.full(n, 2**64 - 1 if dropout > 0 else 0, np.uint64)
    digits = round(dropout * 2**DIGITS)
    places = np.arange(first, first + n, dtype=np.uint64) * np.uint64(DIGITS)
    keys = places[None, :] + np.arange(DIGITS, dtype=np.uint64)[:, None]
    with np.errstate(over="ignore"):
        draws = keyed_hash(keys * np.uint64(0x9E3779B97F4A7C15) + np.uint64(document))
    dropped = np.zeros(n, np.uint64)
    for k in range(DIGITS):
        dropped = dropped | draws[k] if digits >> k & 1 else dropped & draws[k]
    return dropped


class SeededPieces:
    """Piece ids of the words of many texts, with merges dropped by keyed hashes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pairs = pair_table(vocabulary.ids, {p: r >> POSITION_BITS for p, r in vocabulary.ranks.items()})

    def encode(self, texts: list[tuple[int, list[str]]], dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has; a text is its hash and its words."""
        words = [word for _, own in texts for word in own]
        if not words:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        dropped = np.concatenate([dropped_merges(document, len(own), dropout) for document, own in texts])
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        counts, found, places = np.zeros(len(words), np.int64), [], []
        for low, high in ((0, 6), (6, 12), (12, SHORT)):  # rows of similar length
            own = np.flatnonzero((lengths > low) & (lengths <= high))
            symbols, counts[own] = merge_rows(characters[ragged(starts[own], lengths[own])], lengths[own], dropped[own], self.pairs)
            found.append(symbols)
            places.append(own)
        ends = np.cumsum([0, *(len(own) for _, own in texts)])
        for word in np.flatnonzero(lengths > SHORT):
            text = int(np.searchsorted(ends, word, side="right")) - 1
            draws = single_draws(texts[text][0], int(word - ends[text]), dropout) if dropout > 0 else None
            left = merge_symbols(words[word], self.vocabulary.ranks, draws)
            ids = self.vocabulary.ids
            found.append(np.array([ids[s] if s in ids else self.pairs.n + ord(s) for s in left], np.int32))
            counts[word] = len(left)
            places.append(np.array([word]))
        order = np.concatenate(places)
        at = np.empty(len(words), np.int64)
        at[order] = np.cumsum(counts[order]) - counts[order]
        symbols = np.concatenate(found)[ragged(at, counts)]
        upto = np.concatenate([[0], np.cumsum(counts)])[ends]
        return self.spell(symbols, upto)

    def spell(self, symbols: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the symbols: characters without a piece become their bytes."""
        unknown = np.flatnonzero(symbols >= self.pairs.n)
        size = np.ones(len(symbols), np.int64)
        distinct, which = np.unique(symbols[unknown], return_inverse=True)
        spelled = [[self.vocabulary.byte_ids[b] for b in chr(c - self.pairs.n).replace(LITERAL, SPACE).encode()] for c in distinct.tolist()]
        size[unknown] = np.array([len(s) for s in spelled], np.int64)[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = np.repeat(symbols, size)
        for k in range(4):
            longer = unknown[size[unknown] > k]
            if len(longer):
                digit = np.array([s[k] if k < len(s) else 0 for s in spelled], np.int32)
                ids[ends[longer] + k] = digit[which[size[unknown] > k]]
        return ids, np.diff(ends[upto])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every stretch, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def single_draws(document: int, place: int, dropout: float) -> Callable[[str, int], bool]:
    """Draws for a long word: each number decides about 64 more candidate merges."""
    steps, masks = count(), []

    def skip(piece: str, position: int) -> bool:
        lane, bit = divmod(next(steps), LANES)
        if lane == len(masks):
            masks.append(int(dropped_merges(document, 1, dropout, place + (lane << 32))[0]))
        return bool(masks[lane] >> bit & 1)

    return skip


@lru_cache(maxsize=2)
def seeded_pieces(model: bytes) -> SeededPieces:
    """The pairs of a serialized model, worked out once per Python worker."""
    return SeededPieces(load_vocabulary(model))


def marked(text: str) -> str:
    """The text as SentencePiece merges it: one space mark before it and for each space."""
    return SPACE + text.replace(" ", SPACE)


def _model_bytes(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def count_tokens(
    docs: DataFrame, limit: int = 4096, model: str | None = None
) -> DataFrame:
    """Tokens of every whole text, as the SentencePiece library counts them.

    A count is the number of initial symbols minus the merges, plus the extra bytes of
    characters outside the vocabulary; no ids are made. Returns doc_id, n_bytes (UTF-8),
    n_tokens and over_limit (more than ``limit`` tokens), one row per input row, repeated
    and null ids included. A null or empty text has 0 bytes and 0 tokens. Other columns of
    ``docs`` are left out, whatever their names.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(_model_bytes(model))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(shared.value)
        counts = TokenCounts(vocabulary)
        for batch in batches:
            sizes, tokens = [], []
            for scalar in batch.column(1):
                text = scalar.as_py() or ""
                sizes.append(len(text.encode()))
                words = vocabulary.words(marked(text)) if text else ()
                tokens.append(sum(map(counts.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count_batches, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    )


def encode_pieces(
    docs: DataFrame,
    dropout: float = 0.1,
    seed: int = 0,
    model: str | None = None,
) -> DataFrame:
    """Piece ids of every whole text, with merges dropped at random but repeatably.

    Each candidate merge that comes up is skipped with probability ``dropout``, by a hash of
    ``seed``, the document's id, the place of the word in the text and the number of the merge.
    So a word is cut in different ways within and across documents, and in the same way on a
    rerun. Rows with the same id that follow each other, such as the copies of a document that a
    mix repeats, are numbered and cut differently. With dropout 0 the ids are those of the
    SentencePiece library.

    Unlike the library, a space mark (U+2581) that stands in the text itself is spelled in
    bytes, so decoding gives back every text exactly. Returns doc_id, piece_ids
    array<int> and n_pieces; a null or empty text has no pieces. One row per input row;
    other columns of ``docs`` are left out.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(_model_bytes(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seeded = load_vocabulary(shared.value), seeded_pieces(shared.value)
        previous, copy = None, 0
        for batch in batches:
            for part in text_slices(batch, 1, 1 << 20):
                texts = []
                for text, doc_id in zip(part.column(1).to_pylist(), part.column(0).to_pylist()):
                    copy = copy + 1 if doc_id == previous else 0
                    previous = doc_id
                    words = vocabulary.words(marked(text.replace(SPACE, LITERAL))) if text else []
                    texts.append((xxhash.xxh3_64_intdigest(f"{seed} {doc_id} {copy}"), words))
                ids, lengths = seeded.encode(texts, dropout)
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(lengths, pa.int32())],
                    names=["doc_id", "piece_ids", "n_pieces"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, piece_ids array<int>, n_pieces int"
    )


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the text of its piece_ids as last column: undoes :func:`encode_pieces`.

    Null or empty lists give an empty text; null ids and ids outside the vocabulary fail.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(_model_bytes(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = pa.array(load_vocabulary(shared.value).surfaces, pa.large_binary())
        for batch in batches:
            lists = pc.fill_null(batch.column("piece_ids"), [])
            pieces = surfaces.take(lists.flatten())
            if pieces.null_count:
                raise ValueError("a list of pieces holds a null")
            data = memoryview(pieces.buffers()[2] or b"")
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
            cuts = np.frombuffer(pieces.buffers()[1], np.int64)[ends] if len(pieces) else ends
            # the first byte of a text is the space that encoding puts before it
            texts = [str(data[i + 1 : j], "utf-8") for i, j in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"]
            )

    encoded = encoded.drop("text")
    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("text", StringType())]))
