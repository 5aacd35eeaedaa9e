"""SentencePiece BPE encoding and decoding, with merges vectorized across all words in a batch.

The output matches the sentencepiece library, which is used here only to read and validate the model file.
"""

import heapq
import sys
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from markwise.llm import ragged, tasks, words

# Each round applies one merge per word, so the cost is quadratic in word length; longer words use a heap.
MAX_VECTORIZED_WORD_LENGTH = 256

_SPACE_MARK = "▁"
_SYMBOL_BITS = 32
_WORD_END = 2**31 - 1
_NO_RANK = 2**31 - 1


@dataclass(frozen=True)
class _MergeTable:
    """BPE merge rules sorted by symbol pair, with a final sentinel entry for pairs that cannot be merged."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or the sentinel's index if it has no merge rule."""
        pairs = left << _SYMBOL_BITS | right
        rule_indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[rule_indices] == pairs, rule_indices, len(self.pairs) - 1
        )

    def in_rounds(self, symbols: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Merge the leftmost lowest-ranked pair of every word in each round, until no merges remain."""
        symbols = np.insert(symbols, bounds[1:], _WORD_END)
        rule_indices = self.find(symbols, np.roll(symbols, -1))
        lengths = np.diff(bounds) + 1
        active_indices = np.arange(len(bounds) - 1)
        finished_words = [pa.array([], pa.list_(pa.int64()))]
        finished_indices = [active_indices[:0]]
        while len(active_indices):
            rank_and_position = self.ranks[rule_indices] << _SYMBOL_BITS | np.arange(
                len(symbols)
            )
            best_merges = np.minimum.reduceat(
                rank_and_position, ragged.bounds_from_lengths(lengths)[:-1]
            )
            has_merge = best_merges >> _SYMBOL_BITS != _NO_RANK
            keep_mask = np.repeat(has_merge, lengths)
            final_symbols = symbols[~keep_mask]
            finished_words.append(
                ragged.to_lists(
                    final_symbols[final_symbols != _WORD_END],
                    ragged.bounds_from_lengths(lengths[~has_merge] - 1),
                )
            )
            finished_indices.append(active_indices[~has_merge])

            positions = best_merges[has_merge] & (2**_SYMBOL_BITS - 1)
            symbols[positions] = self.results[rule_indices[positions]]
            keep_mask[positions + 1] = False
            positions = np.cumsum(keep_mask)[positions] - 1
            symbols = symbols[keep_mask]
            rule_indices = rule_indices[keep_mask]
            lengths = lengths[has_merge] - 1
            active_indices = active_indices[has_merge]
            rule_indices[positions] = self.find(
                symbols[positions], symbols[positions + 1]
            )
            rule_indices[positions - 1] = self.find(
                symbols[positions - 1], symbols[positions]
            )
        return pa.concat_arrays(finished_words).take(
            np.argsort(np.concatenate(finished_indices))
        )

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.results.tolist()))
        )

    def by_heap(self, word: list[int]) -> list[int]:
        """Apply merges to one long word using a heap, in the same order as `in_rounds`."""
        symbols: list[int | None] = [_WORD_END, *word, _WORD_END]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            left, right = symbols[pos], symbols[next_pos[pos]]
            if merge := self._by_pair.get(left << _SYMBOL_BITS | right):
                heapq.heappush(heap, (merge[0], pos, left, right, merge[1]))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            _, pos, left, right, result = heapq.heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = result, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols[1:-1] if symbol is not None]


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Prepend a space to each non-empty text and split it before every run of spaces."""
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
    )
    data, bounds = ragged.from_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_space = data == ord(" ")
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[bounds] = True
    word_bounds = np.flatnonzero(is_word_start)
    return ragged.to_lists(
        ragged.to_bytes(data, word_bounds, pa.string()),
        np.searchsorted(word_bounds, bounds),
    )


def _decode_utf8(raw: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        replacements = dict.fromkeys(range(0xDC80, 0xDD00), "�")
        return pa.array(
            [
                value.decode("utf-8", "surrogateescape").translate(replacements)
                for value in raw.to_pylist()
            ]
        )


@dataclass(frozen=True)
class PieceModel:
    """An array-backed model. A symbol is a piece id, or vocabulary size + code point for out-of-vocabulary characters."""

    merges: _MergeTable
    symbol_of_character: np.ndarray
    id_of_byte: np.ndarray
    surfaces: pa.Array
    opens_with_space: np.ndarray

    @classmethod
    def parse(cls, model_bytes: bytes) -> Self:
        """Parse a serialized SentencePiece model."""
        processor = SentencePieceProcessor(model_proto=model_bytes)
        vocab_size = processor.get_piece_size()
        vocab = {}
        surfaces = []
        id_of_byte = np.full(256, processor.unk_id(), np.int32)
        for piece_id in range(vocab_size):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                id_of_byte[ord(surfaces[-1])] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                vocab[piece] = piece_id
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError("The model has pieces that span several words")

        symbols = {
            character: vocab_size + ord(character)
            for piece in vocab
            for character in piece
        } | vocab
        symbol_of_character = np.arange(
            vocab_size, vocab_size + sys.maxunicode + 1, dtype=np.int32
        )
        characters = [piece for piece in vocab if len(piece) == 1]
        symbol_of_character[list(map(ord, characters))] = [
            vocab[character] for character in characters
        ]
        merge_rules = sorted(
            (symbols[piece[:split]] << _SYMBOL_BITS | symbols[piece[split:]], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        pairs, results = np.array(merge_rules, dtype=np.int64).T
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in results.tolist()],
            return_inverse=True,
        )
        merges = _MergeTable(
            np.append(pairs, np.iinfo(np.int64).max),
            np.append(ranks, _NO_RANK),
            np.append(results, 0),
        )
        has_leading_space = np.isin(
            np.arange(vocab_size),
            [vocab[piece] for piece in vocab if piece.startswith(" ")],
        )
        return cls(
            merges,
            symbol_of_character,
            id_of_byte,
            pa.array(surfaces),
            has_leading_space,
        )

    @cached_property
    def _memo(self) -> words.WordTokenCache:
        return words.WordTokenCache(self._encode_words)

    def _encode_words(self, uncached_words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            ragged.from_bytes(uncached_words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        lengths = pc.utf8_length(uncached_words).to_numpy()
        unmerged = ragged.to_lists(
            self.symbol_of_character[code_points].astype(np.int64),
            ragged.bounds_from_lengths(lengths),
        )
        is_long = lengths > MAX_VECTORIZED_WORD_LENGTH
        short_words = self.merges.in_rounds(
            *ragged.from_lists(unmerged.filter(~is_long))
        )
        long_words = pa.array(
            map(self.merges.by_heap, unmerged.filter(is_long).to_pylist()),
            short_words.type,
        )
        merged = pa.concat_arrays([short_words, long_words]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )
        return self._with_byte_fallback(*ragged.from_lists(merged))

    def _with_byte_fallback(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> pa.ListArray:
        """Replace each out-of-vocabulary character with the token ids of its UTF-8 bytes."""
        is_oov = symbols >= len(self.surfaces)
        code_points = (symbols[is_oov] - len(self.surfaces)).astype("<u4")
        widths = np.ones(len(symbols), np.int64)
        widths[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        ids[np.repeat(is_oov, widths)] = self.id_of_byte[utf8_bytes]
        return ragged.to_lists(ids, ragged.bounds_from_lengths(widths)[bounds])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._memo.encode(_split_before_spaces(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, bounds = ragged.from_lists(id_lists)
        data, piece_bounds = ragged.from_bytes(self.surfaces.take(ids))
        text_bounds = piece_bounds[bounds]
        # The prefix space added during encoding is in the first piece with a non-empty surface form.
        has_prefix_space = np.diff(text_bounds) > 0
        first_pieces = (
            np.searchsorted(
                piece_bounds, text_bounds[:-1][has_prefix_space], side="right"
            )
            - 1
        )
        has_prefix_space[np.flatnonzero(has_prefix_space)] = self.opens_with_space[
            ids[first_pieces]
        ]
        # Split at control tokens (empty surface forms) so the bytes on either side cannot form one character.
        segment_bounds = np.union1d(
            text_bounds, piece_bounds[:-1][np.diff(piece_bounds) == 0]
        )
        data, decoded_bounds = ragged.from_bytes(
            _decode_utf8(ragged.to_bytes(data, segment_bounds))
        )
        text_bounds = decoded_bounds[np.searchsorted(segment_bounds, text_bounds)]
        data = np.delete(data, text_bounds[:-1][has_prefix_space])
        return ragged.to_bytes(
            data,
            text_bounds - ragged.bounds_from_lengths(has_prefix_space),
            pa.string(),
        )


def _get_cached_model(model_bytes: bytes) -> PieceModel:
    """Return the worker's cached model. The model and its word cache are reused across tasks."""
    return tasks.get_or_build_cached(PieceModel.parse, model_bytes)


def _broadcast_model(docs: DataFrame, model_file: str) -> Broadcast:
    """Check that the model is supported by encoding a test string, then broadcast its bytes to the executors."""
    model_bytes = Path(model_file).read_bytes()
    test_text = "  Unbelievably ﬁne  Ａé\t\U000e0041 "
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(test_text)
    if PieceModel.parse(model_bytes).encode(pa.array([test_text])).to_pylist() != [
        expected
    ]:
        raise ValueError(
            "Only BPE models with byte fallback that leave texts unnormalized are supported"
        )
    return docs.sparkSession.sparkContext.broadcast(model_bytes)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `ids`, the token ids without BOS or EOS. A null or empty text produces an empty list."""
    broadcast = _broadcast_model(docs, model_file)
    ids = tasks.map_texts(
        docs.sparkSession,
        lambda texts: _get_cached_model(broadcast.value).encode(texts),
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into `decoded`. Null lists are treated as empty, null ids are skipped, and invalid ids raise."""
    broadcast = _broadcast_model(df, model_file)
    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
    decoded = tasks.map_lists(
        df.sparkSession,
        ids,
        lambda id_lists: _get_cached_model(broadcast.value).decode(id_lists),
        "string",
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `ids` and `decoded` as `encode` and `decode` do, in a single pass through Python."""
    broadcast = _broadcast_model(docs, model_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        model = _get_cached_model(broadcast.value)
        ids = model.encode(texts)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    result = tasks.map_texts(
        docs.sparkSession, encode_and_decode, "ids array<int>, decoded string"
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
