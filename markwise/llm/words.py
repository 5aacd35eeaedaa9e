"""Word splitting and dictionary encoding for batches of texts, so each distinct word is processed only once."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from markwise.llm import ragged

MEMO_BYTES = 32 << 20
_CACHE_SLOTS = 1 << 22


def split(texts: pa.Array) -> pa.ListArray:
    """Split each text into non-empty words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    if is_word.all():
        return parts
    return ragged.to_lists(
        parts.flatten().filter(is_word),
        ragged.bounds_from_lengths(is_word)[parts.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes[bounds[i]:bounds[i + 1]]` holds the indices into `distinct` for text `i`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words with `split` and dictionary-encode them."""
        word_lists = split(texts)
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy().astype(np.int64),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def previous(self, values: np.ndarray, first: int) -> np.ndarray:
        """Lag per-word `values` by one position, filling the start of each text with `first`."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = first
        return shifted


class WordTokenCache:
    """Encodes texts to token ids word by word, caching recently used words up to `MEMO_BYTES`.

    The cache is direct-mapped: each word hashes to one slot. A word displaced by a collision is re-encoded.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        # Entry 0 is an empty-string sentinel that all unused slots point to.
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._idle = np.zeros(1, np.int32)
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids for texts that are already split into words."""
        encoded = texts.flatten().dictionary_encode()
        slots = (hash_strings(encoded.dictionary) % _CACHE_SLOTS).astype(np.int64)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
        new_words = encoded.dictionary.filter(is_miss)
        self._entries[slots[is_miss]] = entries[is_miss] = len(self._words) + np.arange(
            len(new_words)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._idle = np.pad(self._idle + 1, (0, len(new_words)))
        self._idle[entries] = 0

        token_ids, word_bounds = ragged.from_lists(
            self._ids.take(entries).take(encoded.indices)
        )
        while self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget_idle_words()
        return ragged.to_lists(token_ids, word_bounds[texts.offsets.to_numpy()])

    def _forget_idle_words(self) -> None:
        retain = self._idle < np.quantile(self._idle[1:], 0.8)
        retain[0] = True
        self._words, self._ids, self._idle = (
            self._words.filter(retain),
            self._ids.filter(retain),
            self._idle[retain],
        )
        self._entries = np.where(retain, np.cumsum(retain, dtype=np.int32) - 1, 0)[
            self._entries
        ]
