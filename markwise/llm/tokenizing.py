"""Encode texts to token ids with a `tokenizers` file, caching per-word results to avoid repeated work.

A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently of its
context, so it is only called on cache misses. Any other tokenizer encodes full texts.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from markwise.llm import ragged, tasks, words

Encoder = Callable[[pa.Array], pa.ListArray]

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 250
_TEXT_BYTES_PER_CALL = 256 << 10

# Matches words made only of Latin-1 letters, which pre-tokenization does not split.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = "One  two,\tthrée.\r\nit's\v56\f. it's two.) thrée 56 One. "


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = []
    for row_slice in tasks.slice_texts(texts, _TEXT_BYTES_PER_CALL):
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[row_slice].to_pylist()
        ]
        chunks.append(pa.array(ids, _TOKEN_IDS_TYPE))
    return pa.concat_arrays(chunks)


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase ASCII letter and a following period or comma to reduce cache misses."""
    data, bounds = ragged.from_bytes(texts)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    return ragged.to_bytes(
        np.insert(data, positions, ord(" ")),
        bounds + np.searchsorted(positions, bounds),
        pa.string(),
    )


class _WordEncoder:
    """Encodes individual words with a tokenizer that marks the last token of each word with `suffix`."""

    def __init__(self, tokenizer: Tokenizer, suffix: str):
        vocabulary = tokenizer.get_vocab()
        self._tokenizer = tokenizer
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def _as_list(self, word_batch: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(word_batch) + 1))
        return ragged.to_lists(np.array(encoding.ids, np.int32), bounds)

    def _as_one_text(self, plain_words: list[str]) -> pa.ListArray:
        """Encode words as one string, taking a third less time; fall back if an unknown letter drops a word's suffix."""
        ids = np.array(
            self._tokenizer.encode(" ".join(plain_words), add_special_tokens=False).ids,
            np.int32,
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            ragged.to_lists(ids, np.append(0, ends))
            if len(ends) == len(plain_words)
            else self._as_list(plain_words)
        )

    def __call__(self, uncached: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(uncached, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for encode, subset in (
            (self._as_list, uncached.filter(~is_plain)),
            (self._as_one_text, uncached.filter(is_plain)),
        ):
            for start in range(0, len(subset), _WORDS_PER_CALL):
                chunks.append(
                    encode(
                        subset[start : start + _WORDS_PER_CALL]
                        .to_numpy(zero_copy_only=False)
                        .tolist()
                    )
                )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )


def text_encoder(definition: str) -> Encoder:
    """Build an encoder from tokenizer JSON that maps non-null texts to token ids without adding special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full_texts = partial(_encode_texts, tokenizer)
    if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
        return encode_full_texts
    token_cache = words.WordTokenCache(_WordEncoder(tokenizer, suffix))

    def encode_cached(texts: pa.Array) -> pa.ListArray:
        return token_cache.encode(words.split(_detach_punctuation(texts)))

    probes = pa.array(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    return (
        encode_cached
        if encode_cached(probes) == encode_full_texts(probes)
        else encode_full_texts
    )
