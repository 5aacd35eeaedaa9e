from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from markwise.llm import queries, tokenizing

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"abZé×.,)' \n\xa0́İΣ7", "'s", "word", "<|endoftext|>", "<|ENDOFTEXT|>"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


def _ids(tokenizer, texts):
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@cache
def _word_tokenizer():
    tokenizer_json = Path(queries.get_tokenizer_path(queries.WORD_TOKENIZER)).read_text(
        "utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), tokenizing.text_encoder(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokenizer, encode = _word_tokenizer()
    assert encode(pa.array(texts)).to_pylist() == _ids(tokenizer, texts)


def test_word_is_encoded_once_regardless_of_trailing_punctuation(monkeypatch):
    cache_misses = []
    original_call = tokenizing._WordEncoder.__call__

    def record_call(encoder, uncached):
        cache_misses.extend(uncached.to_pylist())
        return original_call(encoder, uncached)

    _, encode = _word_tokenizer()
    monkeypatch.setattr(tokenizing._WordEncoder, "__call__", record_call)
    for text in ("quimuro, quimuro.", "quimuro"):
        encode(pa.array([text]))
    assert [word for word in cache_misses if "quimuro" in word] == ["quimuro"]


@pytest.mark.parametrize(
    "splitter", [pre_tokenizers.Whitespace, pre_tokenizers.WhitespaceSplit]
)
@pytest.mark.parametrize("added", [[], ["e.o"]])
def test_handles_other_pre_tokenizers_unknown_characters_and_added_tokens(
    splitter, added
):
    tokens = [f"{char}{suffix}" for char in "eo.," for suffix in ("", "</w>")]
    tokenizer = Tokenizer(
        models.BPE(
            {token: n for n, token in enumerate(tokens)}, [], end_of_word_suffix="</w>"
        )
    )
    tokenizer.pre_tokenizer = splitter()
    tokenizer.add_tokens(added)
    texts = ["oe. ez zz eoe, e.o", "", "eoe zz oe ez"]
    assert tokenizing.text_encoder(tokenizer.to_str())(
        pa.array(texts)
    ).to_pylist() == _ids(tokenizer, texts)
