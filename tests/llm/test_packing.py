import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from markwise.llm import packing, queries, words
from markwise.llm.packing import PackingConfig
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    stored,
    with_conflicting_columns,
)
from tests.support import data_folder, plan_of, collect_tuples

TOKENIZER = queries.get_tokenizer_path(queries.WORD_TOKENIZER)


def _assert_contiguous(spans, max_length):
    """Assert that each key's spans are contiguous from 0 and within `max_length`; return the end offset per key."""
    ends = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == ends[key] and length > 0
        ends[key] += length
    assert max(ends.values()) <= max_length
    return ends


@given(st.lists(st.integers(1, 300), min_size=1, max_size=60), st.integers(1, 120))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, min_cut):
    config = PackingConfig(capacity=100, hidden_size=8, min_cut=min_cut)
    pieces = packing.assign_to_sequences(np.array(lengths), config).tolist()
    assert _assert_contiguous([piece[:3] for piece in pieces], 300) == dict(
        enumerate(lengths)
    )
    used = Counter()
    costs = Counter()
    prev_remaining = 300
    for document, start, length, sequence, offset in pieces:
        remaining = lengths[document] - start
        open_sequences = set(used) | set(range(-(-sum(lengths) // 100)))
        candidates = [
            seq for seq in open_sequences if used[seq] + min(remaining, 100) <= 100
        ]
        assert (
            remaining <= prev_remaining
            and offset == used[sequence]
            and offset + length <= 100
        )
        if candidates:
            assert length == min(remaining, 100) and costs[sequence] == min(
                costs[seq] for seq in candidates
            )
        prev_remaining = remaining
        used[sequence] += length
        costs[sequence] += config.cost(length)


def test_packs_entire_corpus_with_minimal_padding(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {row["doc_id"]: row["text"] for row in stored("documents")}
    ids = {
        key: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for key, text in texts.items()
    }
    result = queries.packed_pieces(spark, data_folder("sf0.01"))
    rows = result.collect()
    assert _assert_contiguous([row[:3] for row in rows], 10**6) == {
        key: len(tokens) for key, tokens in ids.items()
    }
    for row in rows:
        assert row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    sequence_lengths = _assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
    assert "Exchange" not in plan_of(result)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_preserves_all_tokens_of_edge_case_rows(spark, name):
    tokenizer_path = queries.get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [
        (key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for key, text in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "start", "length", "sequence_id"
    ).repartition(3)
    pieces = packing.pack_documents(
        docs, tokenizer_path, 7, PackingConfig(capacity=64, pool_tokens=10)
    )
    actual = Counter(
        (row.doc_id, row.doc_tokens, pos, token)
        for row in pieces.collect()
        for pos, token in enumerate(np.frombuffer(row.ids, "<u4").tolist(), row.start)
    )
    assert actual == Counter(
        (key, len(ids), pos, token)
        for key, ids in encoded
        for pos, token in enumerate(ids)
    )
    _assert_contiguous(collect_tuples(pieces, "sequence_id", "offset", "length"), 64)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(key, make_prose(key, 20)) for key in range(50)]
    forward_df, reversed_df = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_tuples(
        packing.pack_documents(forward_df, TOKENIZER, 1)
    ) == collect_tuples(packing.pack_documents(reversed_df, TOKENIZER, 1))


def test_sequences_are_padded_to_capacity(spark):
    config = PackingConfig(capacity=6)
    pieces = packing.pack_documents(
        documents(spark, [(1, None), (2, "a a")]).coalesce(1), TOKENIZER, 1, config
    )
    (sequence,) = packing.build_sequences(pieces, 9, config).collect()
    token_id = Tokenizer.from_file(TOKENIZER).token_to_id("a</w>")
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        token_id,
        token_id,
        1,
        1,
        9,
        9,
    ]
    assert sequence.lengths == [3, 1]
    assert packing.pack_documents(documents(spark, []), TOKENIZER, 1).count() == 0


def test_word_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 3_000)
    cache = words.WordTokenCache(
        lambda uncached: pa.array(
            [list(word.encode()) for word in uncached.to_pylist()], pa.list_(pa.int32())
        )
    )
    for seed, length in enumerate([10, 30, 30, 500, 0, 30, 30, 30, 30]):
        text = make_prose(seed, length)
        assert cache.encode(words.split(pa.array([text, ""]))).to_pylist() == [
            list("".join(text.split()).encode()),
            [],
        ]
