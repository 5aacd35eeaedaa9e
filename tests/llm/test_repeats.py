import os
import random
import re
from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markwise.llm import bwt, queries, ragged, repeats
from markwise.llm.fragments import ByteWindows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    stored,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_tuples

TINY_SIZES = repeats.PartitionConfig(
    block_bytes=3_000, bucket_bytes=2_000, collection_fragments=5_000, crowded_anchor=4
)


def _brute_force(rows, length):
    """Yield each row's ID, repeated spans and remaining bytes, using an in-memory index of all windows."""
    texts = [
        (2**63 - 1 if key is None else key, (text or "").encode()) for key, text in rows
    ]
    first_key_by_window = {}
    for key, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_key_by_window.setdefault(text[start : start + length], key)
    for (doc_id, _), (key, text) in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_key_by_window[text[start : start + length]] < key:
                mask[start : start + length] = b"x" * length
        spans = tuple(
            (match.start(), len(match[0])) for match in re.finditer(b"x+", mask)
        )
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def _assert_matches_brute_force(spark, rows, length, config):
    docs = with_conflicting_columns(
        documents(spark, rows), "removed", "kept_bytes", "block", "bucket"
    )
    actual = repeats.find_repeats(docs, length, config).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in actual
    ) == Counter(_brute_force(rows, length))
    assert all(row.block == "mine" and row.lang is None for row in actual)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=9).map(str.encode), min_size=1, max_size=12),
    st.integers(1, 40),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, chunk_rows):
    folder = tmp_path_factory.mktemp("rounds")
    matrix = np.array([list(string.rjust(9, b"\xff")) for string in strings], np.uint8)
    with patch.object(bwt, "CHUNK_ROWS", chunk_rows):
        result = bwt.transform(matrix, str(folder))
    suffixes = sorted(
        (text[start:], n, start)
        for n, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    assert result.symbols.tolist() == [
        strings[string_id][start - 1] if start else bwt.END_MARKER
        for _, string_id, start in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([prev[0], row[0]]))
        for prev, row in zip(suffixes, suffixes[1:])
    ]
    assert result.common.tolist() == [0, *lcp_lengths]
    for length, (string_ids, rows) in enumerate(result.suffix_rows()):
        assert [(len(suffixes[row][0]), suffixes[row][1]) for row in rows] == [
            (length, string_id) for string_id in string_ids
        ]
    assert not list(folder.iterdir())


@pytest.mark.parametrize("length", [1, 7, 50, 255])
def test_fragments_cover_each_window_once_and_equal_windows_share_a_key(length):
    texts = [
        make_prose(1, 7_000).encode(),
        b"",
        b"short",
        b"a" * 400,
        make_prose(1, 7_000).encode()[13:],
        b"ab" * 200,
    ]
    data = b"".join(texts)
    bounds = ragged.bounds_from_lengths([len(text) for text in texts])
    fragments = ByteWindows(length).fragments(np.frombuffer(data, np.uint8), bounds)
    starts = ragged.concat_ranges(fragments.starts, fragments.n_windows).tolist()
    assert starts == [
        start
        for first, end in zip(bounds, bounds[1:])
        for start in range(first, end - length + 1)
    ]
    windows = [data[start : start + length] for start in starts]
    assert len(
        set(zip(windows, np.repeat(fragments.keys, fragments.n_windows)))
    ) == len(set(windows))


def test_corpus_repeats_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in stored("documents")]
    expected = [
        (
            key,
            len(kept_bytes) + (n_removed := sum(size for _, size in spans)),
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for key, spans, kept_bytes in _brute_force(rows, 50)
    ]
    assert collect_tuples(
        queries.repeated_passages(spark, data_folder("sf0.01"))
    ) == sorted(expected)


def test_edge_case_rows_match_brute_force(spark):
    passage = "".join(make_prose(9, 40).encode("ascii", "ignore").decode().split())
    boundary_rows = [
        (20, passage),
        (21, passage[:49]),
        (22, passage[:50]),
        (23, passage[60:85]),
        (24, passage[85:120]),
    ]
    adjacent_span_rows = [
        (25, passage[100:150] + passage[:50]),
        (26, "x" * 70),
        (19, make_prose(5, 20_000)),
    ]
    _assert_matches_brute_force(
        spark,
        EDGE_CASE_ROWS + boundary_rows + adjacent_span_rows,
        50,
        repeats.PartitionConfig(),
    )


@pytest.mark.parametrize("length", [9, 50])
def test_many_blocks_and_skewed_anchors_do_not_change_results(spark, length):
    rng = random.Random(length)
    passages = [make_prose(seed, 30) for seed in range(6)] + ["é" * 60, "ab" * 70]
    rows = [
        (
            rng.randrange(100),
            "".join(
                rng.choice(passages)[rng.randrange(60) :] + make_prose(key, 3)
                for _ in "ab"
            ),
        )
        for key in range(120)
    ]
    _assert_matches_brute_force(spark, rows, length, TINY_SIZES)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, make_prose(1, 50))]])
def test_tables_without_repeats(spark, rows):
    _assert_matches_brute_force(spark, rows, 50, repeats.PartitionConfig())


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    passage = make_prose(1, 20)
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    rows = [(1, f"é{passage}é"), (2, f"a©{passage}èb"), (3, f" {passage}\n")]
    rows += [(4, None), (5, " "), (6, make_prose(2, 20))]
    cleaned_df = repeats.remove_repeats(documents(spark, rows))
    assert collect_tuples(cleaned_df) == [rows[0], (2, "ab"), *rows[3:]]
