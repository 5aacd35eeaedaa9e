import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from markwise.llm import hyperminhash, linking, near_duplicates, queries
from markwise.llm.near_duplicates import SimilarityConfig
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    stored,
    with_conflicting_columns,
    make_words,
)
from tests.support import (
    configured,
    data_folder,
    make_df,
    recorded_writes,
    collect_tuples,
)


def _shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def _brute_force(rows, shingle_size):
    shingle_sets = [_shingles(text, shingle_size) for _, text in rows]
    groups = list(range(len(rows)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and groups[a] != groups[b]
            and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b))
        ):
            if 100 * (overlap := len(set_a & set_b)) >= 80 * (
                len(set_a) + len(set_b) - overlap
            ):
                groups = [
                    groups[a] if group == groups[b] else group for group in groups
                ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (
                row[0]
                for row, row_group in zip(rows, groups)
                if row_group == group and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def _assert_matches_brute_force(spark, rows, shingle_size):
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "digest", "kept", "group", "key"
    )
    actual = near_duplicates.find_near_duplicates(
        docs, SimilarityConfig(shingle_words=shingle_size)
    )
    assert Counter(collect_tuples(actual)) == Counter(_brute_force(rows, shingle_size))


def _make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("size", [9, 90, 9_000])
@pytest.mark.parametrize("shift, similarity", [(1 / 9, 0.8), (1 / 3, 0.5), (1, 0.0)])
def test_corrected_estimates_are_unbiased(size, shift, similarity):
    starts = [
        trial * 10**5 + offset
        for trial in range(40)
        for offset in (0, round(size * shift))
    ]
    values, bounds = hyperminhash.shingle_sets(
        pa.array([_make_numbered_words(start, start + size) for start in starts]), 1
    )
    estimator = hyperminhash.JaccardEstimator(
        hyperminhash.compute_sketches(values, bounds), np.diff(bounds)
    )
    estimates = [
        estimator.between(row, np.array([row + 1]))[0] for row in range(0, 80, 2)
    ]
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=0.02 if similarity else 0.005
    )
    assert np.std(estimates) < 0.05


def test_register_encodes_leading_zero_count_and_mantissa():
    hashes = np.array(
        [0b00000011_001_1011 << 49, 0b00000011_01 << 54, 0b00000100 << 56], np.uint64
    )
    registers = hyperminhash.compute_sketches(hashes, np.array([0, 3]))[0]
    assert (registers[3], registers[4]) == (0b0010_1011, 0b1111_0000)
    assert set(registers) == {registers[3], registers[4]}


def test_corpus_groups_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in stored("documents")]
    assert collect_tuples(
        queries.near_duplicate_groups(spark, data_folder("sf0.01"))
    ) == sorted(_brute_force(rows, 4))


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    short_docs = [
        (30, "ONE"),
        (31, "one\ttwo"),
        (32, " One  two "),
        (33, "É"),
        (34, "é"),
        (35, "one two"),
    ]
    at_threshold = [
        (40, _make_numbered_words(0, 103)),
        (41, _make_numbered_words(0, 83)),
        (42, _make_numbered_words(21, 103)),
    ]
    chain = [
        (100 - step, _make_numbered_words(1_000 + 8 * step, 1_103 + 8 * step))
        for step in range(30)
    ]
    _assert_matches_brute_force(
        spark, EDGE_CASE_ROWS + short_docs + at_threshold + chain, 4
    )


def test_splitting_large_groups_preserves_links(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 32)
    rng, rows = random.Random(1), []
    for doc_id in range(200):
        words = make_words(doc_id % 2, 150)
        for position in rng.sample(range(0, 150, 6), rng.randrange(8)):
            words[position] = "changed"
        rows.append((doc_id, " ".join(words)))
    _assert_matches_brute_force(spark, rows, 5)


@pytest.mark.parametrize("repeats", [1, 2])
def test_shared_passage_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, repeats
):
    monkeypatch.setattr(near_duplicates, "CROWD", 10)
    original_spanning_links = linking.spanning_links
    max_group_sizes = []

    def record_max_group_size(members, *args):
        max_group_sizes.append(
            max(count for _, count in members.groupBy("group").count().collect())
        )
        return original_spanning_links(members, *args)

    monkeypatch.setattr(linking, "spanning_links", record_max_group_size)
    passage = _make_numbered_words(0, 83)
    dissimilar_docs = [
        (
            doc_id,
            f"{passage} {_make_numbered_words(1_000 * doc_id, 1_000 * doc_id + 21)}",
        )
        for doc_id in range(10, 310)
    ]
    at_threshold = [(1, passage), (2, f"{passage} {_make_numbered_words(500, 520)}")]
    near_duplicate_docs = [(3, f"{dissimilar_docs[0][1]} more")]
    _assert_matches_brute_force(
        spark, (dissimilar_docs + at_threshold + near_duplicate_docs) * repeats, 4
    )
    assert max(max_group_sizes) <= 10


def test_near_duplicates_of_hub_need_one_comparison_each(spark, scratch):
    def make_hub_matcher(tile):
        nodes = tile["node"].to_numpy()
        assert len(nodes) < 100 and tile["is_probe"].to_pylist().count(True) == 1
        return lambda row, candidates: np.full(len(candidates), nodes[row] == 77)

    members = spark.range(5_000).selectExpr(
        "1L AS group", "id AS node", "-abs(id - 77) AS centrality", "10 AS bytes"
    )
    links = linking.spanning_links(members, make_hub_matcher, scratch)
    assert collect_tuples(links) == [(node, 77) for node in range(5_000) if node != 77]


def test_connected_components_handles_long_paths(spark, scratch):
    nodes = random.Random(2).sample(range(1_000), 80)
    paths = nodes[:50], nodes[50:]
    links = make_df(
        spark,
        "node long, other long",
        [pair for path in paths for pair in zip(path, path[1:])],
    )
    assert collect_tuples(linking.connected_components(links, scratch)) == sorted(
        (node, min(path)) for path in paths for node in path
    )


def test_connected_components_skips_iteration_when_path_fits_in_one_task(
    spark, scratch
):
    with recorded_writes() as writes:
        roots = linking.connected_components(
            spark.range(200).selectExpr("id AS node", "id + 1 AS other"), scratch
        )
    assert collect_tuples(roots) == [(node, 0) for node in range(201)]
    assert len(writes) == 2


def test_connected_components_merges_paths_across_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(linking, "EDGES_PER_TASK", 10)
    nodes = random.Random(3).sample(range(1_000), 80)
    paths = nodes[:50], nodes[50:]
    links = make_df(
        spark,
        "node long, other long",
        [pair for path in paths for pair in zip(path, path[1:])],
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}):
        roots = linking.connected_components(links, scratch)
    assert collect_tuples(roots) == sorted(
        (node, min(path)) for path in paths for node in path
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_prose(1, 200)
    rows = [
        (3, text),
        (3, text),
        (5, text + " More."),
        (None, text),
        (4, None),
        (6, ""),
        (7, make_prose(2, 200)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "key", "row", "kept")
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [rows[0], *rows[4:]]


def test_empty_table(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).collect() == []
