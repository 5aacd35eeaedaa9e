import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from markwise.llm import multi_index, queries
from tests.llm.samples import stored, with_conflicting_columns
from tests.support import data_folder, make_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
DISTANCES = st.lists(st.integers(0, 20), min_size=1, max_size=8).map(np.array)


def _brute_force(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        scores = np.sqrt(
            ((matrix - np.array(vectors[query_id], np.float64)) ** 2).sum(axis=1)
        )
        nearest = sorted(
            pair for pair in zip(scores.tolist(), ids.tolist()) if pair[1] != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        )


def _recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@given(DISTANCES, DISTANCES)
def test_pairs_by_sum_yields_each_pair_once_in_ascending_order(
    distances_a, distances_b
):
    cells = list(multi_index.pairs_by_sum(distances_a, distances_b))
    sums = np.add.outer(distances_a, distances_b).ravel()
    assert sorted(cells) == list(range(len(sums))) and sums[cells].tolist() == sorted(
        sums
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_and_exact_scores(spark, scale):
    vectors = {row["vec_id"]: row["embedding"] for row in stored("embeddings", scale)}
    expected = list(
        _brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
    )
    actual = sorted(
        map(tuple, queries.nearest_neighbours(spark, data_folder(scale)).collect())
    )
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )
    assert _recall(actual, expected) >= 0.9


def test_clustered_data_probes_few_cells_and_shards_skewed_cell(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(60, 9))[rng.integers(60, size=3_000)]
        + rng.normal(size=(3_000, 9)) / 20
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    index = multi_index.build(
        df, multi_index.IndexConfig(shard_values=900, sample_values=9_000)
    )
    assert index.depth < np.count_nonzero(index.layout.sizes) / 5
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        < 150
    )

    expected = list(_brute_force(vectors, range(0, 3_000, 50)))
    assert (
        sorted(map(tuple, index.exact_search(df.filter("vec_id % 50 = 0")).collect()))
        == expected
    )
    assert (
        _recall(index.search(df.filter("vec_id % 50 = 0")).collect(), expected) >= 0.9
    )


def test_search_handles_invalid_vectors_duplicate_ids_and_ties(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 1]),
        (1, [1, 1]),
        (1, [9, 9]),
        (2, [1, -1]),
        (3, [1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 0, 0],
    ]
    rows = valid_rows + list(enumerate(invalid_vectors, 10)) + [(None, [1, 0])]
    df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "cell", "shard", "score", "rank"
    )
    actual = multi_index.build(df).search(
        df.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert collect_tuples(actual) == [(0, 1, 3, 0.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_returns_empty_when_no_neighbours_exist(spark, rows):
    df = make_df(spark, VECTOR_SCHEMA, rows)
    assert multi_index.build(df).search(df).collect() == []
