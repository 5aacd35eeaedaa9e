"""Task retries must be idempotent, even if the failed attempt finished all its work, including file writes."""

import pytest
from pyspark import TaskContext

from markwise.llm import queries, tasks
from tests.support import data_folder, collect_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.archived_pages,
        queries.packed_pieces,
        queries.near_duplicate_groups,
        queries.toxicity_scores,
        queries.nearest_neighbours,
    ],
)
def test_result_is_unchanged_when_every_first_attempt_fails(spark, monkeypatch, query):
    expected = collect_tuples(query(spark, data_folder("sf0.001")))
    original_map_batches = tasks.map_batches
    retry_count = spark.sparkContext.accumulator(0)

    def map_with_failures(df, compute, schema):
        def compute_then_fail_once(batches):
            yield from compute(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("A loss that is made up for the test")
            retry_count.add(1)

        return original_map_batches(df, compute_then_fail_once, schema)

    monkeypatch.setattr(tasks, "map_batches", map_with_failures)
    assert collect_tuples(query(spark, data_folder("sf0.001"))) == expected
    assert expected and retry_count.value
