import re
import zlib
from collections import Counter

import pytest

from markwise.llm import queries, sharding
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    stored,
    with_conflicting_columns,
)
from tests.support import configured, data_folder, plan_of

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _expected_shard_positions(sizes, n_shards):
    offset = 0
    total = sum(sizes)
    row_counts = Counter()
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total)
        yield shard, row_counts[shard]
        offset += size
        row_counts[shard] += 1


def test_shard_assignment_matches_global_cumulative_sum(spark):
    docs = sorted((row["doc_id"], row["text"].encode()) for row in stored("documents"))
    positions = _expected_shard_positions([len(text) + 8 for _, text in docs], 24)
    expected = [
        (key, len(text) + 8, zlib.crc32(text), "bytes", *next(positions), None)
        for key, text in docs
    ]
    with configured(spark, NO_COALESCE):
        result = queries.balanced_shards(spark, data_folder("sf0.01"))
        assert sorted(map(tuple, result.collect())) == expected
    assert not re.search("Python|Arrow", plan_of(result))


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS),
        "shard",
        "SLOT",
        "size",
        "part",
        "row",
        "key",
        "serial",
    )
    rows = sorted(
        sharding.assign_shards(docs, 5).collect(), key=lambda row: (row.shard, row.slot)
    )
    expected = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0))
    assert [(row.doc_id, row.text) for row in rows] == expected
    sizes = [len((text or "").encode()) + 8 for _, text in expected]
    assert [(row.shard, row.slot) for row in rows] == list(
        _expected_shard_positions(sizes, 5)
    )
    assert {(row.size, row.part, row["odd.name"], row.lang) for row in rows} == {
        ("mine", "mine", "mine", None)
    }


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, tmp_path):
    with configured(spark, NO_COALESCE):
        sharding.write_shards(
            documents(spark, [(1, "same")] * 400), str(tmp_path / "shards"), 4
        )
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select("shard", "slot").collect()
    )
    assert sorted(map(tuple, written_rows)) == [
        (shard, slot) for shard in range(4) for slot in range(100)
    ]


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []), 0)
