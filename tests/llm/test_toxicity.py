import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from markwise.llm import queries, toxicity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    stored,
    with_conflicting_columns,
    make_words,
)
from tests.support import data_folder, make_df, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def _make_toxic_text(seed, infix="o"):
    """Generate text containing synthetic toxic words."""
    words = make_words(seed, 150)
    words[::30] = [f"grr{infix}{'kxz'[i % 3]}" for i in range(5)]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (key, _make_toxic_text(key) if key % 5 == 0 else make_prose(key, 150))
        for key in range(100, 300)
    ]
    labels = [(key, int(key % 5 == 0)) for key, _ in rows]
    labels += [(100, 0), (101, 0), (102, None), (None, 1), (3, 0), (999, 1)]
    return toxicity.fit(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS), "toxic"),
        make_df(spark, LABEL_SCHEMA, labels),
    )


def test_kneser_ney_matches_hand_computed_values():
    counts = np.array(
        [[[4, 0, 0], [0, 0, 0], [0, 0, 0]], [[2, 2, 0], [2, 0, 0], [0, 0, 0]]], float
    )
    probs = toxicity.kneser_ney(
        counts, (counts > 0).sum(axis=1), (counts > 0).any(axis=1), 0.5
    )
    shared_backoff = np.array([2.5, 0.5, 0]) / 4 + 1 / 12
    non_toxic_backoff = np.array([0.5, 0, 0]) + shared_backoff / 2
    toxic_backoff = np.array([1.5, 0.5, 0]) / 3 + shared_backoff / 3
    assert probs[0, 0] == pytest.approx(
        np.array([3.5, 0, 0]) / 4 + non_toxic_backoff / 8
    )
    assert probs[1, 0] == pytest.approx(np.array([1.5, 1.5, 0]) / 4 + toxic_backoff / 4)
    assert probs[0, 2] == pytest.approx(non_toxic_backoff)
    assert probs.min() > 0 and probs.sum(axis=2) == pytest.approx(1)


@pytest.mark.parametrize("scale, least_recall", [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_accuracy(spark, scale, least_recall):
    labels = {row["doc_id"]: row["toxic"] for row in stored("labels", scale)}
    rows = queries.toxicity_scores(spark, data_folder(scale)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert (
        y_pred[y_true == 1].mean() >= least_recall
        and y_pred[y_true == 0].mean() <= 0.01
    )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(spark, tmp_path):
    folder = data_folder("sf0.001")
    flipped_label = F.expr(
        "CASE WHEN crc32(CAST(doc_id AS string)) % 3 = 1 THEN 1 - toxic ELSE toxic END"
    )
    queries.read(spark, folder, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, folder, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_tuples(queries.toxicity_scores(spark, folder))


def test_detects_toxicity_in_unseen_variants_uppercase_and_end_of_long_text(
    spark, model
):
    toxic_tail_text = (
        make_prose(1, 3_000)
        + " "
        + " ".join(_make_toxic_text(seed) for seed in range(100))
    )
    uppercase_text = _make_toxic_text(3).upper().replace(" ", "!")
    rows = [
        (1, _make_toxic_text(1)),
        (2, _make_toxic_text(2, "oing")),
        (3, uppercase_text),
        (4, toxic_tail_text),
        (5, make_prose(5, 150)),
    ]
    assert collect_tuples(model.drop_toxic(documents(spark, rows)), "doc_id") == [(5,)]
    short_ratio, long_ratio = model.log_ratios(
        pa.array([f"{_make_toxic_text(1)} " * 100, f"{_make_toxic_text(1)} " * 1_000])
    )
    assert short_ratio == pytest.approx(long_ratio, rel=0.01)


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "log_ratio", "row"
    )
    assert [0 < row.score < 0.1 for row in model.score(docs).collect()] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert model.drop_toxic(docs).collect() == docs.collect()
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "rows, labels",
    [
        ([], []),
        (EDGE_CASE_ROWS, []),
        (EDGE_CASE_ROWS, [(1, 1)]),
        (EDGE_CASE_ROWS, [(3, 1), (4, 0)]),
    ],
)
def test_scores_are_neutral_with_insufficient_training_data(spark, rows, labels):
    model = toxicity.fit(documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels))
    assert set(
        collect_tuples(model.score(documents(spark, EDGE_CASE_ROWS)), "score")
    ) == {(0.5,)}


def test_kneser_ney_avoids_temporary_copies_of_bigram_table():
    bigrams = np.ones((2, 500, 500))
    tracemalloc.start()
    try:
        toxicity.kneser_ney(bigrams, bigrams.sum(axis=1), np.ones((2, 500)), 0.75)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * bigrams.nbytes
