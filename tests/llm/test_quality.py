import pickle

import numpy as np
import pyarrow as pa
import pytest

from markwise.llm import quality, queries
from markwise.llm.text_traits import ABSTAIN, BAD, GOOD, LABELLERS, TextTraits
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    stored,
    with_conflicting_columns,
    make_words,
)
from tests.support import data_folder, collect_tuples


def _make_corrupted_text(seed):
    """Generate text with one of four kinds of corruption, selected by the seed."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"#{word}#",
        lambda word: f"{word} " * 9,
        len,
    ]
    return " ".join(str(corruptions[seed % 4](word)) for word in make_words(seed, 80))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (key, _make_corrupted_text(key) if key % 5 == 0 else make_prose(key, key))
        for key in range(5, 300)
    ]
    return quality.fit(
        with_conflicting_columns(
            documents(spark, rows + EDGE_CASE_ROWS), "votes", "features", "good"
        )
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.65, 0.6, 0.55])
    y_true = rng.random((40_000, 1)) < 0.7
    is_good_vote = y_true == (rng.random((40_000, 8)) < accuracies)
    votes = np.where(
        rng.random((40_000, 8)) < 0.2, ABSTAIN, np.where(is_good_vote, GOOD, BAD)
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    label_model, prob_good = quality.fit_label_model(patterns, counts)
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert label_model.classes[1] == pytest.approx(0.7, abs=0.01)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((prob_good[pattern_indices] > 0.5) == y_true[:, 0])
        > np.mean(majority_vote == y_true[:, 0]) + 0.02
    )


def test_multiple_labellers_flag_corrupted_text_and_none_flag_prose():
    traits = TextTraits(
        pa.array(
            [*map(_make_corrupted_text, range(4)), make_prose(1, 8), make_prose(2, 300)]
        )
    )
    bad_votes = sum(labeller(traits) == BAD for labeller in LABELLERS.values())
    assert min(bad_votes[:4]) >= 3 and max(bad_votes[4:]) == 0


def test_accuracy_against_unseen_labels(spark):
    kept_by_id = dict(
        queries.quality_scores(spark, data_folder("sf0.01"))
        .select("doc_id", "kept")
        .collect()
    )
    y_true, y_pred = np.array(
        [(row["quality"], kept_by_id[row["doc_id"]]) for row in stored("labels")]
    ).T
    assert (
        len(kept_by_id) == 1_000
        and y_pred[y_true == 1].mean() >= 0.99
        and y_pred[y_true == 0].mean() <= 0.05
    )


def test_unseen_documents_are_scored_on_full_text(spark, model):
    corrupted_tail_text = (
        make_prose(1, 200)
        + " "
        + " ".join(_make_corrupted_text(4 * seed) for seed in range(200))
    )
    rows = [(key, _make_corrupted_text(key)) for key in range(1_000, 1_004)]
    rows += [
        (1, corrupted_tail_text),
        (2, make_prose(1_000, 500)),
        (3, make_prose(1_001, 6)),
    ]
    assert collect_tuples(model.drop_poor(documents(spark, rows)), "doc_id") == [
        (2,),
        (3,),
    ]
    assert set(model.accuracies) == set(LABELLERS)


def test_scores_and_filters_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "kept", "row"
    )
    rows = model.score(docs).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (not (row.text or "").strip())
        for row in rows
    )
    assert rows[0] == rows[1] and rows[-2].kept
    assert model.drop_poor(docs).collect() == [
        doc for doc, row in zip(docs.collect(), rows) if row.kept
    ]


@pytest.mark.parametrize("n_documents", [0, 1, 100])
def test_clean_corpus_retains_all_documents(spark, n_documents):
    docs = documents(
        spark, [(key, make_prose(key, 3 + 4 * key)) for key in range(n_documents)]
    )
    assert quality.fit(docs).drop_poor(docs).count() == n_documents


def test_fit_does_not_collect_hessian_to_driver(spark, monkeypatch):
    docs = documents(
        spark,
        [
            (key, _make_corrupted_text(key) if key % 5 == 0 else make_prose(key, 50))
            for key in range(20)
        ],
    )
    original_collect, sizes = type(docs).collect, []

    def collect_and_measure(df):
        rows = original_collect(df)
        sizes.append(len(pickle.dumps(list(map(tuple, rows)))))
        return rows

    monkeypatch.setattr(type(docs), "collect", collect_and_measure)
    quality.fit(docs)
    assert 0 < max(sizes) < 100_000
