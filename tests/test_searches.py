"""Tests comparing approximate and candidate-based searches with brute-force results."""

import numpy as np
import pandas as pd
import pytest
from markwise.models import study_groups
from markwise.operators import neighbours, standings
from markwise.queries.history import approx_weak_point_reach
from markwise.queries.standings import approx_similar_students, approx_total_quantiles
from tests.support import run_reference_query


def check_peers_and_compute_recall(peers: pd.DataFrame, folder: str) -> pd.Series:
    """Check the shape and distances of the peer lists, and return nearest-neighbour recall per exam."""
    recall_by_exam = {}
    for exam, marks in (
        run_reference_query("current_marks", folder).to_pandas().groupby("examid")
    ):
        vectors = marks.pivot(
            index="studentid", columns="problemnumber", values="studentscore"
        ).fillna(0)
        exam_peers = peers[peers.examid == exam].sort_values(
            ["studentid", "distance", "peerid"]
        )
        n_peers = min(5, len(vectors) - 1)
        assert exam_peers.position.tolist() == list(range(1, n_peers + 1)) * len(
            vectors
        )
        assert not exam_peers.duplicated(["studentid", "peerid"]).any()
        if n_peers:
            distances = np.array(
                [np.linalg.norm(vectors.values - row, axis=1) for row in vectors.values]
            )
            np.fill_diagonal(distances, np.inf)
            student_idx = vectors.index.get_indexer(exam_peers.studentid)
            peer_idx = vectors.index.get_indexer(exam_peers.peerid)
            np.testing.assert_allclose(
                exam_peers.distance, distances[student_idx, peer_idx], rtol=1e-9
            )
            recall_by_exam[exam] = np.mean(
                exam_peers.distance
                <= np.sort(distances, axis=1)[student_idx, n_peers - 1] + 1e-9
            )
    return pd.Series(recall_by_exam)


def test_students_with_identical_marks_are_nearest_neighbours(
    spark, scratch, as_if_large
):
    marks_expr = "map(1, double(id % 2), -7, 3D) AS marks"
    sittings = spark.range(400).selectExpr(
        "'E' AS examid", "string(id) AS studentid", marks_expr
    )
    peers = neighbours.find_similar_students(
        sittings, scratch, block_size=16
    ).toPandas()
    assert (
        len(peers) == 2000
        and (peers.distance == 0).all()
        and (peers.studentid != peers.peerid).all()
    )


def test_neighbour_search_raises_if_not_converged(spark, scratch):
    marks_expr = f"map({', '.join(f'{number}, double(hash(id, {number}))' for number in range(30))}) AS marks"
    sittings = spark.range(400).selectExpr(
        "'E' AS examid", "string(id) AS studentid", marks_expr
    )
    with pytest.raises(RuntimeError, match="within 8 orderings"):
        neighbours.find_similar_students(
            sittings, scratch, block_size=8, max_orderings=8
        )


def test_study_group_clustering_raises_if_not_converged(spark, scratch):
    columns = (
        "string(id div 12) AS studentid",
        "string(id % 12) AS topid",
        "pmod(hash(id), 100) / 100 AS topicrate",
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        study_groups.cluster_students(
            spark.range(12_000).selectExpr(*columns), scratch, max_iterations=1
        )


def assert_cutoffs_are_close(cutoffs: pd.DataFrame, roster: pd.DataFrame) -> None:
    totals = roster.dropna(subset="totalscore").groupby("examid").totalscore
    assert len(cutoffs) == len(standings.PERCENTILES) * totals.ngroups
    for row in cutoffs.itertuples():
        sorted_totals = np.sort(totals.get_group(row.examid))
        ranks = np.flatnonzero(sorted_totals == row.cutoff) + 1
        assert row.n_students == len(sorted_totals)
        assert (
            np.abs(ranks - len(sorted_totals) * row.percentile / 100).min()
            <= 0.005 * len(sorted_totals) + 1
        )


def test_quantiles_are_within_tolerance_for_small_exams(spark, messy):
    roster = run_reference_query("class_roster", messy).to_pandas()
    assert_cutoffs_are_close(approx_total_quantiles(spark, messy).toPandas(), roster)


def test_quantiles_are_within_tolerance_for_exam_larger_than_sketch(spark):
    roster = spark.range(200_000).selectExpr(
        "'E' AS examid", "double(hash(id)) AS totalscore"
    )
    assert_cutoffs_are_close(
        standings.compute_total_quantiles(roster).toPandas(),
        roster.toArrow().to_pandas(),
    )
