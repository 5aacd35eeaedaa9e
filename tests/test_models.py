"""Tests comparing scale models with exact solutions and predictive models with held-out labels."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from markwise.queries import models
from markwise.session import run_concurrently
from markwise.sources.schemas import TABLE_SCHEMAS
from tests.support import data_folder, database, run_reference_query

PREDICTION_COLUMNS = {
    models.learn_entrance_score: "predicted_score",
    models.learn_topic_rates: "predicted_rate",
    models.learn_failure_risk: "risk",
    models.learn_problem_difficulty: "predicted_rate",
}
SCALE_MODELS = (models.calibrate_problems, models.equate_exams)
CUTOFF = pd.Timestamp("2025-04-01")
RELABELLED_STUDENT = "010"


def write_with_altered_labels(source: str, target: Path) -> str:
    """Copy the dataset, altering all marks on or after the cutoff and one student's entrance result."""
    is_held_out = (
        f"examid IN (SELECT examid FROM exams WHERE examdate >= '{CUTOFF.date()}')"
    )
    replacements = {
        "scores": f"""if({is_held_out}, studentscore / 2, studentscore) AS studentscore,
                      if({is_held_out}, totalscore / 2, totalscore) AS totalscore""",
        "entrance_results": f"if(studentid = '{RELABELLED_STUDENT}', 1e0, entrancescore) AS entrancescore",
    }
    connection = database(source)
    for name in TABLE_SCHEMAS:
        columns = f"* REPLACE ({replacements[name]})" if name in replacements else "*"
        connection.sql(f"SELECT {columns} FROM {name}").write_parquet(
            str(target / f"{name}.parquet")
        )
    return str(target)


@pytest.fixture(scope="module")
def folders(messy, tmp_path_factory) -> dict[str, str]:
    altered = write_with_altered_labels(messy, tmp_path_factory.mktemp("altered"))
    relabelled = write_with_altered_labels(messy, tmp_path_factory.mktemp("relabelled"))
    Path(relabelled, "scores.parquet").write_bytes(
        Path(messy, "scores.parquet").read_bytes()
    )
    return {
        "ordinary": data_folder("sf0.01"),
        "messy": messy,
        "altered": altered,
        "relabelled": relabelled,
    }


@pytest.fixture(scope="module")
def fitted(spark, folders) -> dict[tuple, pd.DataFrame]:
    """Return the output and reported held-out metrics for each (model, dataset) pair the tests need."""
    all_models = (*SCALE_MODELS, models.cluster_study_groups, *PREDICTION_COLUMNS)
    cases = [
        (model, dataset) for model in all_models for dataset in ("ordinary", "messy")
    ]
    cases += [
        (model, "relabelled" if model is models.learn_entrance_score else "altered")
        for model in PREDICTION_COLUMNS
    ]

    def fit(case: tuple) -> pd.DataFrame:
        model, dataset = case
        df = model(spark, folders[dataset])
        result = df.toArrow().to_pandas()
        result.attrs = df.schema[-1].metadata.get("held_out", {})
        return result

    return dict(zip(cases, run_concurrently(spark, fit, cases)))


def load_reference_with_exams(name: str, folder: str) -> pd.DataFrame:
    return (
        run_reference_query(name, folder)
        .to_pandas()
        .merge(database(folder).sql("FROM exams").df(), on="examid")
    )


def mse(actual, predicted) -> float:
    return float(np.mean((actual - predicted) ** 2))


def solve_exact_minimum(
    students: pd.Series, items: pd.Series, y: np.ndarray, logistic: bool
) -> tuple[pd.Series, ...]:
    """Solve for student ability and item easiness using Newton's method with the full Hessian."""
    (s, student_ids), (q, item_ids) = pd.factorize(students), pd.factorize(items)
    q = q + len(student_ids)
    x = np.zeros(len(student_ids) + len(item_ids))
    for _ in range(8):
        predicted = 1 / (1 + np.exp(-x[s] - x[q])) if logistic else x[s] + x[q]
        gradient = (
            x
            + np.bincount(s, predicted - y, len(x))
            + np.bincount(q, predicted - y, len(x))
        )
        hessian = np.eye(len(x))
        for indices in ((s, s), (q, q), (s, q), (q, s)):
            np.add.at(
                hessian, indices, predicted * (1 - predicted) if logistic else 1.0
            )
        x -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-6
    return pd.Series(x[: len(student_ids)], student_ids), pd.Series(
        x[len(student_ids) :], item_ids
    )


@pytest.mark.parametrize("name", ["ordinary", "messy"])
def test_equate_exams_matches_exact_solution(fitted, folders, name):
    roster = (
        load_reference_with_exams("class_roster", folders[name])
        .query("examtotalscore > 0")
        .dropna(subset="totalscore")
    )
    y = (roster.totalscore / roster.examtotalscore).to_numpy()
    _, easiness = solve_exact_minimum(
        roster.studentid, roster.examid, y - y.mean(), logistic=False
    )
    result = fitted[models.equate_exams, name].set_index("examid")
    assert result.n_students.to_dict() == roster.examid.value_counts().to_dict()
    np.testing.assert_allclose(
        result.typical_rate, y.mean() + easiness[result.index], rtol=0.005
    )


def test_entrance_score_rmse_is_below_label_stddev(fitted):
    result = fitted[models.learn_entrance_score, "ordinary"]
    labelled = result.dropna()
    rmse = np.sqrt(mse(labelled.entrancescore, labelled.predicted_score))
    assert rmse <= 0.6 * labelled.entrancescore.std(ddof=0)
    assert result.attrs["rmse"] == pytest.approx(rmse)


def test_entrance_score_prediction_does_not_leak_own_label(fitted, messy):
    before, after = (
        fitted[models.learn_entrance_score, name]
        .set_index("studentid")
        .predicted_score.sort_index()
        for name in ("messy", "relabelled")
    )
    assert before.index.tolist() == sorted(
        set(run_reference_query("class_roster", messy)["studentid"].to_pylist())
    )
    assert before.between(0, 150).all()
    assert after[RELABELLED_STUDENT] == pytest.approx(before[RELABELLED_STUDENT])
    assert not np.allclose(before, after)


@pytest.mark.parametrize("name", ["ordinary", "messy"])
def test_failure_risk(fitted, folders, name):
    roster = (
        load_reference_with_exams("class_roster", folders[name])
        .query("examtotalscore > 0")
        .dropna(subset="totalscore")
    )
    roster = roster.set_index(["examid", "studentid"]).sort_index()
    result = (
        fitted[models.learn_failure_risk, name]
        .set_index(roster.index.names)
        .sort_index()
    )
    failed = 5 * roster.totalscore < 3 * roster.examtotalscore
    pd.testing.assert_series_equal(
        result.failed, failed[roster.examdate >= CUTOFF], check_names=False
    )
    if name == "ordinary":
        failing_risks = result.risk[result.failed].to_numpy()
        passing_risks = result.risk[~result.failed].to_numpy()
        auc = np.mean(failing_risks[:, None] > passing_risks)
        assert auc >= 0.8 and result.attrs["auc"] == pytest.approx(auc, abs=0.01)
        assert mse(result.failed, result.risk) <= 0.75 * mse(
            result.failed, failed[roster.examdate < CUTOFF].mean()
        )


@pytest.mark.parametrize(
    "model",
    [model for model in PREDICTION_COLUMNS if model is not models.learn_entrance_score],
)
def test_predictions_have_no_target_leakage(fitted, model):
    id_cols = [column for column in fitted[model, "messy"] if column.endswith("id")]
    before, after = (
        fitted[model, name].sort_values(id_cols, ignore_index=True)
        for name in ("messy", "altered")
    )
    assert not before.drop(columns=PREDICTION_COLUMNS[model]).equals(
        after.drop(columns=PREDICTION_COLUMNS[model])
    )
    assert before[PREDICTION_COLUMNS[model]].between(0, 1).all()
    np.testing.assert_allclose(
        before[PREDICTION_COLUMNS[model]], after[PREDICTION_COLUMNS[model]], atol=1e-6
    )
