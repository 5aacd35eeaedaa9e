"""The analysis DAG for all exams and classes in the input tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.functions.skew import LOT, HotKeys
from markwise.keys import COHORT, EXAM, SITTING, VERSION
from markwise.operators import (
    advice,
    bands,
    forecast,
    marks,
    pages,
    problems,
    standings,
    syllabus_tree,
    tags,
)
from markwise.operators.tags import POINT, TOPIC, TYPE, TagColumns
from markwise.plans.stages import Stages, stage
from markwise.settings import DEFAULTS, Settings
from markwise.sources.inputs import Inputs
from markwise.sources.scratch import Scratch

# Compact stages that nearly every query reads more than once.
_ALWAYS_MATERIALIZED = (
    "exam_sizes",
    "sittings",
    "point_pages",
    "type_pages",
    "topic_pages",
    "parent_pages",
    "forecast_terms",
    "scored_points",
    "scored_types",
)

_GAP_COLUMNS = ("rate", "baseline", "difference")
_STUDENT_RANK_ORDER = ("-totalscore", "studentname", "studentid")

# Tables are sorted only on request. A leading minus sign means descending order.
OUTPUT_SORT_ORDERS = {
    "class_roster": ("classrank", "studentid"),
    "student_problem_rates": ("studentid", "problemnumber", "problemid"),
    "problem_difficulty": ("problemnumber", "problemid"),
    "point_gaps": (*_STUDENT_RANK_ORDER, "-difference", "pointid"),
    "type_gaps": (*_STUDENT_RANK_ORDER, "-difference", "questiontypeid"),
    "point_study_plan": (*_STUDENT_RANK_ORDER, "position"),
    "type_study_plan": (*_STUDENT_RANK_ORDER, "position"),
}


class Analysis(Stages):
    """Exposes each analysis table as a lazy property that reads and computes only its dependencies.

    Args:
        inputs: The score and master data tables.
        cohort: Key columns of the group within which students are compared: `keys.COHORT` for the class,
            `keys.EXAM_SCHOOL` for the school, or `keys.EXAM`, which does not need the students table.
        settings: Thresholds and weights.
        store: Additional stages to materialize because the caller reuses them.
            Include `sittings` when reading several tables.
        scratch: Storage for materialized stages. Defaults to a temporary directory removed by `close`.
    """

    def __init__(
        self,
        inputs: Inputs,
        cohort: Sequence[str] = COHORT,
        settings: Settings = DEFAULTS,
        store: Collection[str] = (),
        scratch: Scratch | None = None,
    ):
        super().__init__(inputs.spark, (*_ALWAYS_MATERIALIZED, *store), scratch)
        self.inputs = inputs
        self.cohort = tuple(cohort)
        self.settings = settings
        self._student = (*self.cohort, "studentid")
        self._shares_sittings = "sittings" in store

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        input_dir: str,
        cohort: Sequence[str] = COHORT,
        **options,
    ) -> Analysis:
        """Create an analysis from the Parquet tables in `input_dir`."""
        return cls(Inputs.from_folder(spark, input_dir), cohort, **options)

    def together(self, *stage_names: str) -> list[DataFrame]:
        """Build the named stages concurrently, after building `exam_sizes` so that they all use its counts."""
        super().together("exam_sizes")
        return super().together(*stage_names)

    def in_reading_order(self, table_name: str) -> DataFrame:
        """Return a table sorted for display, by cohort and then by its `OUTPUT_SORT_ORDERS` entry."""
        return getattr(self, table_name).orderBy(
            *self.cohort, *map(F.expr, OUTPUT_SORT_ORDERS[table_name])
        )

    def _in_cohorts(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.cohort == EXAM
            else marks.attach_cohort(df, self.inputs["students"])
        )

    @property
    def _marks_stage(self) -> str:
        """Name of the marks stage for single-pass reads. Materializing marks only pays off if they are reused."""
        return (
            "sittings"
            if self._shares_sittings or self._is_built("sittings")
            else "packed_marks"
        )

    def _score(self, page_stage: str) -> DataFrame:
        return pages.score(
            *self.together(self._marks_stage, page_stage), self.hot_exams
        )

    def _mastery_table(self, results: DataFrame, tag_cols: TagColumns) -> DataFrame:
        metric_cols = (tag_cols.earned, tag_cols.score, tag_cols.rate)
        return results.select(
            *self._student, "studentname", tag_cols.id, tag_cols.name, *metric_cols
        )

    # Marks and rosters

    @stage
    def current_marks(self) -> DataFrame:
        """The latest valid mark per student and problem, after deduplication and corrections."""
        return marks.current_marks(self.inputs["scores"], self.inputs["students"])

    @stage
    def exam_sizes(self) -> DataFrame:
        """Approximate student count and maximum lines per student for each exam with scores."""
        return marks.exam_sizes(self.inputs["scores"])

    @stage
    def packed_marks(self) -> DataFrame:
        """One row per exam and student, containing the current marks for the exam's problems."""
        students = None if self.cohort == EXAM else self.inputs["students"]
        return marks.sittings(
            self.inputs["scores"],
            self.exam_sizes,
            lambda: self.inputs["problems"],
            students,
        )

    @stage
    def sitting_parts(self) -> DataFrame:
        """All current marks, including those for unknown problem numbers, chunked into rows of bounded size."""
        return marks.sitting_parts(self.inputs["scores"], self.exam_sizes)

    @stage
    def sittings(self) -> DataFrame:
        """`packed_marks`, materialized for reuse."""
        return self.packed_marks

    @cached_property
    def hot_exams(self) -> HotKeys:
        """Exams with so many students that they must be split in joins to avoid skew."""
        return HotKeys(self.exam_sizes, EXAM, size="n_sittings")

    @stage
    def class_roster(self) -> DataFrame:
        """The students who took each exam, with the total score and rank from their latest record."""
        if self._marks_stage == "sittings":
            roster = self.sittings
        else:
            roster = self._in_cohorts(
                marks.roster(self.inputs["scores"]).drop(*VERSION)
            )
        return roster.select(*self._student, *marks.REPORTED_COLUMNS)

    @stage
    def target_scores(self) -> DataFrame:
        """Each student's next target score."""
        return marks.target_scores(
            self.class_roster, self.inputs["exams"], self.settings
        )

    @stage
    def overall_rates(self) -> DataFrame:
        """Each student's total score as a fraction of the exam's maximum score."""
        return marks.overall_rates(
            self.class_roster.select(*self._student, "totalscore"), self.inputs["exams"]
        )

    # Exams and problems

    @stage
    def exam_ids(self) -> DataFrame:
        """IDs of the exams with scores, used to prefilter the master data tables."""
        if self._shares_sittings or self._is_built("exam_sizes"):
            return self.exam_sizes.select("examid")
        return marks.exam_ids(self.inputs["scores"])

    @stage
    def sat_exams(self) -> DataFrame:
        """The exams table, filtered to exams with scores."""
        return marks.filter_by_exams(self.inputs["exams"], self.exam_ids)

    @stage
    def exam_problems(self) -> DataFrame:
        """The problems table, filtered to exams with scores."""
        return marks.filter_by_exams(self.inputs["problems"], self.exam_ids).select(
            "examid", *problems.PROBLEM_COLUMNS
        )

    @stage
    def exam_context(self) -> DataFrame:
        """The syllabus, maximum score and problems of each exam with scores."""
        return marks.exam_context(self.sat_exams, self.inputs["problems"])

    @stage
    def student_problem_rates(self) -> DataFrame:
        """Each student's score rate (earned / available marks) per answered problem."""
        answers = problems.explode_answers(
            getattr(self, self._marks_stage), self.exam_problems, hot=self.hot_exams
        )
        return answers.select(
            *self._student,
            "problemid",
            "problemnumber",
            "studentscore",
            "problemscore",
            "problemrate",
        )

    @stage
    def problem_difficulty(self) -> DataFrame:
        """Mean score rate per cohort and problem, and whether the problem is classified as easy."""
        return problems.compute_difficulty(
            self.student_problem_rates, self.cohort, self.settings
        )

    @stage
    def difficulty_profile(self) -> DataFrame:
        """Each student's marks on easy versus other problems, with cohort metrics for comparison."""
        return problems.difficulty_profile(
            self.sittings, self.problem_difficulty, self.cohort
        )

    @stage
    def student_performance_labels(self) -> DataFrame:
        """Whether each student underperformed, shows limited ability or is on track."""
        return problems.classify_performance(
            self.sittings, self.problem_difficulty, self.cohort, self.settings
        )

    # Knowledge points

    @stage
    def weighted_points(self) -> DataFrame:
        """`point_weights` with each problem's number and available marks."""
        return tags.weights(self.inputs["problem_points"], self.exam_problems, POINT)

    @stage
    def point_weights(self) -> DataFrame:
        """The weight of each knowledge point in each problem."""
        return self.weighted_points.select(
            "examid", "problemid", POINT.id, "proportion"
        )

    @stage
    def point_worth(self) -> DataFrame:
        """`point_values` with the exam's syllabus and date and each point's per-problem weights."""
        totals = tags.worth(self.weighted_points, ["examid", POINT.id], POINT.score)
        return tags.with_point_catalog(
            totals, self.inputs["exams"], self.inputs["syllabus_points"], self.settings
        )

    @stage
    def point_values(self) -> DataFrame:
        """The knowledge points tested by each exam, with their attributes and available marks."""
        attribute_cols = ("parentid", "topid", "classhour", "frequency")
        return self.point_worth.select(
            "examid", POINT.id, POINT.name, *attribute_cols, POINT.score
        )

    @stage
    def point_pages(self) -> DataFrame:
        """Each exam's knowledge points, batched into pages."""
        return pages.paginate(
            self.point_worth, ["examid", "syllabusid", "examdate"], [POINT.id]
        )

    @stage
    def scored_points(self) -> DataFrame:
        """Earned marks per exam, student and page of knowledge points."""
        return self._score("point_pages").drop("items")

    @stage
    def point_results(self) -> DataFrame:
        """`student_point_mastery` with all sitting, exam and knowledge point columns."""
        return tags.compute_mastery(self._score("point_pages"), POINT)

    @stage
    def student_point_mastery(self) -> DataFrame:
        """Each student's marks and score rate per knowledge point."""
        return self._mastery_table(self.point_results, POINT)

    # Topics

    @stage
    def topic_worth(self) -> DataFrame:
        """`topic_values` with the exam date and each topic's per-problem weights."""
        return tags.topic_worth(
            self.weighted_points, self.inputs["exams"], self.inputs["syllabus_points"]
        )

    @stage
    def topic_values(self) -> DataFrame:
        """Available marks per exam and top-level topic."""
        return self.topic_worth.drop("examdate", "shares")

    @stage
    def topic_pages(self) -> DataFrame:
        """Each exam's topics, batched into pages."""
        return pages.paginate(self.topic_worth, ["examid", "examdate"], [TOPIC.id])

    @stage
    def parent_pages(self) -> DataFrame:
        """The direct parents of each exam's knowledge points, batched into pages."""
        parents = tags.roll_up_weights(
            self.weighted_points,
            self.inputs["exams"],
            self.inputs["syllabus_points"],
            "parentid",
        )
        return pages.paginate(parents, ["examid", "syllabusid", "examdate"], [POINT.id])

    @stage
    def ancestor_paths(self) -> DataFrame:
        """The ancestor path of each node in the syllabus tree."""
        return syllabus_tree.ancestor_paths(
            self.inputs["syllabus_points"], self.scratch
        )

    @stage
    def topic_results(self) -> DataFrame:
        """`student_topic_mastery` with all sitting columns and the exam date."""
        return tags.compute_mastery(self._score("topic_pages"), TOPIC)

    @stage
    def student_topic_mastery(self) -> DataFrame:
        """Each student's marks and score rate per topic."""
        return self._mastery_table(self.topic_results, TOPIC)

    def topic_mastery_by(self, group_keys: Sequence[str]) -> DataFrame:
        """Compute mean marks and score rate per group and topic. Groups must consist of whole cohorts."""
        return tags.compute_group_topic_mastery(
            self.scored_points, self.point_pages, self.topic_values, group_keys
        )

    @stage
    def class_topic_mastery(self) -> DataFrame:
        """Each cohort's mean marks and score rate per topic."""
        return self.topic_mastery_by(self.cohort)

    # Question types

    @stage
    def weighted_types(self) -> DataFrame:
        """`type_weights` with each problem's number and available marks."""
        return tags.weights(self.inputs["problem_types"], self.exam_problems, TYPE)

    @stage
    def type_weights(self) -> DataFrame:
        """The weight of each question type in each problem."""
        return self.weighted_types.select("examid", "problemid", TYPE.id, "proportion")

    @stage
    def type_worth(self) -> DataFrame:
        """`type_values` with each question type's per-problem weights."""
        totals = tags.worth(self.weighted_types, ["examid", TYPE.id], TYPE.score)
        return tags.with_type_catalog(
            totals, self.inputs["question_types"], self.settings
        )

    @stage
    def type_values(self) -> DataFrame:
        """The question types on each exam, with their attributes and available marks."""
        return self.type_worth.select(
            "examid", TYPE.id, TYPE.name, "parentid", "topid", "frequency", TYPE.score
        )

    @stage
    def type_pages(self) -> DataFrame:
        """Each exam's question types, batched into pages."""
        return pages.paginate(self.type_worth, EXAM, [TYPE.id])

    @stage
    def scored_types(self) -> DataFrame:
        """Earned marks per exam, student and page of question types."""
        return self._score("type_pages").drop("items")

    @stage
    def student_type_mastery(self) -> DataFrame:
        """Each student's marks and score rate per question type."""
        return self._mastery_table(
            tags.compute_mastery(self._score("type_pages"), TYPE), TYPE
        )

    # Peer baselines and study plans

    def _by_band(
        self,
        operator,
        scored_pages: DataFrame,
        tag_pages: DataFrame,
        tag_cols: TagColumns,
    ) -> DataFrame:
        score_bands = self.inputs["score_bands"]
        return operator(
            scored_pages,
            tag_pages,
            score_bands,
            tag_cols,
            self.cohort,
            self.settings,
            self.hot_exams,
        )

    @stage
    def point_band_baselines(self) -> DataFrame:
        """Peer baselines per score band and knowledge point."""
        return self._by_band(
            bands.baselines, self.scored_points, self.point_pages, POINT
        )

    @stage
    def point_tests(self) -> DataFrame:
        """Each student's score rate per knowledge point, with the peer baseline and `is_weak` flag."""
        with_baselines = self._by_band(
            bands.against_peers, self.scored_points, self.point_pages, POINT
        )
        return advice.with_weakness_flag(with_baselines, self.settings)

    @stage
    def point_advice(self) -> DataFrame:
        """`point_study_plan` with all sitting, exam and knowledge point columns."""
        return advice.build_point_plan(self.point_tests.filter("is_weak"))

    @stage
    def point_gaps(self) -> DataFrame:
        """The knowledge points on which a student scores below peers with similar total scores."""
        return self.point_advice.select(
            *self._student,
            "studentname",
            "totalscore",
            POINT.id,
            POINT.name,
            *_GAP_COLUMNS,
        )

    @stage
    def point_study_plan(self) -> DataFrame:
        """Recommended knowledge points per student, with study hours and priority order."""
        plan_cols = ("t_value", "differencescore", "frequency", "priority", "position")
        return self.point_advice.select(*self.point_gaps.columns, *plan_cols)

    @stage
    def brief_study_plan(self) -> DataFrame:
        """`point_study_plan` without name columns, matching the schema of the plan tables."""
        return self.point_advice.select(
            *self._student, POINT.id, *advice.PLAN_METRIC_COLUMNS
        )

    @stage
    def type_band_baselines(self) -> DataFrame:
        """Peer baselines per score band and question type."""
        return self._by_band(bands.baselines, self.scored_types, self.type_pages, TYPE)

    @stage
    def type_advice(self) -> DataFrame:
        """`type_study_plan` with all sitting and question type columns."""
        with_baselines = self._by_band(
            bands.against_peers, self.scored_types, self.type_pages, TYPE
        )
        return advice.build_type_plan(advice.type_gaps(with_baselines))

    @stage
    def type_gaps(self) -> DataFrame:
        """The question types on which a student scores below peers with similar total scores."""
        return self.type_advice.select(
            *self._student,
            "studentname",
            "totalscore",
            TYPE.id,
            TYPE.name,
            *_GAP_COLUMNS,
        )

    @stage
    def type_study_plan(self) -> DataFrame:
        """Recommended question types for each student to practise, with priority order."""
        plan_cols = ("differencescore", "frequency", "priority", "position")
        return self.type_advice.select(*self.type_gaps.columns, *plan_cols)

    @stage
    def plan_to_target(self) -> DataFrame:
        """The prefix of each study plan needed to reach the student's target score."""
        with_targets = marks.with_target_score(
            self.point_tests,
            self.inputs["exams"],
            self.settings,
            self.hot_exams,
            in_lots=True,
        )
        return advice.plan_to_target(
            advice.build_point_plan(with_targets.filter("is_weak"))
        )

    # Entrance exam forecast

    @stage
    def syllabus_blueprint(self) -> DataFrame:
        """Entrance exam topic weights for each exam with scores."""
        return forecast.build_blueprint(self.sat_exams, self.inputs["syllabus_topics"])

    @stage
    def forecast_terms(self) -> DataFrame:
        """Each exam's topics, joined to the blueprint."""
        return forecast.terms(self.syllabus_blueprint, self.topic_worth)

    @stage
    def predictions(self) -> DataFrame:
        """`entrance_score_forecast` with the exam's scale and the number of imputed topics."""
        sittings, terms = self.together(self._marks_stage, "forecast_terms")
        return forecast.predict_scores(
            sittings, terms, self.cohort, self.settings, self.hot_exams
        )

    @stage
    def entrance_score_forecast(self) -> DataFrame:
        """Each student's predicted entrance exam score."""
        return self.predictions.select(*self._student, "predicted_score")

    @stage
    def advised_gains(self) -> DataFrame:
        """`point_advice` pruned to the columns needed for forecast and report card aggregations."""
        return self.point_advice.select(
            *SITTING, LOT, POINT.id, TOPIC.id, "position", "t_value", "differencescore"
        )

    @stage
    def topic_uplifts(self) -> DataFrame:
        """The predicted score increase per student and topic from following the study plan."""
        _, _, terms = self.together("sittings", "point_pages", "forecast_terms")
        return forecast.compute_uplifts(self.advised_gains, terms, self.hot_exams)

    @stage
    def entrance_score_ceiling(self) -> DataFrame:
        """Each student's predicted score if their gaps were closed, per topic and overall."""
        return forecast.compute_score_ceilings(
            self.topic_uplifts, self.entrance_score_forecast, self.cohort
        )

    @stage
    def student_report_cards(self) -> DataFrame:
        """One row per exam and student with the target, forecast and study plan summary."""
        uplifts = self.topic_uplifts
        targets = marks.with_target_score(
            self.class_roster, self.inputs["exams"], self.settings
        )
        plan_summaries = advice.summarize_plans(self.advised_gains)
        return standings.build_report_cards(
            targets, self.predictions, uplifts, plan_summaries, self.cohort
        )
