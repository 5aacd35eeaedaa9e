"""Calibrate students and items on a common scale, even when classes took different exams.

Both models express a result in terms of student ability (`level`) plus item easiness (`ease`), with a ridge
penalty on each. They are fitted by block coordinate descent, alternating Newton steps on the two parameter sets.
Each step is one aggregation over the results, which are packed into pages and partitioned once. Only
parameters and their partial sums move between tasks, and only a few summary statistics reach the client.
"""

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import clamp, safe_divide
from markwise.functions.skew import HotKeys, fits_broadcast, join_lookup
from markwise.keys import EXAM, SITTING
from markwise.operators import pages
from markwise.sources.scratch import Scratch

log = logging.getLogger(__name__)

MAX_SWEEPS = 500
ROWS_PER_BLOCK = 20_000

# After a few plain Newton sweeps, over-relaxing by 1.5 cuts the remaining sweeps about threefold. Up to
# `_MAX_LOGISTIC_STEP`, an over-relaxed step still lowers the logistic loss, so the descent cannot diverge.
_PLAIN_SWEEPS = 2
_OVER_RELAXATION = 1.5
_MAX_LOGISTIC_STEP = 0.75

_STUDENT = ("studentid",)
_PAGE = ("examid", "page")


@dataclass(frozen=True)
class _LinkFunction:
    """SQL templates for the inverse link, the curvature of the loss, and step clipping."""

    expected: str
    curvature: str
    safe_step: str


_LINEAR = _LinkFunction(expected="({0})", curvature="1D", safe_step="{0}")
_LOGISTIC = _LinkFunction(
    expected="(1D / (1D + exp(-({0}))))",
    curvature="{0} * (1D - {0})",
    safe_step=f"greatest(least({{0}}, {_MAX_LOGISTIC_STEP}D), -{_MAX_LOGISTIC_STEP}D)",
)


class _ParameterSpec:
    """The student or item parameter set, stored as a table of `keys` and an array column called `name`.

    `residuals` and `curvatures` are SQL expressions for a result row's contribution to each array slot.
    A slot with no contributions becomes null.
    """

    def __init__(
        self,
        name: str,
        keys: Sequence[str],
        residuals: list[str],
        curvatures: list[str],
    ):
        self.name = name
        self.keys = keys
        self.width = len(residuals)
        self.table: DataFrame | None = None
        self.seen: dict = {}
        self._sums = [
            F.expr(
                f"array({', '.join(f'{function}({term})' for term in terms)}) AS {column}"
            )
            for column, function, terms in (
                ("value", "max", [f"{name}[{slot}]" for slot in range(self.width)]),
                ("residual", "sum", residuals),
                ("curvature", "sum", curvatures),
            )
        ]
        self._measures = {
            "count": F.expr(f"sum(size(array_compact({name})))"),
            "total": F.expr(
                f"sum(aggregate(array_compact({name}), 0D, (total, value) -> total + value))"
            ),
            "lowest": F.expr(f"min(array_min({name}))"),
            "step": F.expr("max(greatest(array_max(step), -array_min(step)))"),
            "curvature": F.expr("max(array_max(curvature))"),
        }

    def take_step(
        self, df: DataFrame, offset: float, delta_sql: str, scratch: Scratch
    ) -> None:
        """Compute each parameter's Newton `step`, with the penalty centred on `-offset`, then add `delta_sql`."""
        newton_sql = f"transform(value, (v, i) -> (residual[i] - (v + {offset!r}D)) / (curvature[i] + 1)) AS step"
        update_sql = f"zip_with(value, step, (value, step) -> nvl2(step, value + {delta_sql}, NULL)) AS {self.name}"
        steps_df = df.groupBy(*self.keys).agg(*self._sums).selectExpr("*", newton_sql)
        observation = Observation()
        metrics = [metric.alias(name) for name, metric in self._measures.items()]
        observed_df = steps_df.selectExpr(
            *self.keys, update_sql, "step", "curvature"
        ).observe(observation, *metrics)
        self.table, self.seen = (
            scratch.keep(observed_df.drop("step", "curvature")),
            observation.get,
        )

    def fitted(self, offset: float) -> DataFrame:
        """Return the keys and a `value` column of fitted parameters shifted by `offset`."""
        return self.table.select(
            *self.keys,
            F.transform(self.name, lambda value: value + offset).alias("value"),
        )


def _with_locality_key(results: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `circle`, a partitioning key that tends to co-locate students who took the same exams, regardless of id.

    A student's anchor (`home`) is their smallest exam. The key is the smallest anchor among everyone who took
    that exam, which keeps a student who missed an exam with the rest of their class.
    """
    hot_exams = HotKeys(results, EXAM)
    hot_students = HotKeys(results, _STUDENT)
    sittings = results.select(*SITTING)
    sizes = sittings.groupBy("examid").agg(F.count("*").alias("size"))
    anchor = F.min(F.struct("size", "examid")).alias("home")
    anchors = scratch.keep(
        join_lookup(sittings, sizes, EXAM, hot=hot_exams)
        .groupBy(*_STUDENT)
        .agg(anchor),
        "homes",
    )
    sittings_with_anchor = join_lookup(
        sittings, anchors, _STUDENT, spread_by=EXAM, hot=hot_students
    )
    exam_keys = sittings_with_anchor.groupBy("examid").agg(
        F.min("home")["examid"].alias("circle")
    )
    keys_df = join_lookup(
        anchors.select(*_STUDENT, "home.examid"), exam_keys, EXAM, hot=hot_exams
    ).drop("examid")
    return join_lookup(
        results,
        scratch.keep(keys_df, "circles"),
        _STUDENT,
        "left",
        spread_by=EXAM,
        hot=hot_students,
    )


class _BlockedResults:
    """Results partitioned into blocks of students who share exams, so they are not reshuffled between sweeps.

    Each block receives only the parameters it needs, as an array that its rows index by slot.
    The blocks are cached from a materialized table, so they can be recovered after an executor is lost.
    """

    def __init__(
        self, results: DataFrame, specs: Sequence[_ParameterSpec], scratch: Scratch
    ):
        n_blocks = max(
            math.ceil(results.count() / ROWS_PER_BLOCK),
            scratch.spark.sparkContext.defaultParallelism,
        )
        partitioned_df = _with_locality_key(results, scratch).repartitionByRange(
            n_blocks, "circle", *_STUDENT, *_PAGE
        )
        blocks = partitioned_df.drop("circle").withColumn(
            "block", F.spark_partition_id()
        )
        slots = {
            f"{spec.name}_slot": F.dense_rank().over(
                Window.partitionBy("block").orderBy(*spec.keys)
            )
            for spec in specs
        }
        self._n_partitions = min(
            int(scratch.spark.conf.get("spark.sql.shuffle.partitions")), n_blocks
        )
        self.rows = (
            scratch.keep(blocks, "blocks")
            .repartition(self._n_partitions, "block")
            .withColumns(slots)
            .persist()
        )
        self._scratch = scratch
        self._routes: dict[str, tuple[DataFrame, HotKeys]] = {}
        self._parcels: dict[str, tuple[DataFrame, DataFrame]] = {}

    def attach(self, df: DataFrame, spec: _ParameterSpec) -> DataFrame:
        """Join the current parameters of `spec`, initially 0, to the partitioned rows."""
        if spec.table is None:
            return df.withColumn(spec.name, F.array_repeat(F.lit(0.0), spec.width))
        if fits_broadcast(spec.table):
            return df.join(F.broadcast(spec.table), list(spec.keys))
        joined_df = df.join(self._send(spec).hint("shuffle_hash"), "block")
        return joined_df.withColumn(
            spec.name, F.element_at("parcel", F.col(f"{spec.name}_slot"))
        ).drop("parcel")

    def _send(self, spec: _ParameterSpec) -> DataFrame:
        """Return each block's parameter array (`parcel`), cached because both the student and item steps read it."""
        if spec.name in self._parcels:
            source_table, arrays_df = self._parcels[spec.name]
            if source_table is spec.table:
                return arrays_df
            arrays_df.unpersist()
        slot_col = f"{spec.name}_slot"
        if spec.name not in self._routes:
            routing_df = self._scratch.keep(
                self.rows.select("block", slot_col, *spec.keys).distinct(), "routes"
            )
            self._routes[spec.name] = routing_df, HotKeys(routing_df, spec.keys)
        routing_df, hot_keys = self._routes[spec.name]
        params_df = join_lookup(
            routing_df, spec.table, spec.keys, spread_by=["block"], hot=hot_keys
        )
        param_array = F.sort_array(F.collect_list(F.struct(slot_col, spec.name)))[
            spec.name
        ]
        arrays_df = (
            params_df.repartition(self._n_partitions, "block")
            .groupBy("block")
            .agg(param_array.alias("parcel"))
        )
        self._parcels[spec.name] = spec.table, arrays_df.persist()
        return arrays_df

    def close(self) -> None:
        """Unpersist the cached blocks and parameter arrays."""
        for _, arrays_df in self._parcels.values():
            arrays_df.unpersist()
        self.rows.unpersist()


def _build_parameter_specs(
    width: int, link: _LinkFunction
) -> tuple[_ParameterSpec, _ParameterSpec]:
    expected = [
        link.expected.format(f"level[0] + ease[{slot}]") for slot in range(width)
    ]
    residuals = [f"get(y, {slot}) - {mean}" for slot, mean in enumerate(expected)]
    # Multiplying by 0 propagates nulls, so a missing result has null curvature.
    curvatures = [
        f"0 * get(y, {slot}) + {link.curvature.format(mean)}"
        for slot, mean in enumerate(expected)
    ]

    def sum_across_slots(terms: list[str]) -> list[str]:
        return [" + ".join(f"coalesce({term}, 0D)" for term in terms)]

    ability = _ParameterSpec(
        "level", _STUDENT, sum_across_slots(residuals), sum_across_slots(curvatures)
    )
    return ability, _ParameterSpec("ease", _PAGE, residuals, curvatures)


def _fit_parameters(
    results: DataFrame,
    width: int,
    link: _LinkFunction,
    tolerance: Callable[[float], float],
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Fit ability and easiness to within `tolerance(minimum easiness)` of the optimum; `y` has `width` slots.

    Raising all abilities and lowering all easiness values by the same offset changes only the penalty.
    Convergence would be slowest in that direction, so the offset is solved in closed form after each sweep.
    """
    ability, easiness = specs = _build_parameter_specs(width, link)
    offset = 0.0
    with closing(_BlockedResults(results, specs, scratch)) as blocks:
        for sweep in range(1, MAX_SWEEPS + 1):
            delta_sql = (
                "step"
                if sweep <= _PLAIN_SWEEPS
                else link.safe_step.format(f"step * {_OVER_RELAXATION}D")
            )
            for spec, signed_offset in ((ability, offset), (easiness, -offset)):
                spec.take_step(
                    reduce(blocks.attach, specs, blocks.rows),
                    signed_offset,
                    delta_sql,
                    scratch,
                )
            if not easiness.seen["count"]:
                break
            # Each sweep shrinks the error by at least this factor, which bounds the distance to the optimum.
            contraction = math.prod(
                spec.seen["curvature"] / (spec.seen["curvature"] + 1) for spec in specs
            )
            error_bound = max(spec.seen["step"] for spec in specs) / (1 - contraction)
            log.info("Sweep %d: within %.2g of the minimum", sweep, error_bound)
            if error_bound <= tolerance(easiness.seen["lowest"] - offset):
                break
            offset = (easiness.seen["total"] - ability.seen["total"]) / (
                easiness.seen["count"] + ability.seen["count"]
            )
        else:
            raise RuntimeError(f"The scale did not converge in {MAX_SWEEPS} sweeps")
    return ability.fitted(offset), easiness.fitted(-offset)


def equate_exams(
    rates: DataFrame, scratch: Scratch, relative_error: float = 0.004
) -> DataFrame:
    """Estimate each exam's `typical_rate`: the expected score rate of an average student, regardless of who took it.

    `rates` has one overall `rate` per sitting, which is fitted by ridge regression as the global mean
    plus student ability plus exam easiness.
    """
    rates, stats = scratch.keep_and_measure(
        rates.select(*SITTING, "rate"), mean=F.avg("rate")
    )
    mean = stats["mean"] or 0.0
    results = rates.select(
        *SITTING, F.lit(0).alias("page"), F.array(F.col("rate") - mean).alias("y")
    )
    _, easiness = _fit_parameters(
        results,
        1,
        _LINEAR,
        lambda lowest: relative_error * max(mean + lowest, 1e-4),
        scratch,
    )
    sizes = rates.groupBy("examid").agg(F.count("*").alias("n_students"))
    return sizes.join(easiness, "examid").select(
        "examid", "n_students", (F.col("value")[0] + mean).alias("typical_rate")
    )


def calibrate_problems(
    sittings: DataFrame,
    problems: DataFrame,
    scratch: Scratch,
    relative_error: float = 0.018,
) -> DataFrame:
    """Estimate student ability and problem difficulty as `odds`, using a ridge-regularized Rasch model.

    A student with odds a has an expected score rate of a / (a + d) on a problem with odds d.
    """
    pages_df = scratch.keep(
        pages.paginate(problems.dropna(), EXAM, ["problemnumber", "problemid"]),
        "papers",
    )

    def compute_rate(problem: Column) -> Column:
        return safe_divide(
            F.try_element_at("marks", problem["problemnumber"]), problem["problemscore"]
        )

    y = F.transform(
        F.transform("items", compute_rate), lambda value: clamp(value)
    ).alias("y")
    results = scratch.keep(
        join_lookup(sittings, pages_df, EXAM).select(*_STUDENT, *_PAGE, y), "results"
    )
    ability, easiness = _fit_parameters(
        results,
        pages.PAGE_SIZE,
        _LOGISTIC,
        lambda _: math.log1p(relative_error),
        scratch,
    )

    by_student = results.groupBy(*_STUDENT).agg(
        F.sum(F.size(F.array_compact("y"))).alias("n_marks")
    )
    students = by_student.join(ability, "studentid").select(
        F.lit("student"), "studentid", "n_marks", F.exp(F.col("value")[0])
    )
    by_page = results.groupBy(*_PAGE).agg(
        pages.aggregate_per_slot("count", "y").alias("n_marks")
    )
    items = pages.explode_items(
        by_page.join(easiness, list(_PAGE)).join(pages_df, list(_PAGE)),
        "n_marks",
        "value",
    ).select(F.lit("problem"), "problemid", "n_marks", F.exp(-F.col("value")))
    return (
        students.union(items)
        .toDF("kind", "entityid", "n_marks", "odds")
        .filter(F.col("n_marks") > 0)
    )
