"""Score bands and the peer baselines computed from the students in each band.

A band is a range of total scores, identified by an integer total called its anchor. Bands overlap, and
an anchor may have several ranges. Students are matched to bands by equi-joins only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import TOLERANCE, clamp, safe_divide
from markwise.functions.ranking import value_counts
from markwise.functions.skew import LOT, HotKeys, join_lookup, salted_join
from markwise.keys import COHORT, EXAM
from markwise.operators import pages, tags
from markwise.operators.tags import TagColumns
from markwise.settings import DEFAULTS, Settings

# Totals are clamped to this range when binning, so an open-ended band explodes into a bounded number of bins.
_LOWEST_BIN, _HIGHEST_BIN = -1, 1000


def _is_valid_band() -> Column:
    has_valid_bounds = F.coalesce(
        F.col("interval_min") <= F.col("interval_max"), F.lit(False)
    )
    return F.col("totalscore").isNotNull() & has_valid_bounds


def validate_bands(bands: DataFrame) -> DataFrame:
    """Deduplicate the bands, adding an occurrence count and a validity flag to each."""
    band_counts = bands.groupBy("totalscore", "interval_min", "interval_max").agg(
        F.count("*").alias("n_copies")
    )
    return band_counts.withColumn("usable", _is_valid_band())


def derive_bands(
    roster: DataFrame, coverage_percent: int = 90, max_total: int = 150
) -> DataFrame:
    """Derive the narrowest band per integer total that includes a classmate for `coverage_percent` of its students.

    Students with no classmate on the exam, or with a total outside 0 to `max_total`, are excluded.
    """
    total = F.col("totalscore")
    class_window = Window.partitionBy(*COHORT).orderBy(F.desc("totalscore"))
    nearest_gap = F.least(
        F.lag(total).over(class_window) - total,
        total - F.lead(total).over(class_window),
    )
    radius = (
        F.when(F.col("n_equal") > 1, 0)
        .otherwise(F.ceil(nearest_gap - TOLERANCE))
        .cast("int")
    )
    radius_counts = (
        value_counts(roster.filter(total.between(0, max_total)), COHORT, "totalscore")
        .withColumn("reach", radius)
        .filter(F.col("reach").isNotNull() & (total == F.floor(total)))
        .groupBy(total.cast("int").alias("totalscore"), "reach")
        .agg(F.sum("n_equal").alias("n"))
    )
    total_window = Window.partitionBy("totalscore")
    count_exprs = {
        "n_sittings": F.sum("n").over(total_window),
        "n_covered": F.sum("n").over(total_window.orderBy("reach")),
    }
    qualifying_radii = radius_counts.withColumns(count_exprs).filter(
        100 * F.col("n_covered") >= coverage_percent * F.col("n_sittings")
    )
    return qualifying_radii.groupBy("totalscore").agg(
        F.greatest(total - F.min("reach"), F.lit(0)).alias("interval_min"),
        F.least(total + F.min("reach"), F.lit(max_total)).alias("interval_max"),
        *[F.min(name).alias(name) for name in count_exprs],
    )


def _select_valid_bands(bands: DataFrame) -> DataFrame:
    """Select the valid bands as an `anchor` column and a `band` struct."""
    anchor = F.col("totalscore").alias("anchor")
    return bands.filter(_is_valid_band()).select(
        anchor, F.struct(anchor, "interval_min", "interval_max").alias("band")
    )


def _score_bin(score_col: str) -> Column:
    return F.floor(clamp(score_col, _LOWEST_BIN, _HIGHEST_BIN))


def _with_candidate_bands(
    scored: DataFrame, bands: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `bands`, the array of bands that overlap the integer bin of the student's total."""
    covered_bin = F.explode(
        F.sequence(_score_bin("band.interval_min"), _score_bin("band.interval_max"))
    )
    bands_by_bin = (
        _select_valid_bands(bands)
        .withColumn("bin", covered_bin)
        .groupBy("bin")
        .agg(F.collect_set("band").alias("bands"))
    )
    return join_lookup(
        scored.withColumn("bin", _score_bin("totalscore")), bands_by_bin, ["bin"], how
    )


def _matching_anchors() -> Column:
    matching_bands = F.filter(
        "bands",
        lambda band: F.col("totalscore").between(
            band["interval_min"], band["interval_max"]
        ),
    )
    return F.array_distinct(matching_bands["anchor"])


def _aggregate_band_totals(students: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the students who answered each item and sum their marks, per group, anchor and page.

    A student is counted once per anchor for which any range in their `bands` contains their total.
    """
    with_anchors = students.select(
        *keys, "page", "earned", _matching_anchors().alias("anchors")
    )
    # Use explode_outer so that Spark does not evaluate `anchors` a second time to filter out empty arrays.
    band_members = with_anchors.withColumn("anchor", F.explode_outer("anchors")).filter(
        F.col("anchor").isNotNull()
    )
    return band_members.groupBy(*keys, "anchor", "page").agg(
        pages.aggregate_per_slot("count", "earned").alias("n_students"),
        pages.aggregate_per_slot("sum", "earned").alias("band_marks"),
    )


def _baseline_rate(tagging: TagColumns, settings: Settings) -> Column:
    n_students = F.col("n_students")
    mean_rate = safe_divide(F.col("band_marks") / n_students, tagging.score)
    fallback_rate = F.col("anchor") / settings.lone_student_scale
    return F.when(n_students >= max(settings.min_peers, 1), mean_rate).when(
        n_students > 0, fallback_rate
    )


def _with_page_items(
    bucketed: DataFrame, tag_pages: DataFrame, hot_exams: HotKeys
) -> DataFrame:
    """Join each page's `items` to rows already bucketed by exam and `LOT`, without reshuffling them."""
    page_items = tag_pages.select("examid", F.col("page").alias("listed_page"), "items")
    # An equality predicate would make the page a join key, causing Spark to reshuffle the bucketed rows by it.
    return (
        hot_exams.join_to_lots(bucketed, page_items)
        .filter("page - listed_page = 0")
        .drop("listed_page")
    )


def baselines(
    scored: DataFrame,
    tag_pages: DataFrame,
    bands: DataFrame,
    tagging: TagColumns,
    keys: Sequence[str] = COHORT,
    settings: Settings = DEFAULTS,
    hot_exams: HotKeys | None = None,
) -> DataFrame:
    """Compute the band's student count and mean rate per group, anchor and tag.

    If a band has too few students, the baseline falls back to the anchor divided by a standard paper's full marks.
    """
    hot_groups = HotKeys(scored, keys)
    hot_exams = hot_exams or HotKeys(scored, EXAM)
    # A class has far fewer students than bands, so shuffling student rows is cheaper than shuffling partial aggregates.
    bucketed = hot_exams.into_lots(
        scored.filter(hot_groups.n_shards == 1), scored.count() * pages.PAGE_SIZE, keys
    )
    band_totals = _aggregate_band_totals(
        _with_candidate_bands(bucketed, bands), [*keys, LOT]
    )
    with_items = _with_page_items(band_totals, tag_pages, hot_exams).drop(LOT)
    if hot_groups.exist:
        band_totals = _aggregate_band_totals(
            _with_candidate_bands(scored.filter(hot_groups.n_shards > 1), bands), keys
        )
        with_items = with_items.unionByName(
            pages.with_items(
                band_totals, tag_pages, hot_exams, spread_by=[*keys, "anchor"]
            )
        )
    return (
        pages.explode_items(with_items, "n_students", "band_marks")
        .filter(F.col("n_students") > 0)
        .select(
            *keys,
            "anchor",
            tagging.id,
            "n_students",
            _baseline_rate(tagging, settings).alias("baseline"),
        )
    )


def _student_anchor(settings: Settings) -> Column:
    floored_total = F.floor("totalscore")
    anchor = (
        floored_total
        if settings.floor_totals
        else F.when(floored_total == F.col("totalscore"), floored_total)
    )
    return anchor.try_cast("int")


def _with_own_band_totals(
    bucketed: DataFrame, bands: DataFrame, keys: Sequence[str], is_unsharded: Column
) -> DataFrame:
    """Add `own_band`, the band totals (see `_aggregate_band_totals`) at each student's anchor, for unsharded groups.

    Each student's row is replicated to every band that contains their total and whose anchor is used in the group.
    """
    group_keys = list(dict.fromkeys(["examid", LOT, *keys]))
    with_used_anchors = bucketed.withColumn(
        "in_use", F.collect_set("anchor").over(Window.partitionBy(*group_keys))
    )
    peer_anchors = F.coalesce(
        F.when(is_unsharded, F.array_intersect(_matching_anchors(), "in_use")),
        F.array(),
    )
    band_members = (
        _with_candidate_bands(with_used_anchors, bands, "left")
        .withColumn("peer_in", peer_anchors)
        .withColumn(
            "band", F.explode_outer(F.array_union("peer_in", F.array("anchor")))
        )
        .withColumn(
            "counted",
            F.when(F.array_contains("peer_in", F.col("band")), F.col("earned")),
        )
    )
    band_keys = [*group_keys, "band", "page"]
    band_totals = F.struct(
        pages.aggregate_per_slot("count", "counted", band_keys).alias("n_students"),
        pages.aggregate_per_slot("sum", "counted", band_keys).alias("band_marks"),
    )
    return (
        band_members.withColumn("own_band", band_totals)
        .filter("band <=> anchor")
        .select(*bucketed.columns, "own_band")
    )


def against_peers(
    scored: DataFrame,
    tag_pages: DataFrame,
    bands: DataFrame,
    tagging: TagColumns,
    keys: Sequence[str] = COHORT,
    settings: Settings = DEFAULTS,
    hot_exams: HotKeys | None = None,
) -> DataFrame:
    """Return each student's `rate` per tag, with the `baseline` of the band anchored at their total.

    Students are included in their own peer group. The baseline is null if the total matches no anchor. Rows are
    shuffled once, into buckets that co-locate each group, and the result retains each sitting's bucket id (`LOT`).
    A hot group is split across several buckets, so its band totals are aggregated and joined beforehand.
    """
    hot_groups = HotKeys(scored, keys)
    hot_exams = hot_exams or HotKeys(scored, EXAM)
    students = scored.withColumn("anchor", _student_anchor(settings))
    is_unsharded = hot_groups.n_shards == 1
    total_exprs = {
        name: F.col("own_band")[name] for name in ("n_students", "band_marks")
    }
    if hot_groups.exist:
        hot_rows = students.filter(~is_unsharded)
        hot_totals = _aggregate_band_totals(
            _with_candidate_bands(hot_rows, bands), keys
        )
        hot_with_totals = salted_join(
            hot_rows, hot_totals, [*keys, "anchor", "page"], "left", hot=hot_groups
        )
        students = students.filter(is_unsharded).unionByName(
            hot_with_totals, allowMissingColumns=True
        )
        total_exprs = {
            name: F.coalesce(name, bucket_total)
            for name, bucket_total in total_exprs.items()
        }
    bucket_keys = [*keys, F.when(~is_unsharded, F.col("studentid"))]
    bucketed = hot_exams.into_lots(
        students, scored.count() * pages.PAGE_SIZE, bucket_keys
    )
    with_totals = (
        _with_own_band_totals(bucketed, bands, keys, is_unsharded)
        .withColumns(total_exprs)
        .drop("own_band")
    )
    with_items = _with_page_items(with_totals, tag_pages, hot_exams)
    return (
        tags.compute_mastery(with_items, tagging, "n_students", "band_marks")
        .withColumnRenamed(tagging.rate, "rate")
        .withColumn("baseline", _baseline_rate(tagging, settings))
        .drop("band_marks")
    )
