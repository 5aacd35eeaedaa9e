"""Approximate nearest-neighbour search among an exam's students, by Euclidean distance over all problems.

Students are compared only within fixed-size blocks, so the cost grows linearly. Each exam is
sorted by random locality-sensitive orderings, and each ordering is split into blocks.
Orderings are added until they mostly return peers that have already been found.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions import vectors
from markwise.functions.skew import HotKeys, join_lookup, repartition_by_row_count
from markwise.keys import EXAM, SITTING
from markwise.operators.pages import PAGE_SIZE
from markwise.sources.scratch import Scratch

BLOCK_SIZE = 1024
MAX_ORDERINGS_PER_PASS = 16

_MAX_ORDERING_PROBLEMS = 256
_PAIR_SCHEMA = "examid string, studentid string, peerid string, distance double"
_ENCODED_SCHEMA = "examid string, studentid string, marks map<int,double>, n_blocks bigint, ordering int, code bigint"


def _find_nearest_in_blocks(
    partitioned: DataFrame, block_size: int, n_peers: int
) -> DataFrame:
    return partitioned.mapInArrow(
        partial(vectors.nearest_in_blocks, size=block_size, n_peers=n_peers),
        _PAIR_SCHEMA,
    )


def _with_distance_rank(pairs: DataFrame) -> DataFrame:
    distance_window = Window.partitionBy(*SITTING).orderBy("distance", "peerid")
    return pairs.withColumn("position", F.row_number().over(distance_window))


def _compute_mean_marks(students: DataFrame) -> DataFrame:
    """Compute `means` for each exam's most answered problems. Only orderings use them; distances use all problems."""
    by_exam = HotKeys(students, EXAM).gather(students, students.count() * PAGE_SIZE)
    marks = by_exam.select("examid", F.explode("marks").alias("problemnumber", "mark"))
    means = marks.groupBy("examid", "problemnumber").agg(
        F.avg("mark").alias("mean"), F.count("*").alias("n")
    )
    row_number = F.row_number().over(
        Window.partitionBy("examid").orderBy(F.desc("n"), "problemnumber")
    )
    means = means.withColumn("place", row_number).filter(
        F.col("place") <= _MAX_ORDERING_PROBLEMS
    )
    return means.groupBy("examid").agg(
        F.map_from_entries(F.collect_list(F.struct("problemnumber", "mean"))).alias(
            "means"
        )
    )


def _partition_by_orderings(
    students: DataFrame, exams: DataFrame, orderings: Sequence[int], n_pairs: int
) -> DataFrame:
    """Range-partition and sort the students of `exams` by each ordering, breaking ties by hash to avoid skew."""
    joined = join_lookup(students, exams.select("examid", "n_blocks", "means"), EXAM)
    encoded = joined.mapInArrow(
        partial(vectors.locality_codes, orderings=orderings), _ENCODED_SCHEMA
    )
    # Order is irrelevant for a single-block exam, and a null sort key keeps its block in one partition.
    sort_key = F.when(
        F.col("n_blocks") > 1, F.struct("code", F.xxhash64("studentid", "ordering"))
    )
    order_by = ("examid", "ordering", sort_key)
    return repartition_by_row_count(
        encoded, order_by, n_pairs, by_range=True
    ).sortWithinPartitions(*order_by)


def _find_unconverged_exams(
    exams: DataFrame, top_peers: DataFrame, recall: float
) -> DataFrame:
    """Return exams that lack peers or miss `recall`, estimated conservatively as the fraction of peers found repeatedly."""
    unconfirmed = ((F.col("n_found") == 1) & (F.col("distance") > 0)).cast("int")
    progress = top_peers.groupBy("examid").agg(
        F.count("*").alias("n_rows"), F.avg(unconfirmed).alias("share")
    )
    return exams.join(
        progress.filter(F.col("share") <= 1 - recall), ["examid", "n_rows"], "left_anti"
    )


def find_similar_students(
    sittings: DataFrame,
    scratch: Scratch,
    n_peers: int = 5,
    block_size: int = BLOCK_SIZE,
    recall: float = 0.85,
    max_orderings: int = 4096,
) -> DataFrame:
    """Return up to `n_peers` other students from the same exam for every sitting, ranked nearest first.

    An exam converges once every student has a full set of peers and the estimated fraction of true
    nearest neighbours reaches `recall`. Raises `RuntimeError` if any exam fails to converge within `max_orderings`.
    """
    students = sittings.select(*SITTING, "marks")
    n_students = F.count("*")
    exam_sizes = students.groupBy("examid").agg(
        F.ceil(n_students / block_size).alias("n_blocks"),
        (n_students * F.least(n_students - 1, F.lit(n_peers))).alias("n_rows"),
    )
    metric_exprs = {"n_open": F.count("*"), "n_rows": F.zeroifnull(F.sum("n_rows"))}
    exams, metrics = scratch.keep_and_measure(
        exam_sizes.filter("n_rows > 0").join(_compute_mean_marks(students), "examid"),
        **metric_exprs,
    )
    converged = []
    previous_peers = []
    orderings = range(2)
    while orderings.stop <= max_orderings:
        n_pairs = metrics["n_rows"] * (len(orderings) + len(previous_peers))
        new_peers = _find_nearest_in_blocks(
            _partition_by_orderings(students, exams, orderings, n_pairs),
            block_size,
            n_peers,
        )
        merged = (
            repartition_by_row_count(
                reduce(
                    DataFrame.unionByName,
                    previous_peers,
                    new_peers.withColumn("n_found", F.lit(1)),
                ),
                SITTING,
                n_pairs,
            )
            .groupBy(*SITTING, "peerid")
            .agg(F.min("distance").alias("distance"), F.sum("n_found").alias("n_found"))
        )
        top_peers = scratch.keep(
            _with_distance_rank(merged).filter(F.col("position") <= n_peers), "peers"
        )
        exams, metrics = scratch.keep_and_measure(
            _find_unconverged_exams(exams, top_peers, recall), **metric_exprs
        )
        if not metrics["n_open"]:
            return reduce(DataFrame.unionByName, converged, top_peers).select(
                *SITTING, "position", "peerid", "distance"
            )
        converged.append(join_lookup(top_peers, exams, EXAM, "left_anti"))
        previous_peers = [
            join_lookup(top_peers, exams, EXAM, "left_semi").drop("position")
        ]
        orderings = range(
            orderings.stop,
            orderings.stop + min(3 * orderings.stop, MAX_ORDERINGS_PER_PASS),
        )
    raise RuntimeError(
        f"Some exams did not reach a recall of {recall} within {max_orderings} orderings"
    )
