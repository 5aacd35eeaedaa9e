"""Cluster students by their relative strengths and weaknesses across topics, regardless of overall level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markwise.functions.numeric import array_sum, clamp, exceeds
from markwise.sources.scratch import Scratch
from markwise.sources.tables import empty_frame

_SEED = 1

_OUTPUT_SCHEMA = "studentid string, n_topics bigint, study_group int, distance double"


def _compute_topic_averages(topic_mastery: DataFrame) -> DataFrame:
    """Return each student's map of topic `averages` and their mean. Syllabuses have few topics, so maps stay small."""
    averages = (
        topic_mastery.filter(F.col("topicrate").isNotNull())
        .groupBy("studentid", "topid")
        .agg(F.avg(clamp("topicrate")).alias("average"))
    )
    return averages.groupBy("studentid").agg(
        F.count("*").alias("n_topics"),
        F.avg("average").alias("level"),
        F.map_from_entries(F.collect_list(F.struct("topid", "average"))).alias(
            "averages"
        ),
    )


def _distance_to_centroid(centre: Column) -> Column:
    return F.sqrt(
        array_sum(
            F.zip_with(
                "profile", centre, lambda value, mean: (value - mean) * (value - mean)
            )
        )
    )


def cluster_students(
    topic_mastery: DataFrame,
    scratch: Scratch,
    n_groups: int = 5,
    max_iterations: int = 1_000,
    min_converged_fraction: float = 0.95,
) -> DataFrame:
    """Assign each student a `study_group` using k-means, and compute their `distance` to its centroid.

    The features are the student's topic averages centred on their own mean, with 0 for missing topics.
    K-means runs until convergence or `max_iterations`. Raises RuntimeError unless at least
    `min_converged_fraction` of the students are assigned to their nearest centroid.
    """
    students = scratch.keep(_compute_topic_averages(topic_mastery), "averages")
    topics = sorted(
        row[0]
        for row in students.select(F.explode(F.map_keys("averages")))
        .distinct()
        .collect()
    )
    if not topics:
        return empty_frame(scratch.spark, StructType.fromDDL(_OUTPUT_SCHEMA))

    profile = F.transform(
        F.lit(topics),
        lambda topic: F.coalesce(
            F.try_element_at("averages", topic) - F.col("level"), F.lit(0.0)
        ),
    )
    profiles = students.select("studentid", "n_topics", profile.alias("profile"))
    profiles = profiles.withColumn("features", array_to_vector("profile"))

    k_means = KMeans(
        k=n_groups, seed=_SEED, maxIter=max_iterations, predictionCol="study_group"
    )
    clustered_df = k_means.fit(profiles).transform(profiles)
    means = (
        clustered_df.groupBy("study_group")
        .agg(vector_to_array(Summarizer.mean(F.col("features"))))
        .collect()
    )
    centroids = F.create_map(
        *[F.lit(value) for group_and_mean in means for value in group_and_mean]
    )
    distance = _distance_to_centroid(centroids[F.col("study_group")]).alias("distance")
    min_distance = F.array_min(
        F.transform(F.map_values(centroids), _distance_to_centroid)
    ).alias("nearest")
    assignments, metrics = scratch.keep_and_measure(
        clustered_df.select(
            "studentid", "n_topics", "study_group", distance, min_distance
        ),
        misplaced=F.avg(exceeds("distance", "nearest").cast("int")),
    )
    if 1 - metrics["misplaced"] < min_converged_fraction:
        raise RuntimeError(
            f"The study groups did not settle in {max_iterations} iterations"
        )
    return assignments.drop("nearest")
