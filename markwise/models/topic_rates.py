"""Predict a student's score rate on a topic before it is tested."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.functions.numeric import clamp
from markwise.functions.skew import HotKeys, join_lookup
from markwise.keys import SITTING
from markwise.models.fitting import Predictions, shrunken_means, squared_errors
from markwise.sources.scratch import Scratch

# (Grouping keys, prior weight) for each effect, in fitting order. The prior weight is the row count at which
# an effect is shrunk by half. `size_class` is included because topics worth many marks have long, hard problems.
_EFFECT_TERMS = (
    (("topid", "size_class"), 100.0),
    (("studentid",), 4.0),
    (("studentid", "topid"), 6.0),
)


def _with_estimate(
    df: DataFrame, mean: float, effects: dict[tuple[str, ...], DataFrame]
) -> DataFrame:
    estimates = df.withColumn("estimate", F.lit(mean))
    for keys, effect_df in effects.items():
        joined_df = join_lookup(
            estimates, effect_df, keys, "left", spread_by=SITTING, hot=HotKeys(df, keys)
        )
        estimates = joined_df.withColumn(
            "estimate", F.col("estimate") + F.zeroifnull("effect")
        ).drop("effect")
    return estimates


def fit_and_predict(
    topic_results: DataFrame, cutoff: date, scratch: Scratch
) -> Predictions:
    """Predict topic score rates for exams on or after `cutoff`, training on earlier exams.

    Each rate is modelled as the global mean plus topic, student and student-topic interaction effects.
    Effects without training rows default to 0, so unseen students and topics still get a prediction.
    """
    actual = F.col("actual_rate")
    is_train = F.col("examdate") < cutoff
    rates = topic_results.dropna(subset=["topicrate", "examdate"]).select(
        *SITTING,
        "topid",
        "examdate",
        F.floor(2 * F.log2(F.greatest("topicscore", F.lit(1.0)))).alias("size_class"),
        clamp("topicrate").alias("actual_rate"),
    )
    rates, train_stats = scratch.keep_and_measure(
        rates, mean=F.avg(F.when(is_train, actual))
    )
    mean = 0.5 if train_stats["mean"] is None else train_stats["mean"]

    effects: dict[tuple[str, ...], DataFrame] = {}
    for keys, prior_weight in _EFFECT_TERMS:
        train_df = _with_estimate(rates.filter(is_train), mean, effects)
        effects[keys] = scratch.keep(
            shrunken_means(train_df, keys, actual - F.col("estimate"), prior_weight)
        )

    scored_df = _with_estimate(rates.filter(~is_train), mean, effects)
    predictions, metrics = scratch.keep_and_measure(
        scored_df.select(
            *SITTING, "topid", actual, clamp("estimate").alias("predicted_rate")
        ),
        **squared_errors(actual, F.col("predicted_rate"), mean),
    )
    return Predictions(predictions, "predicted_rate", metrics)
