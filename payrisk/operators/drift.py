"""How far the features of recent payments have moved from those a model learned from."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import day_number, ratio
from payrisk.operators.classifier import TRAIN_LAST_STEP
from payrisk.sources.sinks import checkpointed

WATCHED_FEATURES = (
    "amount",
    "origin_balance_before",
    "origin_balance_after",
    "dest_balance_before",
    "dest_balance_after",
    "error_balance_orig",
    "error_balance_dest",
    "risk_score",
)


def _number(feature: str) -> Column:
    """The feature as a double; differences of balances lose the noise behind their cents."""
    value = F.col(feature).cast("double")
    return F.nanvl(F.round(value, 2) if feature.startswith("error_") else value, F.lit(None).cast("double"))


def feature_drift(mart: DataFrame, features: Sequence[str] = WATCHED_FEATURES, last_step: int = TRAIN_LAST_STEP) -> DataFrame:
    """Per feature and day after ``last_step``, the largest gap between its distribution and the earlier one.

    The gap is that of the two-sample Kolmogorov-Smirnov test: over all numbers, the largest
    difference between the shares of values up to it. NULL and NaN count as ``missing``
    and are left out. Without values on one side the distance is NULL.

    Features are taken one after another, so that a task never holds the values of several.
    """
    timed = mart.where(F.col("step_hour").isNotNull())
    # Payments the model learned from have no day.
    day = F.when(F.col("step_hour") > last_step, day_number("step_hour")).alias("day_number")
    numbers = timed.select(day, *[_number(f).alias(f) for f in features])
    totals = (
        numbers.where("day_number is not null")
        .groupBy("day_number")
        .agg(F.count(F.lit(1)).alias("payments"), *[F.count_if(F.col(f).isNull()).alias(f) for f in features])
        .unpivot(["day_number", "payments"], list(features), "feature", "missing")
    )
    distances = reduce(DataFrame.unionByName, [_distances(numbers, f) for f in features])
    return totals.join(distances, ["feature", "day_number"], "left").select("feature", "day_number", "payments", "missing", "distance")


def _distances(numbers: DataFrame, feature: str) -> DataFrame:
    """The largest gap of one feature on each day; payments without a day are the earlier ones.

    Equal values are counted first. Slices of neighbouring values are then added up apart
    from each other, so that no task sees all values of the feature.
    """
    counted = numbers.select("day_number", F.col(feature).alias("value")).where("value is not null")
    counted = counted.groupBy("value", "day_number").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that every later step sees the same slices.
    cells = checkpointed(counted.repartitionByRange("value").withColumn("slice", F.spark_partition_id()))

    early = F.when(F.col("day_number").isNull(), F.col("n")).otherwise(0)
    within = cells.select(
        "*",
        F.sum(early).over(Window.partitionBy("slice").orderBy("value")).alias("early_to"),
        F.sum(early).over(Window.partitionBy("slice", "value")).alias("early_at"),
        F.sum("n").over(Window.partitionBy("slice", "day_number").orderBy("value")).alias("day_to"),
    ).where("day_number is not null")

    def before(keys: list[str], count: Column, name: str) -> DataFrame:
        """What the slices before each slice hold, and all slices together."""
        sums = cells.groupBy(*keys, "slice").agg(F.sum(count).alias("n"))
        whole = Window.partitionBy(*keys)
        earlier = F.sum("n").over(whole.orderBy("slice")) - F.col("n")
        return sums.select(*keys, "slice", earlier.alias(f"{name}_before"), F.sum("n").over(whole).alias(f"{name}_all"))

    placed = within.join(before([], early, "early"), "slice").join(before(["day_number"], F.col("n"), "day"), ["day_number", "slice"])
    early_to, day_to = F.col("early_before") + F.col("early_to"), F.col("day_before") + F.col("day_to")
    # The gap is largest at one of the day's values or just below it.
    at = F.abs(ratio(early_to, F.col("early_all")) - ratio(day_to, F.col("day_all")))
    below = F.abs(ratio(early_to - F.col("early_at"), F.col("early_all")) - ratio(day_to - F.col("n"), F.col("day_all")))
    return placed.groupBy(F.lit(feature).alias("feature"), "day_number").agg(F.max(F.greatest(at, below)).alias("distance"))
