"""Long-run account activity: distinct accounts over any days, and lasting changes of fraud rates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import day_number

#: Two to this power are the registers of a day's summary; estimates are within about one per cent.
REGISTER_BITS = 14
RANGES = (1, 7, 31)
#: What another period must save in surprise to be worth it.
PERIOD_COST = 20.0


def daily_account_summaries(stg: DataFrame) -> DataFrame:
    """One summary of bounded size per day, from which its distinct origin accounts can be estimated."""
    return stg.where(F.col("step_hour").isNotNull()).groupBy(day_number("step_hour").alias("day_number")).agg(
        F.hll_sketch_agg("origin_account", REGISTER_BITS).alias("accounts")
    )


def distinct_accounts(summaries: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """Estimated distinct accounts for every range of days that ends at a day with payments, from summaries alone.

    Summaries are merged, so an account active on several days of a range counts once.
    """
    lengths = F.explode(F.array(*[F.lit(n).cast("long") for n in ranges])).alias("range_days")
    reaching = summaries.select("day_number", "accounts", lengths).select(
        "range_days", "accounts", F.explode(F.sequence("day_number", F.col("day_number") + F.col("range_days") - 1)).alias("last_day")
    )
    days = summaries.select(F.col("day_number").alias("last_day"))
    return reaching.join(days, "last_day", "left_semi").groupBy("range_days", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("distinct_accounts")
    )


def _surprise(payments: np.ndarray, frauds: np.ndarray) -> np.ndarray:
    """Twice the negative log-likelihood of periods with these sums, at their own fraud rates."""
    honest = payments - frauds
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(n > 0, n * np.log(n / payments), 0.0) for n in (frauds, honest)]
    return -2 * (parts[0] + parts[1])


def periods(payments: Sequence[int], frauds: Sequence[int], period_cost: float = PERIOD_COST) -> list[int]:
    """Where periods begin in the division of neighbouring days that costs least.

    The best division up to a day is a best division up to an earlier one and a last period.
    Beginnings that cannot be part of a best division any more are no longer tried.
    """
    n, f = (np.concatenate([[0.0], np.cumsum(np.asarray(x, dtype=float))]) for x in (payments, frauds))
    best, came_from = np.zeros(len(n)), [0] * len(n)
    tried = np.array([0])
    for day in range(1, len(n)):
        open_cost = best[tried] + _surprise(n[day] - n[tried], f[day] - f[tried])
        at = int(open_cost.argmin())
        best[day], came_from[day] = open_cost[at] + period_cost, int(tried[at])
        tried = np.append(tried[open_cost <= best[day]], day)
    starts, day = [], len(n) - 1
    while day:
        day = came_from[day]
        starts.append(day)
    return starts[::-1]


def rate_change_points(fact: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Periods of neighbouring days with one fraud rate, per transaction type; the rate changes where one begins.

    Payments are counted by type and day first, so the search sees one row a day.
    """
    known = fact.where(F.col("step_hour").isNotNull() & F.col("is_fraud").isin(0, 1))
    daily = known.groupBy("transaction_type", day_number("step_hour").alias("day_number")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("is_fraud").alias("frauds")
    )

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day_number", ignore_index=True)
        period = np.zeros(len(days), dtype=int)
        period[periods(days["payments"], days["frauds"], period_cost)] = 1
        found = days.groupby(period.cumsum(), sort=True).agg(
            transaction_type=("transaction_type", "first"), first_day=("day_number", "min"), last_day=("day_number", "max"), payments=("payments", "sum"), frauds=("frauds", "sum")
        )
        return found.assign(fraud_rate=found["frauds"] / found["payments"])

    schema = "transaction_type string, first_day long, last_day long, payments long, frauds long, fraud_rate double"
    return daily.groupBy("transaction_type").applyInPandas(divide, schema)
