"""Money that comes back: chains of payments that end where they began.

The search starts at every payment and follows the money hour by hour. For each account
that it reaches, only the earliest arrival matters: whatever can be paid on later can be
paid on from then as well. So nothing is ever paired with everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.sources.sinks import checkpointed

WITHIN_HOURS = 72
_LAST_HOUR = (1 << 63) - 1


def round_trips(fact: DataFrame, within_hours: int = WITHIN_HOURS) -> DataFrame:
    """Per account and hour at which money leaves and comes back: the earliest return and its fewest payments.

    Each payment of a round trip is sent by the account that the one before it paid, at a
    later hour; the last pays the first sender, at most ``within_hours`` after the first.
    Payments to oneself and those that lack an account or hour are left out.
    """
    known = fact.where((F.col("origin_account") != F.col("dest_account")) & F.col("step_hour").isNotNull())
    paid = known.select(F.col("origin_account").alias("payer"), F.col("dest_account").alias("payee"), F.col("step_hour").alias("hour")).distinct()
    paid = _in_cycles(checkpointed(paid))
    by_time = paid.withColumn("bucket", _bucket(F.col("hour"), within_hours))

    start = ["origin_account", "first_step"]
    reached = paid.select(F.col("payer").alias("origin_account"), F.col("hour").alias("first_step"), F.col("payee").alias("holder"), "hour")
    seen, returned, payments = reached, None, 1
    while not reached.isEmpty():
        payments += 1
        passed = checkpointed(_passed_on(reached, by_time, within_hours))
        back = passed.where("holder = origin_account").groupBy(*start).agg(F.min("hour").alias("return_step"))
        back = back.withColumn("payments", F.lit(payments).cast("long"))
        returned = back if returned is None else returned.unionByName(back)
        # More payments only help to come back earlier.
        returned = checkpointed(returned.groupBy(*start).agg(F.min(F.struct("return_step", "payments")).alias("best")).select(*start, "best.*"))
        onward = passed.where("holder != origin_account").join(returned.select(*start, "return_step"), start, "left")
        onward = onward.where("return_step IS NULL OR hour < return_step - 1").drop("return_step")
        earlier = seen.withColumnRenamed("hour", "seen")
        reached = onward.join(earlier, [*start, "holder"], "left").where("seen IS NULL OR hour < seen").drop("seen")
        reached = checkpointed(reached)
        seen = checkpointed(seen.unionByName(reached).groupBy(*start, "holder").agg(F.min("hour").alias("hour")))
    if returned is None:
        return reached.select(*start, F.col("hour").alias("return_step"), F.lit(0).cast("long").alias("payments"))
    return returned


def _in_cycles(paid: DataFrame) -> DataFrame:
    """Leave out payments that cannot be part of a chain that closes: from accounts that are never paid, or to ones that never pay."""
    before, now = None, paid.count()
    while now != before:
        payers, payees = paid.select(F.col("payer").alias("payee")).distinct(), paid.select(F.col("payee").alias("payer")).distinct()
        paid = checkpointed(paid.join(payers, "payee", "left_semi").join(payees, "payer", "left_semi").select("payer", "payee", "hour"))
        before, now = now, paid.count()
    return paid


def _bucket(hour: Column, width: int) -> Column:
    return F.call_function("div", hour, F.lit(width))


def _passed_on(reached: DataFrame, by_time: DataFrame, within_hours: int) -> DataFrame:
    """Where money can be after one more payment: for each start and new holder, the earliest hour."""
    last = F.coalesce(F.try_add("first_step", F.lit(within_hours)), F.lit(_LAST_HOUR))
    ahead = F.sequence(_bucket(F.col("hour"), within_hours), _bucket(last, within_hours))
    waiting = reached.select(
        "origin_account", "first_step", F.col("holder").alias("payer"), F.col("hour").alias("since"), last.alias("last"), F.explode(ahead).alias("bucket")
    )
    onward = waiting.join(by_time, ["payer", "bucket"]).where("hour > since AND hour <= last")
    return onward.groupBy("origin_account", "first_step", F.col("payee").alias("holder")).agg(F.min("hour").alias("hour"))
