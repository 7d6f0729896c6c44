"""How an account's risk class changed over time, and which class each payment met.

A class depends only on earlier hours, so it never looks at the payment it is matched to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.star import FACT_TRANSACTIONS_SQL

LOOK_BACK_HOURS = 168


def class_hours(fact: DataFrame, hours: int = LOOK_BACK_HOURS) -> DataFrame:
    """Risk class per account at every hour in which it paid or its class may have changed.

    The class is the highest risk score of the account's payments in the ``hours`` before,
    or 0. It can change right after a payment and once a payment drops out of sight. Rows are
    counted per account and hour first, so a busy account is ordered by hours, not payments.
    """
    known = fact.where(F.col("origin_account").isNotNull() & F.col("step_hour").isNotNull())
    paid = known.groupBy("origin_account", "step_hour").agg(
        F.max("risk_score").alias("score"), F.count(F.lit(1)).alias("payments"), F.count_if(F.col("is_fraud") == 1).alias("frauds")
    )
    # An hour beyond 64 bits does not exist; the payment's own hour stands in for it.
    later = F.array(*[F.coalesce(F.try_add("step_hour", F.lit(n)), "step_hour") for n in (0, 1, hours + 1)])
    points = paid.select("origin_account", "step_hour", F.explode(later).alias("hour"), "score", "payments", "frauds")
    own = F.col("hour") == F.col("step_hour")
    points = points.groupBy("origin_account", "hour").agg(
        F.max(F.when(own, F.col("score"))).alias("score"),
        *[F.coalesce(F.max(F.when(own, F.col(c))), F.lit(0)).alias(c) for c in ("payments", "frauds")],
    )
    # Decimals have room for the hours before the smallest 64-bit one.
    before = Window.partitionBy("origin_account").orderBy(F.col("hour").cast("decimal(20,0)")).rangeBetween(-hours, -1)
    return points.withColumn("risk_class", F.coalesce(F.max("score").over(before), F.lit(0)).cast("long")).drop("score")


def account_risk_history(classes: DataFrame) -> DataFrame:
    """Runs of hours in which an account's class stayed the same, from the result of ``class_hours``.

    ``valid_to`` is NULL for an account's last run. Runs of one account neither overlap nor leave gaps.
    """
    in_time = Window.partitionBy("origin_account").orderBy("hour")
    changed = ~F.col("risk_class").eqNullSafe(F.lag("risk_class").over(in_time))
    begun = classes.withColumn("starts", F.when(changed, F.col("hour")))
    runs = begun.withColumn("valid_from", F.max("starts").over(in_time)).groupBy("origin_account", "valid_from").agg(
        F.first("risk_class").alias("risk_class"), F.sum("payments").alias("payments"), F.sum("frauds").alias("frauds")
    )
    next_run = F.lead("valid_from").over(Window.partitionBy("origin_account").orderBy("valid_from"))
    return runs.select("origin_account", "risk_class", "valid_from", (next_run - 1).alias("valid_to"), "payments", "frauds")


def payments_with_class(fact: DataFrame, classes: DataFrame) -> DataFrame:
    """Every payment with the class that was valid at its hour; those without an account or hour are left out."""
    at = classes.where("payments > 0").select("origin_account", F.col("hour").alias("step_hour"), "risk_class")
    return fact.join(at, ["origin_account", "step_hour"]).select(*fact.columns, "risk_class")


# DuckDB SQL stating the expected history over the raw table.
ACCOUNT_RISK_HISTORY_SQL = f"""
with f as (select * from ({FACT_TRANSACTIONS_SQL}) x where origin_account is not null and step_hour is not null),
points as (
  select distinct origin_account, step_hour + later as hour from f, (values (0), (1), (169)) t(later)),
classes as (
  select p.origin_account, p.hour, coalesce(max(f.risk_score), 0) as risk_class
  from points p left join f on f.origin_account = p.origin_account and f.step_hour between p.hour - 168 and p.hour - 1
  group by 1, 2),
starts as (
  select * from (select *, lag(risk_class) over (partition by origin_account order by hour) as earlier from classes) c
  where earlier is distinct from risk_class),
runs as (
  select origin_account, risk_class, hour as valid_from,
         lead(hour) over (partition by origin_account order by hour) - 1 as valid_to from starts)
select r.origin_account, r.risk_class, r.valid_from, r.valid_to,
       count(f.step_hour) as payments, count(*) filter (where f.is_fraud = 1) as frauds
from runs r left join f on f.origin_account = r.origin_account and f.step_hour between r.valid_from and coalesce(r.valid_to, 9223372036854775807)
group by all
"""
