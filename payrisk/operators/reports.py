"""Load checks, dashboard tables and star-schema reports.

Reports that join the fact to a dimension aggregate the fact to the join key
first, so the join is between two small tables rather than the fact and a
dimension; the result is the same because each fact row matches at most one
dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import count_where, day_number, exact_money_sum, ratio, rounded_ratio
from payrisk.operators.staging import STAGED_TRANSACTIONS_SQL
from payrisk.operators.star import (
    DIM_ACCOUNTS_SQL,
    DIM_TIME_SQL,
    DIM_TRANSACTION_TYPES_SQL,
    FACT_TRANSACTIONS_SQL,
    _half_up_sql,
)


def load_summary(raw: DataFrame, label: str = "isFraud") -> DataFrame:
    """One row: every row counted, and the sum of the non-NULL labels."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"), F.sum(label).alias("frauds"))


def fraud_pct_by_type(stg: DataFrame) -> DataFrame:
    """Per type as stored: rows, summed labels, and percentage to 3 places, highest first."""
    totals = stg.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("frauds")
    )
    pct = rounded_ratio(F.col("frauds") * F.lit(100), F.col("txns"), 3)
    return totals.withColumn("fraud_pct", pct).orderBy(F.desc_nulls_last("fraud_pct"))


def scorecards(fact: DataFrame) -> DataFrame:
    """Headline totals: transactions, frauds and flagged payments."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").alias("total_fraud"),
        count_where(F.col("is_suspicious")).alias("total_flagged"),
    )


def fraud_rate_by_type(fact: DataFrame) -> DataFrame:
    """Per fact type: rows, frauds and the unrounded mean label, highest rate first."""
    return (
        fact.groupBy("transaction_type")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.sum("is_fraud").alias("frauds"),
            F.avg("is_fraud").alias("fraud_rate"),
        )
        .orderBy(F.desc_nulls_last("fraud_rate"))
    )


def activity_by_step(fact: DataFrame) -> DataFrame:
    """Rows and frauds per elapsed hour present in the fact, ascending."""
    return (
        fact.groupBy("step_hour")
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("frauds"))
        .orderBy(F.asc_nulls_first("step_hour"))
    )


def _by_step(fact: DataFrame, *keys: str) -> DataFrame:
    # Pre-aggregate the fact to (keys, step_hour) before meeting dim_time.
    return fact.where(F.col("step_hour").isNotNull()).groupBy(*keys, "step_hour").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("is_fraud").alias("frauds"),
        count_where(F.col("is_suspicious")).alias("flagged"),
    )


def hour_of_day_activity(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Rows and frauds per hour of day through the time dimension, ascending."""
    joined = _by_step(fact).join(time_dim.select("step_hour", "hour_of_day"), "step_hour")
    return (
        joined.groupBy("hour_of_day")
        .agg(F.sum("txns").alias("txns"), F.sum("frauds").alias("frauds"))
        .orderBy(F.asc_nulls_first("hour_of_day"))
    )


def daily_activity(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Rows, frauds and flagged payments per synthetic day of the fact."""
    joined = _by_step(fact).join(time_dim.select("step_hour", "day_number"), "step_hour")
    return (
        joined.groupBy("day_number")
        .agg(
            F.sum("txns").alias("txns"),
            F.sum("frauds").alias("frauds"),
            F.sum("flagged").alias("flagged"),
        )
        .orderBy(F.asc_nulls_first("day_number"))
    )


def type_hour_activity(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Rows and frauds per (type, hour of day), the cells of a heat map."""
    joined = _by_step(fact, "transaction_type").join(
        time_dim.select("step_hour", "hour_of_day"), "step_hour"
    )
    return joined.groupBy("transaction_type", "hour_of_day").agg(
        F.sum("txns").alias("txns"), F.sum("frauds").alias("frauds")
    )


def fraud_rate_by_account_type(fact: DataFrame, account_dim: DataFrame) -> DataFrame:
    """Customers, merchants and unknown accounts compared: rows, frauds, flags, rate."""
    per_account = fact.where(F.col("origin_account").isNotNull()).groupBy("origin_account").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("is_fraud").alias("frauds"),
        F.count("is_fraud").alias("labelled"),
        count_where(F.col("is_suspicious")).alias("flagged"),
    )
    joined = per_account.join(account_dim.select("origin_account", "account_type"), "origin_account")
    totals = joined.groupBy("account_type").agg(
        F.sum("txns").alias("txns"),
        F.sum("frauds").alias("frauds"),
        F.sum("flagged").alias("flagged"),
        F.sum("labelled").alias("labelled"),
    )
    return totals.select(
        "account_type", "txns", "frauds", "flagged",
        ratio(F.col("frauds"), F.col("labelled")).alias("fraud_rate"),
    )


def type_rate_summary(fact: DataFrame, type_dim: DataFrame) -> DataFrame:
    """Fact rows per matched type next to the type's fraud rate, busiest first."""
    per_type = fact.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("txns"))
    joined = per_type.join(type_dim.select("transaction_type", "fraud_rate"), "transaction_type")
    return joined.select("transaction_type", "fraud_rate", "txns").orderBy(
        F.desc("txns"), F.asc_nulls_first("transaction_type")
    )


def top_flagged_accounts(account_dim: DataFrame, k: int = 25) -> DataFrame:
    """The k most-flagged accounts, larger senders first among equals."""
    return (
        account_dim.orderBy(
            F.desc("flagged_transactions"),
            F.desc_nulls_last("total_amount_sent"),
            F.asc_nulls_first("origin_account"),
        )
        .limit(k)
        .select(
            "origin_account",
            "account_type",
            "total_transactions",
            "total_amount_sent",
            "flagged_transactions",
            "suspicious_rate",
        )
    )


def riskiest_accounts(account_dim: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the highest suspicious rate, busier accounts first among equals."""
    return account_dim.orderBy(
        F.desc_nulls_last("suspicious_rate"),
        F.desc("total_transactions"),
        F.asc_nulls_first("origin_account"),
    ).limit(k)


def first_steps(time_dim: DataFrame, k: int = 30) -> DataFrame:
    """The first k rows of the time dimension by elapsed hour."""
    return time_dim.orderBy(F.asc_nulls_first("step_hour")).limit(k)


def types_by_fraud_rate(type_dim: DataFrame) -> DataFrame:
    """The whole type dimension, highest fraud rate first."""
    return type_dim.orderBy(F.desc_nulls_last("fraud_rate"), F.asc_nulls_first("transaction_type"))


def count_of_type(df: DataFrame, transaction_type: str = "TRANSFER", column: str = "type") -> DataFrame:
    """Rows whose type equals the given value exactly, as one-row ``rows``."""
    return df.where(F.col(column) == F.lit(transaction_type)).agg(F.count(F.lit(1)).alias("rows"))


def restated_figures(fact: DataFrame) -> DataFrame:
    """Payments, frauds and flags per day as first reported and as they stand now.

    ``fact`` holds the payments of both states; ``is_first`` and ``is_current`` tell to
    which of them each row belongs.
    """
    fraud = F.col("is_fraud") == 1
    states = ("first", "current")
    measures = [F.count_if(F.col(f"is_{s}")).alias(f"{s}_txns") for s in states]
    measures += [F.count_if(F.col(f"is_{s}") & fraud).alias(f"{s}_frauds") for s in states]
    measures += [F.count_if(F.col(f"is_{s}") & F.col("is_suspicious")).alias(f"{s}_flagged") for s in states]
    for s in states:
        total = exact_money_sum(F.when(F.col(f"is_{s}") & fraud, F.col("amount")))
        measures.append(F.coalesce(total, F.lit(0.0)).alias(f"{s}_fraud_amount"))
    return fact.groupBy(day_number("step_hour").alias("day_number")).agg(*measures)


# DuckDB SQL stating the expected result for the reports above, with default parameters.
LOAD_SUMMARY_SQL = """
select count(*) as row_count, cast(sum(isFraud) as bigint) as frauds from raw_transactions
"""

FRAUD_PCT_BY_TYPE_SQL = f"""
select transaction_type, txns, frauds,
       {_half_up_sql("frauds * 100", "txns", 1000)} as fraud_pct
from (select transaction_type, count(*) as txns, cast(sum(is_fraud) as bigint) as frauds
      from ({STAGED_TRANSACTIONS_SQL}) stg group by transaction_type) t
order by fraud_pct desc nulls last
"""

SCORECARDS_SQL = f"""
select count(*) as total_transactions, cast(sum(is_fraud) as bigint) as total_fraud,
       cast(count(*) filter (where is_suspicious) as bigint) as total_flagged
from ({FACT_TRANSACTIONS_SQL}) f
"""

FRAUD_RATE_BY_TYPE_SQL = f"""
select transaction_type, count(*) as txns, cast(sum(is_fraud) as bigint) as frauds,
       avg(is_fraud) as fraud_rate
from ({FACT_TRANSACTIONS_SQL}) f group by transaction_type order by fraud_rate desc nulls last
"""

ACTIVITY_BY_STEP_SQL = f"""
select step_hour, count(*) as txns, cast(sum(is_fraud) as bigint) as frauds
from ({FACT_TRANSACTIONS_SQL}) f group by step_hour order by step_hour nulls first
"""

HOUR_OF_DAY_ACTIVITY_SQL = f"""
select t.hour_of_day, count(*) as txns, cast(sum(f.is_fraud) as bigint) as frauds
from ({FACT_TRANSACTIONS_SQL}) f join ({DIM_TIME_SQL}) t on f.step_hour = t.step_hour
group by t.hour_of_day order by t.hour_of_day nulls first
"""

DAILY_ACTIVITY_SQL = f"""
select t.day_number, count(*) as txns, cast(sum(f.is_fraud) as bigint) as frauds,
       cast(count(*) filter (where f.is_suspicious) as bigint) as flagged
from ({FACT_TRANSACTIONS_SQL}) f join ({DIM_TIME_SQL}) t on f.step_hour = t.step_hour
group by t.day_number order by t.day_number nulls first
"""

TYPE_HOUR_ACTIVITY_SQL = f"""
select f.transaction_type, t.hour_of_day, count(*) as txns, cast(sum(f.is_fraud) as bigint) as frauds
from ({FACT_TRANSACTIONS_SQL}) f join ({DIM_TIME_SQL}) t on f.step_hour = t.step_hour
group by f.transaction_type, t.hour_of_day
"""

FRAUD_RATE_BY_ACCOUNT_TYPE_SQL = f"""
select a.account_type, count(*) as txns, cast(sum(f.is_fraud) as bigint) as frauds,
       cast(count(*) filter (where f.is_suspicious) as bigint) as flagged, avg(f.is_fraud) as fraud_rate
from ({FACT_TRANSACTIONS_SQL}) f join ({DIM_ACCOUNTS_SQL}) a on f.origin_account = a.origin_account
group by a.account_type
"""

TYPE_RATE_SUMMARY_SQL = f"""
select d.transaction_type, d.fraud_rate, count(*) as txns
from ({FACT_TRANSACTIONS_SQL}) f join ({DIM_TRANSACTION_TYPES_SQL}) d
  on f.transaction_type = d.transaction_type
group by d.transaction_type, d.fraud_rate order by txns desc
"""

FIRST_STEPS_SQL = f"""
select * from ({DIM_TIME_SQL}) t order by step_hour nulls first limit 30
"""

TYPES_BY_FRAUD_RATE_SQL = f"""
select * from ({DIM_TRANSACTION_TYPES_SQL}) d order by fraud_rate desc nulls last
"""

COUNT_OF_TYPE_SQL = """
select source, rows from (
  select 'plain' as source, count(*) as rows from raw_transactions where type = 'TRANSFER'
  union all
  select 'clustered' as source, count(*) as rows from raw_transactions where type = 'TRANSFER')
"""
