"""Star schema: the transactions fact and its time, account and type dimensions.

Keys are natural: ``step_hour``, ``origin_account`` and ``transaction_type``.
The dimensions are grouped aggregates (partial aggregation before the shuffle),
so a hot account or type never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import (
    account_type,
    count_where,
    day_number,
    exact_money_sum,
    hour_of_day,
    rounded_ratio,
)
from payrisk.operators.joins import join_checked
from payrisk.operators.scoring import SUSPICIOUS_ACTIVITY_SQL
from payrisk.operators.staging import STAGED_TRANSACTIONS_SQL
from payrisk.schema import FIRST_STEP, LAST_STEP
from payrisk.sources.sinks import checkpointed

FACT_COLUMNS = (
    "step_hour",
    "origin_account",
    "transaction_type",
    "dest_account",
    "amount",
    "error_balance_orig",
    "error_balance_dest",
    "risk_score",
    "flag_zero_dest_balance",
    "flag_origin_emptied",
    "flag_large_amount",
    "is_suspicious",
    "is_fraud",
)


def fact_transactions(mart: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per scored payment: keys, measures, flags and the label, after any extra ``keys``."""
    return mart.select(*keys, *FACT_COLUMNS)


def with_time_parts(df: DataFrame, step: str = "step_hour") -> DataFrame:
    """Append ``day_number`` and ``hour_of_day`` of an elapsed-hour column."""
    return df.withColumns({"day_number": day_number(step), "hour_of_day": hour_of_day(step)})


def dim_time(stg: DataFrame) -> DataFrame:
    """One row per observed elapsed hour (NULL included); gaps are not filled."""
    return with_time_parts(stg.select("step_hour").distinct())


def account_types(stg: DataFrame) -> DataFrame:
    """Each distinct origin account with its class: customer, merchant or unknown."""
    accounts = stg.select("origin_account").distinct()
    return accounts.withColumn("account_type", account_type("origin_account"))


def dim_accounts(mart: DataFrame) -> DataFrame:
    """Per origin account of the mart: volume, exact amount sent, fraud and flag counts."""
    totals = mart.groupBy("origin_account").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        exact_money_sum("amount").alias("total_amount_sent"),
        F.sum("is_fraud").alias("fraud_transactions"),
        count_where(F.col("is_suspicious")).alias("flagged_transactions"),
    )
    return totals.select(
        "origin_account",
        account_type("origin_account").alias("account_type"),
        "total_transactions",
        "total_amount_sent",
        "fraud_transactions",
        "flagged_transactions",
        rounded_ratio(F.col("flagged_transactions"), F.col("total_transactions"), 3).alias(
            "suspicious_rate"
        ),
    )


def dim_transaction_types(stg: DataFrame) -> DataFrame:
    """Per staged type as stored: total rows, summed labels and the rate to 4 places."""
    totals = stg.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").alias("fraud_transactions"),
    )
    return totals.withColumn(
        "fraud_rate",
        rounded_ratio(F.col("fraud_transactions"), F.col("total_transactions"), 4),
    )


def missing_steps(spark: SparkSession, stg: DataFrame, first: int = FIRST_STEP, last: int = LAST_STEP) -> DataFrame:
    """Hours of the documented range with no payment; out-of-range and NULL steps are ignored."""
    hours = spark.range(first, last + 1).select(F.col("id").alias("step_hour"))
    seen = stg.select("step_hour").where(F.col("step_hour").between(first, last)).distinct()
    return with_time_parts(hours.join(seen, "step_hour", "left_anti"))


def fact_wide(fact: DataFrame, time_dim: DataFrame, account_dim: DataFrame, type_dim: DataFrame) -> DataFrame:
    """Every fact row with its dimension attributes; a NULL or unmatched key leaves them NULL.

    The time and type dimensions hold one row per hour or type seen; they are
    broadcast after a row-count check, so the fact is shuffled only for the
    account dimension, which grows with the data. That dimension is stored first: only
    then does adaptive execution split an account with very many payments in the join.
    """
    times = time_dim.select("step_hour", "day_number", "hour_of_day")
    accounts = checkpointed(account_dim.select("origin_account", "account_type", "suspicious_rate"))
    types = type_dim.select("transaction_type", F.col("fraud_rate").alias("type_fraud_rate"))
    with_time = join_checked(fact, times, "step_hour", "left")
    with_type = join_checked(with_time, types, "transaction_type", "left")
    return with_type.join(accounts, "origin_account", "left").select(
        *FACT_COLUMNS, "day_number", "hour_of_day", "account_type", "suspicious_rate", "type_fraud_rate"
    )


def _half_up_sql(num: str, den: str, scale: int) -> str:
    # DuckDB rounds some halves differently from the exact value; integer
    # arithmetic rounds the exact ratio half away from zero (non-negative counts).
    return f"(((2 * ({num}) * {scale} + ({den})) // (2 * ({den}))) / {float(scale)})"


# DuckDB SQL stating the expected result for the fact and the dimensions.
FACT_TRANSACTIONS_SQL = f"""
select {", ".join(FACT_COLUMNS)} from ({SUSPICIOUS_ACTIVITY_SQL}) mart
"""

DIM_TIME_SQL = f"""
select step_hour,
       cast(trunc((step_hour - 1) / 24) as bigint) + 1 as day_number,
       (step_hour - 1) % 24 as hour_of_day
from (select distinct step_hour from ({STAGED_TRANSACTIONS_SQL}) stg) s
"""

ACCOUNT_TYPE_SQL = f"""
select origin_account,
       case when starts_with(origin_account, 'C') then 'customer'
            when starts_with(origin_account, 'M') then 'merchant'
            else 'unknown' end as account_type
from (select distinct origin_account from ({STAGED_TRANSACTIONS_SQL}) stg) a
"""

DIM_ACCOUNTS_SQL = f"""
select origin_account,
       case when starts_with(origin_account, 'C') then 'customer'
            when starts_with(origin_account, 'M') then 'merchant'
            else 'unknown' end as account_type,
       total_transactions, total_amount_sent, fraud_transactions, flagged_transactions,
       {_half_up_sql("flagged_transactions", "total_transactions", 1000)} as suspicious_rate
from (
  select origin_account,
         count(*) as total_transactions,
         cast(sum(cast(amount as decimal(26,2))) as double) as total_amount_sent,
         cast(sum(is_fraud) as bigint) as fraud_transactions,
         cast(count(*) filter (where is_suspicious) as bigint) as flagged_transactions
  from ({SUSPICIOUS_ACTIVITY_SQL}) mart
  group by origin_account
) t
"""

DIM_TRANSACTION_TYPES_SQL = f"""
select transaction_type, total_transactions, fraud_transactions,
       {_half_up_sql("fraud_transactions", "total_transactions", 10000)} as fraud_rate
from (
  select transaction_type, count(*) as total_transactions,
         cast(sum(is_fraud) as bigint) as fraud_transactions
  from ({STAGED_TRANSACTIONS_SQL}) stg
  group by transaction_type
) t
"""

MISSING_STEPS_SQL = f"""
select h.step_hour,
       cast(trunc((h.step_hour - 1) / 24) as bigint) + 1 as day_number,
       (h.step_hour - 1) % 24 as hour_of_day
from (select cast(range as bigint) as step_hour from range(1, 744)) h
where h.step_hour not in (
  select step_hour from ({STAGED_TRANSACTIONS_SQL}) stg where step_hour is not null)
"""

FACT_WIDE_SQL = f"""
select f.*, t.day_number, t.hour_of_day, a.account_type, a.suspicious_rate,
       ty.fraud_rate as type_fraud_rate
from ({FACT_TRANSACTIONS_SQL}) f
left join ({DIM_TIME_SQL}) t on f.step_hour = t.step_hour
left join ({DIM_ACCOUNTS_SQL}) a on f.origin_account = a.origin_account
left join ({DIM_TRANSACTION_TYPES_SQL}) ty on f.transaction_type = ty.transaction_type
"""
