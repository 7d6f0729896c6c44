"""The end-to-end batch build and the dashboard refresh.

``refresh_marts`` builds the seven models in dependency order, stores the mart
and the fact, publishes the other five as views, and runs the eight checks.
A model, or a check on a model, is skipped when a check on a model it is
built from failed, so a bad load never reaches the stored tables. Each step's
outcome is reported as one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators import reports
from payrisk.operators.checks import (
    RELATIONSHIPS,
    relationship_check_counts,
    split_staged,
    staging_check_counts,
)
from payrisk.operators.evaluation import confusion_matrix
from payrisk.operators.scoring import suspicious_activity
from payrisk.operators.staging import stage, transaction_features
from payrisk.operators.star import dim_accounts, dim_time, dim_transaction_types, fact_transactions
from payrisk.schema import FRAUD_BEARING_TYPES, LARGE_AMOUNT_MINIMUM, SUSPICIOUS_THRESHOLD
from payrisk.sources.sinks import publish_view, read_table, write_table

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

STAGED_MODEL = "stg_transactions"
DOWNSTREAM_MODELS = (
    "int_transactions_features",
    "mart_suspicious_activity",
    "fct_transactions",
    "dim_time",
    "dim_accounts",
    "dim_transaction_types",
)


def refresh_marts(
    raw: DataFrame,
    store: str,
    large_amount_minimum: float = LARGE_AMOUNT_MINIMUM,
    threshold: int = SUSPICIOUS_THRESHOLD,
) -> DataFrame:
    """Build, store and check the star schema; one outcome row per model and check."""
    spark = raw.sparkSession
    outcomes: list[tuple] = []

    stg = publish_view(stage(raw), STAGED_MODEL)
    outcomes.append((STAGED_MODEL, "model", stg.count(), "built"))

    staging = staging_check_counts(stg).collect()
    for row in staging:
        outcomes.append((row.check_name, "check", row.failures, "pass" if row.failures == 0 else "fail"))

    if any(row.failures > 0 for row in staging):
        outcomes += [(m, "model", None, "skipped") for m in DOWNSTREAM_MODELS]
        outcomes += [(name, "check", None, "skipped") for name, _ in RELATIONSHIPS]
        return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
    outcomes += _build_models(stg, store, large_amount_minimum, threshold)
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def build_from_clean_rows(
    raw: DataFrame,
    store: str,
    keys: Sequence[str] = (),
    large_amount_minimum: float = LARGE_AMOUNT_MINIMUM,
    threshold: int = SUSPICIOUS_THRESHOLD,
) -> DataFrame:
    """Build the star schema from the rows that pass the staging checks; returns the stored fact.

    Rejected rows go to ``staging_rejects`` with their reasons, and the outcome of each
    model and relationship check to ``build_report``. ``keys`` are extra columns of
    ``raw`` that the stored mart and fact carry along, to trace a payment to its source.
    """
    clean, rejected = split_staged(stage(raw, keys))
    write_table(rejected, f"{store}/staging_rejects")
    stg = write_table(clean, f"{store}/stg_transactions")
    publish_view(stg.drop(*keys), STAGED_MODEL)
    outcomes = [(STAGED_MODEL, "model", stg.count(), "built")]
    outcomes += _build_models(stg, store, large_amount_minimum, threshold, keys)
    write_table(stg.sparkSession.createDataFrame(outcomes, OUTCOME_SCHEMA), f"{store}/build_report")
    return read_table(stg.sparkSession, f"{store}/fct_transactions")


def _build_models(
    stg: DataFrame, store: str, large_amount_minimum: float, threshold: int, keys: Sequence[str] = ()
) -> list[tuple]:
    """Build all models on ``stg`` and run the relationship checks; one outcome each."""
    outcomes: list[tuple] = []
    features = transaction_features(stg)
    publish_view(features.drop(*keys), "int_transactions_features")
    mart = write_table(
        suspicious_activity(features, large_amount_minimum, threshold), f"{store}/mart_suspicious_activity"
    )
    fact = write_table(fact_transactions(mart, keys), f"{store}/fct_transactions")
    times = publish_view(dim_time(stg), "dim_time")
    accounts = publish_view(dim_accounts(mart), "dim_accounts")
    types = publish_view(dim_transaction_types(stg), "dim_transaction_types")
    for name, df in (
        ("int_transactions_features", features),
        ("mart_suspicious_activity", mart),
        ("fct_transactions", fact),
        ("dim_time", times),
        ("dim_accounts", accounts),
        ("dim_transaction_types", types),
    ):
        outcomes.append((name, "model", df.count(), "built"))

    for row in relationship_check_counts(fact, types, accounts, times).collect():
        outcomes.append((row.check_name, "check", row.failures, "pass" if row.failures == 0 else "fail"))
    return outcomes


DASHBOARDS = (
    "dashboard_scorecards",
    "dashboard_fraud_rate",
    "dashboard_time_series",
    "dashboard_hour_of_day",
    "dashboard_top_accounts",
)


def dashboard_tables(fact: DataFrame, time_dim: DataFrame, account_dim: DataFrame) -> dict[str, DataFrame]:
    """The five dashboard result tables, by name."""
    return {
        "dashboard_scorecards": reports.scorecards(fact),
        "dashboard_fraud_rate": reports.fraud_rate_by_type(fact),
        "dashboard_time_series": reports.activity_by_step(fact),
        "dashboard_hour_of_day": reports.hour_of_day_activity(fact, time_dim),
        "dashboard_top_accounts": reports.top_flagged_accounts(account_dim),
    }


def refresh_dashboards(fact: DataFrame, time_dim: DataFrame, account_dim: DataFrame, store: str) -> DataFrame:
    """Store the five dashboard tables, replacing earlier ones; one row count per table."""
    spark = fact.sparkSession
    counts = []
    for name, df in dashboard_tables(fact, time_dim, account_dim).items():
        stored = write_table(df, f"{store}/{name}")
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "dashboard string, rows bigint")


def trace_reports(raw: DataFrame, store: str) -> DataFrame:
    """Store the marts and the reports made from them, and compare each report's totals with the raw payments.

    Payments are scored once; all reports read the stored marts. Only payments without a
    step may be missing, and only from the report by hour of the day.
    """
    stg = stage(raw)
    mart = write_table(suspicious_activity(transaction_features(stg)), f"{store}/mart_suspicious_activity")
    fact = write_table(fact_transactions(mart), f"{store}/fct_transactions")
    # Each report with its columns of payments and frauds.
    made = {
        "dashboard_scorecards": (reports.scorecards(fact), "total_transactions", "total_fraud"),
        "dashboard_fraud_rate": (reports.fraud_rate_by_type(fact), "txns", "frauds"),
        "dashboard_time_series": (reports.activity_by_step(fact), "txns", "frauds"),
        "dashboard_hour_of_day": (reports.hour_of_day_activity(fact, dim_time(stg)), "txns", "frauds"),
        "dim_accounts": (dim_accounts(mart), "total_transactions", "fraud_transactions"),
        "confusion_matrix": (confusion_matrix(mart), "txns", "txns * is_fraud"),
    }

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.expr(column)), F.lit(0)).cast("long")

    totals = [
        write_table(report, f"{store}/{name}").agg(total(payments).alias("payments"), total(frauds).alias("frauds")).select(F.lit(name).alias("report"), "*")
        for name, (report, payments, frauds) in made.items()
    ]
    loaded = raw.where(F.col("type").isin(*FRAUD_BEARING_TYPES)).agg(F.struct(F.count(F.lit(1)).alias("payments"), total("isFraud").alias("frauds")))
    traced = reduce(DataFrame.unionByName, totals).withColumn("raw", loaded.scalar())
    return traced.select(
        "report",
        "payments",
        "frauds",
        F.col("raw.payments").alias("raw_payments"),
        F.col("raw.frauds").alias("raw_frauds"),
        (F.col("raw.payments") - F.col("payments")).alias("missing_payments"),
    )
