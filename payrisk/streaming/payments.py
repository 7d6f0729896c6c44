"""Streaming scoring and live aggregates over arriving payments.

Arriving payment files are read with Structured Streaming's file source and
processed with ``availableNow`` triggers: each run takes everything that has
arrived, in micro-batches, and stops. Progress and aggregation state live in
the query's checkpoint, so a stopped run resumes where it left off.

No watermark is set, on purpose: late payments (hours or days late) must still
count in their own hour, so no state is ever dropped for lateness. The state
is one row per hour, per confusion cell, per account, or per account and hour.

Sinks are exactly-once: the scored fact uses the file sink (its commit log hides partial
output), and each live aggregate has one result table, which every micro-batch replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.columns import account_type, count_where, exact_money_sum, rounded_ratio
from payrisk.operators.investigation import QUIET_HOURS, case_sums, cases_of, suspicious_in_time
from payrisk.operators.patterns import alert_steps, structuring_hours
from payrisk.operators.scoring import suspicious_activity
from payrisk.operators.staging import add_balance_errors, stage, transaction_features
from payrisk.operators.star import FACT_COLUMNS, fact_transactions
from payrisk.schema import FRAUD_BEARING_TYPES, RAW_SCHEMA, STRUCTURING_HIGH, STRUCTURING_LOW
from payrisk.sources.sinks import read_stored, write_table


def payment_stream(
    spark: SparkSession, path: str, base_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw payments as a stream of arriving Parquet files, with the declared schema.

    ``path`` is a folder or a glob of files; ``base_path`` names the folder
    the files arrive in when ``path`` is a glob or a single file.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def scored_fact_stream(raw_stream: DataFrame) -> DataFrame:
    """Stage, score and project arriving payments to fact rows (row-local, no state)."""
    return fact_transactions(suspicious_activity(transaction_features(stage(raw_stream))))


def run_available(query_builder, checkpoint: str) -> StreamingQuery:
    """Start a stream on everything that has arrived, wait until it is processed, and stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_scored_fact(raw_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append scored fact rows to a Parquet table, exactly once; return the stored fact."""
    scored = scored_fact_stream(raw_stream)
    run_available(scored.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
    return raw_stream.sparkSession.read.schema(scored.schema).parquet(table).select(*FACT_COLUMNS)


def keep_table(counts: DataFrame, table: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Keep a stored table equal to a streaming aggregate over all payments so far, and return it.

    Every micro-batch replaces the table, so a replayed one changes nothing. With ``finish``
    the aggregate is stored as it is under ``table``/counts, and what ``finish`` makes of it
    under ``table``/current.
    """
    spark = counts.sparkSession

    def replace(rows: DataFrame, _: int) -> None:
        if finish:
            write_table(finish(write_table(rows, f"{table}/counts")), f"{table}/current")
        else:
            write_table(rows, f"{table}/current")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)
    none_yet = spark.createDataFrame([], counts.schema)
    return read_stored(spark, f"{table}/current", (finish(none_yet) if finish else none_yet).schema)


def live_hourly_activity(raw_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Payments and frauds per elapsed hour of the fact, revised as late rows arrive."""
    counts = scored_fact_stream(raw_stream).groupBy("step_hour").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("frauds")
    )
    return keep_table(counts, table, checkpoint).orderBy(F.asc_nulls_first("step_hour"))


def live_confusion_counts(raw_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Rows per (is_suspicious, is_fraud) cell, maintained as payments arrive."""
    counts = scored_fact_stream(raw_stream).groupBy("is_suspicious", "is_fraud").agg(
        F.count(F.lit(1)).alias("txns")
    )
    return keep_table(counts, table, checkpoint).orderBy(F.asc_nulls_first("is_suspicious"), F.asc_nulls_first("is_fraud"))


def live_account_dimension(raw_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """The account dimension kept current: per-account totals merged batch by batch."""
    mart = suspicious_activity(transaction_features(stage(raw_stream)))
    totals = mart.groupBy("origin_account").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        exact_money_sum("amount").alias("total_amount_sent"),
        F.sum("is_fraud").alias("fraud_transactions"),
        count_where(F.col("is_suspicious")).alias("flagged_transactions"),
    )
    dim = totals.select(
        "origin_account",
        account_type("origin_account").alias("account_type"),
        "total_transactions",
        "total_amount_sent",
        "fraud_transactions",
        "flagged_transactions",
        rounded_ratio(F.col("flagged_transactions"), F.col("total_transactions"), 3).alias("suspicious_rate"),
    )
    return keep_table(dim, table, checkpoint)


def structuring_alerts(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    lo: float = STRUCTURING_LOW,
    hi: float = STRUCTURING_HIGH,
) -> DataFrame:
    """One stored alert per account at the step of its second transfer in [lo, hi], by step order.

    The stream keeps counts per account and hour, so a late transfer only raises its own
    hour's count; the alerts follow from the counts and may move to an earlier hour.
    """
    return keep_table(structuring_hours(stage(raw_stream), lo, hi), table, checkpoint, alert_steps)


def live_cases(raw_stream: DataFrame, table: str, checkpoint: str, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Investigation cases of all payments so far, each ``open`` or ``closed``.

    A case is closed once the latest hour of any payment lies more than ``quiet_hours``
    after its last one. The stream keeps sums per account, hour and destination of
    suspicious payments, and one row for all other payments, which only tell the time. So a
    late payment may start, extend, reopen or join cases.
    """
    staged = suspicious_activity(add_balance_errors(stage(raw_stream)))
    in_case = F.coalesce(F.col("transaction_type").isin(*FRAUD_BEARING_TYPES) & suspicious_in_time(), F.lit(False))
    keys = ("origin_account", "step_hour", "dest_account")
    rows = staged.withColumn("hour", F.col("step_hour")).withColumns({k: F.when(in_case, F.col(k)) for k in keys})
    counts = rows.groupBy(*keys).agg(*case_sums(), F.max("hour").alias("latest"))

    def cases(sums: DataFrame) -> DataFrame:
        now = sums.agg(F.max("latest")).first()[0]
        quiet = F.coalesce(F.try_subtract(F.lit(now).cast("long"), F.col("last_step")) > quiet_hours, F.col("last_step") < 0)
        found = cases_of(sums.where("origin_account IS NOT NULL").drop("latest"), quiet_hours)
        return found.withColumn("status", F.when(quiet, "closed").otherwise("open"))

    return keep_table(counts, table, checkpoint, cases)


# DuckDB SQL stating the expected result: the alert each account ends with once every payment has arrived.
STRUCTURING_ALERTS_SQL = """
select origin_account, alert_step from (
  select nameOrig as origin_account, step as alert_step,
         row_number() over (partition by nameOrig order by step) as rn
  from raw_transactions
  where type = 'TRANSFER' and amount between 9000 and 10000
    and step is not null and nameOrig is not null) q
where rn = 2
"""
