"""Physical plans: pruning, pushdown, no needless shuffles, no Python in the hot path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrisk.plans import jobs
from payrisk.schema import RAW_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_column_scan_reads_two_columns(spark, sf001):
    p = plan(jobs.scan_columns(spark, sf001))
    assert "ReadSchema: struct<type:string,amount:double>" in p


def test_type_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.int_transactions_features(spark, sf001))
    assert "PushedFilters: [In(type, [CASH_OUT,TRANSFER])]" in p


def test_staging_to_fact_never_shuffles(spark, sf001):
    p = plan(jobs.fct_transactions(spark, sf001))
    assert "Exchange" not in p


def test_shard_range_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.read_session_shards(spark, sf001))
    assert "GreaterThanOrEqual(shard_day,20260301)" in p and "LessThanOrEqual(shard_day,20260307)" in p


@pytest.mark.parametrize(
    "name",
    ["dim_accounts", "fact_wide", "quality_report", "threshold_sweep", "rule_grid_sweep", "velocity_24h",
     "account_velocity_full", "largest_per_account", "page_hits_by_day", "land_payment_files"],
)
def test_no_python_evaluation(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    p = plan(df)
    assert "EvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_hour_of_day_joins_after_aggregating(spark, sf001):
    p = plan(jobs.dashboard_hour_of_day(spark, sf001))
    # The fact is aggregated to one row per hour before it meets the time dimension.
    assert p.count("HashAggregate") >= 4


def test_page_views_read_only_type_and_path(spark, sf001):
    p = plan(jobs.page_hits_by_day(spark, sf001))
    assert "hits:array<struct<type:string,page:struct<pagePath:string>>>" in p


def read_schemas(df) -> list[str]:
    """The full read schema of every file scan in the executed plan."""
    found = []

    def walk(node):
        if node.nodeName().startswith("Scan parquet"):
            found.append(node.metadata().get("ReadSchema").get())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return found


def test_unnested_hits_skip_page_titles(spark, sf001):
    schemas = read_schemas(jobs.unnest_hits(spark, sf001))
    assert schemas == [
        "struct<session_id:bigint,shard_day:string,"
        "hits:array<struct<hitNumber:bigint,type:string,page:struct<pagePath:string>>>>"
    ]


def test_wide_fact_splits_a_hot_account(spark, tmp_path):
    # Made-up payments: one account sends half of them.
    account = F.when(F.col("id") % 2 == 0, "C0").otherwise(F.concat(F.lit("C"), F.col("id")))
    values = {"type": F.lit("TRANSFER"), "nameOrig": account, "nameDest": F.lit("C1")}
    columns = [values.get(f.name, F.col("id") % 700 + 1).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    spark.range(40000).select(*columns).repartition(8).write.parquet(f"{tmp_path}/raw_transactions.parquet")
    small = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        wide = jobs.fact_wide(spark, str(tmp_path))
        assert len(wide.collect()) == 40000
        assert "skew=true" in plan(wide)
    finally:
        for name in small:
            spark.conf.unset(name)
