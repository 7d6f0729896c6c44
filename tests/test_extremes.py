"""Very long lines, very large amounts and steps, empty tables: nothing is lost and nothing fails."""

from __future__ import annotations

import pytest
from payrisk.functions.columns import day_number, exact_money_sum, hour_of_day
from payrisk.operators import evaluation, patterns
from payrisk.plans import jobs
from payrisk.sources import landing
from pyspark.sql import functions as F


def fields_of(spark, line):
    return spark.createDataFrame([(line,)], "text string").select(landing.split_fields(F.col("text"))).first()[0]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("", [""]),
        ("a,b", ["a", "b"]),
        (",", ["", ""]),
        ('"a,b",c', ["a,b", "c"]),
        ('"say ""hi""",""', ['say "hi"', ""]),
        ('""""', ['"']),
        ('"a","b"', ["a", "b"]),
        ('a"b",c', None),
        ('"a"b,c', None),
        ('"a', None),
        ('"a" "b"', None),
        ("\x01,\x02a,\x02", ["\x01", "\x02a", "\x02"]),
        ('"' + "x," * 500_000 + '",y', ["x," * 500_000, "y"]),
        ("," * 100_000, [""] * 100_001),
    ],
    ids=lambda v: repr(v)[:20],
)
def test_lines_split_at_any_length(spark, line, fields):
    assert fields_of(spark, line) == fields


def test_velocity_and_lag_at_the_ends_of_the_hour_counter(spark):
    smallest, largest = -(1 << 63), (1 << 63) - 1
    steps = [smallest, smallest, smallest + 23, smallest + 24, 0, largest - 23, largest]
    rows = [("A", "B", s, "TRANSFER", 9500.0, int(s == largest)) for s in steps]
    stg = spark.createDataFrame(rows, "origin_account string, dest_account string, step_hour long, transaction_type string, amount double, is_fraud long")
    expected = sorted([(smallest, 2), (smallest, 2), (smallest + 23, 3), (smallest + 24, 2), (0, 1), (largest - 23, 1), (largest, 2)])
    assert sorted((r.step_hour, r.payments_24h) for r in patterns.velocity_24h(stg).collect()) == expected
    assert sorted((r.step_hour, r.received_24h) for r in patterns.destination_velocity_24h(stg).collect()) == expected
    assert [tuple(r) for r in patterns.alert_to_fraud_lag(stg).collect()] == [("A", smallest, largest, None)]


@pytest.mark.parametrize(
    "amounts, total",
    [([1e25, 5.0], 1e25), ([0.004, 0.004], 0.008), ([0.1, 0.2, None], 0.3), ([None, None], None), ([1e25, -1e25, 2.5], 2.5)],
)
def test_money_sums_leave_nothing_out(spark, amounts, total):
    frame = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert frame.agg(exact_money_sum("amount")).first()[0] == total


def test_day_numbers_are_exact(spark):
    steps = [1, 24, 25, 0, -22, -23, None, 2**60 + 1, -(2**63)]
    frame = spark.createDataFrame([(s,) for s in steps], "step long")
    found = [tuple(r) for r in frame.select(day_number("step"), hour_of_day("step")).collect()]
    assert found[:7] == [(1, 0), (1, 23), (2, 0), (1, -1), (1, -23), (0, 0), (None, None)]
    assert found[7:] == [(2**60 // 24 + 1, 2**60 % 24), (None, None)]


def test_sweeps_without_payments_have_all_their_rows(spark, sf0001):
    mart = jobs.mart_suspicious_activity(spark, sf0001).limit(0)
    features = jobs.int_transactions_features(spark, sf0001).limit(0)
    assert [r.tp + r.fp + r.fn + r.tn for r in evaluation.threshold_sweep(mart).collect()] == [0] * len(evaluation.DEFAULT_THRESHOLDS)
    assert evaluation.rule_grid_sweep(features).count() == len(evaluation.GRID_MINIMA) * len(evaluation.GRID_THRESHOLDS)
    best = evaluation.tune_large_amount_limit(features).first()
    assert best.large_amount_minimum == max(evaluation.TUNING_CANDIDATES) and best.f1 is None


def test_marts_can_be_built_from_the_stored_sample(spark, sf0001):
    sample = jobs.sample_keep_fraud(spark, sf0001)
    folder = sample.inputFiles()[0].rsplit("/raw_transactions.parquet/", 1)[0]
    assert jobs.refresh_marts(spark, folder).count() > 0
    assert jobs.load_summary(spark, folder).first()[0] == sample.count()
