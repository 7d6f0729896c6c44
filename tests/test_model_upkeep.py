"""Feature drift, weekly releases, unusual accounts and traced reports."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from payrisk.operators import drift
from payrisk.operators.drift import feature_drift
from payrisk.operators.scoring import suspicious_activity
from payrisk.operators.unusual_accounts import account_behaviour, grow_forest, score_accounts
from payrisk.plans.refresh import trace_reports
from payrisk.schema import RAW_SCHEMA

FACT = "step_hour long, transaction_type string, amount double, origin_account string, is_fraud long"


def largest_gap(early, late):
    early, late = ([x for x in side if x is not None and not math.isnan(x)] for side in (early, late))
    if not early or not late:
        return None
    return max(abs(sum(y <= x for y in early) / len(early) - sum(y <= x for y in late) / len(late)) for x in {*early, *late})


@pytest.mark.parametrize("times", [1, 3])
def test_drift_is_the_largest_gap_between_distributions(spark, times):
    draw = random.Random(3)
    numbers = [0.0, -0.0, 1.0, 2.5, float("inf"), float("nan"), None]
    rows = [(draw.choice([1, 300, 600, 601, 620, 700]), draw.choice([*numbers, draw.random() * 3]), draw.choice([0.001, 0.004, -0.0049, 7.0])) for _ in range(400)]
    # One day without any value, and a payment without a step.
    rows += [(5000, None, None), (None, 1.0, 1.0)]
    mart = spark.createDataFrame(rows * times, "step_hour long, amount double, error_balance_dest double")
    found = {(r.feature, r.day_number): (r.payments, r.missing, r.distance) for r in feature_drift(mart, ("amount", "error_balance_dest")).collect()}
    expected = {}
    for column, feature in enumerate(("amount", "error_balance_dest"), 1):
        values = [(s, r[column] if column == 1 or r[column] is None else round(r[column], 2)) for r in rows if (s := r[0]) is not None]
        for day in {(s - 1) // 24 + 1 for s, _ in values if s > 600}:
            late = [v for s, v in values if s > 600 and (s - 1) // 24 + 1 == day]
            missing = sum(v is None or math.isnan(v) for v in late)
            expected[feature, day] = (len(late) * times, missing * times, largest_gap([v for s, v in values if s <= 600], late))
    assert found.keys() == expected.keys()
    for key, (payments, missing, distance) in expected.items():
        assert found[key] == (payments, missing, distance if distance is None else pytest.approx(distance, abs=1e-12))


def test_drift_takes_one_feature_at_a_time(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(drift, "checkpointed", lambda rows: stored.append(rows.count()) or rows.localCheckpoint())
    mart = spark.createDataFrame([(step, float(n), -float(n)) for n in range(20) for step in (1, 700)], "step_hour long, amount double, risk_score double")
    assert [r.distance for r in feature_drift(mart, ("amount", "risk_score")).collect()] == [0.0, 0.0]
    # Twenty values on either side.
    assert stored == [40, 40]


def scores(fact, seed=5):
    behaviour = account_behaviour(fact)
    return {r.origin_account: (r.payments, r.score) for r in score_accounts(behaviour, grow_forest(behaviour, seed)).collect()}


def test_unusual_accounts_have_the_highest_scores(spark):
    draw = random.Random(1)
    rows = [(draw.randrange(1, 700), "CASH_OUT", draw.uniform(10, 5000), f"C{n}", 0) for n in range(600) for _ in range(draw.randrange(1, 4))]
    rows += [(draw.randrange(1, 700), "TRANSFER", 9000.0, "busy", 0) for _ in range(400)]
    rows += [(5, "TRANSFER", 77.0, twin, 0) for twin in ("twin1", "twin2")]
    rows += [(None, None, None, "odd", None), (5, "TRANSFER", float("inf"), "endless", 0), (5, "TRANSFER", 1.0, None, 0)]
    fact = spark.createDataFrame(rows, FACT)
    found = scores(fact)
    assert found.keys() == {r[3] for r in rows if r[3]}
    assert found["busy"][0] == 400 and all(0 <= s <= 1 for _, s in found.values())
    assert sum(s >= found["busy"][1] for _, s in found.values()) <= 0.05 * len(found)
    assert found["twin1"] == found["twin2"]
    # Neither labels nor the order of the rows matter.
    assert scores(fact.withColumn("is_fraud", F.lit(1).cast("long")).repartition(5)) == found


def test_no_accounts_have_no_scores(spark):
    assert scores(spark.createDataFrame([], FACT)) == {}


def test_reports_lose_only_payments_without_a_step(spark, tmp_path):
    def payment(step, kind, fraud):
        return (step, kind, 10.0, "C1", 10.0, 0.0, "C2", 0.0, 0.0, fraud, 0)

    rows = [payment(1, "TRANSFER", 1), payment(1, "TRANSFER", 1), payment(None, "CASH_OUT", 1), payment(30, "CASH_OUT", None), payment(2, "PAYMENT", 0), payment(2, "transfer", 1)]
    found = {r.report: tuple(r)[1:] for r in trace_reports(spark.createDataFrame(rows, RAW_SCHEMA), str(tmp_path / "a")).collect()}
    by_hour = found.pop("dashboard_hour_of_day")
    assert by_hour == (3, 2, 4, 3, 1)
    assert len(found) == 5 and set(found.values()) == {(4, 3, 4, 3, 0)}
    assert spark.read.parquet(str(tmp_path / "a" / "dim_accounts")).count() == 1

    empty = trace_reports(spark.createDataFrame([], RAW_SCHEMA), str(tmp_path / "b")).collect()
    assert len(empty) == 6 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0, 0)}
