"""Twelve hand-built payments with answers worked out by hand.

The rows are made up for the test; each exercises one boundary of the rules,
the star schema or the account patterns.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrisk.operators import checks, evaluation, patterns, reports, star
from payrisk.operators.scoring import suspicious_activity
from payrisk.operators.staging import stage, transaction_features
from payrisk.schema import RAW_SCHEMA

D = "C900"
ROWS = [
    (1, "TRANSFER", 200000.0, "C1", 200000.0, 0.0, D, 0.0, 0.0, 1, 0),
    (24, "CASH_OUT", 199999.99, "C2", 199999.99, 0.0, D, 0.0, 199999.99, 1, 0),
    (25, "TRANSFER", 9000.0, "C3", 50000.0, 41000.0, D, 100.0, 9100.0, 0, 0),
    (25, "TRANSFER", 10000.0, "C3", 41000.0, 31000.0, D, 9100.0, 19100.0, 0, 0),
    (743, "TRANSFER", 10000.01, "C3", 31000.0, 20999.99, D, 19100.0, 29100.01, 0, 0),
    (48, "CASH_OUT", 250000.0, "C4", 0.0, 0.0, D, 500.0, 250500.0, 0, 0),
    (49, "CASH_OUT", 0.0, "C5", 0.0, 0.0, D, 0.0, 0.0, 1, 0),
    (2, "TRANSFER", 500.0, "M6", 500.0, 0.0, D, 0.0, 0.0, 1, 0),
    (2, "CASH_OUT", 300000.0, "c7", None, None, D, None, None, 0, 0),
    (3, "PAYMENT", 300000.0, "C8", 300000.0, 0.0, D, 0.0, 0.0, 0, 0),
    (4, "CASH_IN", 100.0, "C1", 0.0, 100.0, D, 1000.0, 900.0, 0, 0),
    (5, "DEBIT", 50.0, "C9", 80.0, 30.0, D, 10.0, 60.0, 0, 0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


@pytest.fixture(scope="module")
def stg(raw):
    return stage(raw)


@pytest.fixture(scope="module")
def mart(stg):
    return suspicious_activity(transaction_features(stg))


def test_flags_and_scores(mart):
    got = {
        (r.step_hour, r.origin_account, r.amount): (r.flag_zero_dest_balance, r.flag_origin_emptied, r.flag_large_amount, r.risk_score)
        for r in mart.collect()
    }
    assert got[(1, "C1", 200000.0)] == (1, 1, 1, 3)
    assert got[(24, "C2", 199999.99)] == (0, 1, 0, 1)
    assert got[(25, "C3", 9000.0)] == (0, 0, 0, 0)
    assert got[(48, "C4", 250000.0)] == (0, 1, 1, 2)
    assert got[(49, "C5", 0.0)] == (1, 0, 0, 1)
    assert got[(2, "M6", 500.0)] == (1, 1, 0, 2)
    assert got[(2, "c7", 300000.0)] == (0, 0, 1, 1)
    assert len(got) == 9


def test_balance_errors(mart):
    errs = {(r.origin_account, r.amount): (r.error_balance_orig, r.error_balance_dest) for r in mart.collect()}
    assert errs[("C4", 250000.0)][0] == pytest.approx(250000.0)
    assert errs[("C1", 200000.0)][1] == pytest.approx(200000.0)
    assert errs[("M6", 500.0)][1] == pytest.approx(500.0)
    assert errs[("c7", 300000.0)] == (None, None)


def test_scorecards_and_confusion(mart):
    fact = star.fact_transactions(mart)
    card = reports.scorecards(fact).first()
    assert (card.total_transactions, card.total_fraud, card.total_flagged) == (9, 4, 3)
    sweep = {r.threshold: r for r in evaluation.threshold_sweep(mart, (2, 3, 4)).collect()}
    assert (sweep[2].tp, sweep[2].fp, sweep[2].fn, sweep[2].tn) == (2, 1, 2, 4)
    assert (sweep[3].tp, sweep[3].fp, sweep[3].fn, sweep[3].tn) == (1, 0, 3, 5)
    assert sweep[4].precision is None
    assert sweep[2].recall >= sweep[3].recall >= sweep[4].recall


def test_dimensions(stg, mart):
    times = {r.step_hour: (r.day_number, r.hour_of_day) for r in star.dim_time(stg).collect()}
    assert len(times) == 10
    assert times[1] == (1, 0) and times[24] == (1, 23) and times[25] == (2, 0) and times[743] == (31, 22)
    accounts = {r.origin_account: r for r in star.dim_accounts(mart).collect()}
    assert len(accounts) == 7
    assert accounts["M6"].account_type == "merchant"
    assert accounts["c7"].account_type == "unknown"
    assert accounts["C3"].total_amount_sent == pytest.approx(29000.01)
    rates = {r.transaction_type: r.fraud_rate for r in star.dim_transaction_types(stg).collect()}
    assert rates == {"TRANSFER": 0.4, "CASH_OUT": 0.5, "PAYMENT": 0.0, "CASH_IN": 0.0, "DEBIT": 0.0}


def test_account_patterns(stg):
    assert [(r.origin_account, r.sub_threshold_transfers) for r in patterns.structuring(stg).collect()] == [("C3", 2)]
    repeats = [(r.origin_account, r.n) for r in patterns.repeat_accounts(stg).collect()]
    assert repeats == [("C3", 3), ("C1", 2)]
    velocity = sorted(
        (r.step_hour, r.amount, r.txn_number)
        for r in patterns.running_count(stg).where(F.col("origin_account") == "C3").collect()
    )
    # Rows 3 and 4 share step 25, so they take numbers 1 and 2 in either order.
    assert {v[2] for v in velocity[:2]} == {1, 2} and velocity[2] == (743, 10000.01, 3)


def test_clean_data_passes_all_checks(stg, mart):
    fact = star.fact_transactions(mart)
    report = checks.quality_report(
        stg, fact, star.dim_transaction_types(stg), star.dim_accounts(mart), star.dim_time(stg)
    ).collect()
    assert len(report) == 8 and all(r.passed for r in report)


def test_relationships_find_orphans(stg, mart):
    fact = star.fact_transactions(mart)
    types, accounts, times = star.dim_transaction_types(stg), star.dim_accounts(mart), star.dim_time(stg)
    counts = {
        r.check_name: r.failures
        for r in checks.relationship_check_counts(
            fact,
            types.where(F.col("transaction_type") != "CASH_OUT"),
            accounts.where(F.col("origin_account") != "C3"),
            times.where(F.col("step_hour") != 25),
        ).collect()
    }
    assert counts == {
        "relationships_transaction_type": 4,
        "relationships_origin_account": 3,
        "relationships_step_hour": 2,
    }


def test_dirty_rows_fail_staging_checks(spark, raw):
    base = list(ROWS[11])
    changes = [(2, None), (1, None), (1, "REFUND"), (3, None), (9, 2), (9, None), (6, None)]
    dirty = []
    for idx, value in changes:
        row = list(base)
        row[idx] = value
        dirty.append(tuple(row))
    stg = stage(raw.unionByName(spark.createDataFrame(dirty, RAW_SCHEMA)))
    failures = {r.check_name: r.failures for r in checks.staging_check_counts(stg).collect()}
    assert failures == {
        "not_null_amount": 1,
        "not_null_transaction_type": 1,
        "not_null_origin_account": 1,
        "accepted_values_transaction_type": 1,
        "accepted_values_is_fraud": 1,
    }
    rejected = checks.quarantine_staging_rows(stg).where("rejected").count()
    assert rejected == 5


def test_relationship_rows_once_per_failed_check(stg, mart):
    fact = star.fact_transactions(mart)
    types, accounts, times = star.dim_transaction_types(stg), star.dim_accounts(mart), star.dim_time(stg)
    rows = checks.check_relationships(
        fact,
        types.where(F.col("transaction_type") != "CASH_OUT"),
        accounts.where(F.col("origin_account") != "C3"),
        times.where(F.col("step_hour") != 25),
    ).collect()
    got = sorted((r.check_name, r.origin_account, r.step_hour) for r in rows)
    # Rows 3 and 4 (C3 at step 25) fail two checks each and so appear twice.
    assert sorted(c for c, _, _ in got).count("relationships_origin_account") == 3
    assert [(a, s) for c, a, s in got if c == "relationships_step_hour"] == [("C3", 25), ("C3", 25)]
    assert len([1 for c, _, _ in got if c == "relationships_transaction_type"]) == 4
    assert len(got) == 9
