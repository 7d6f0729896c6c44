"""Cases, rings, account history, funnel and scoreboard on small rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from payrisk.operators import evaluation, investigation, web
from payrisk.plans import jobs
from payrisk.schema import SESSION_SCHEMA

SEEN = dt.datetime(2026, 3, 1)
FACT = (
    "step_hour long, origin_account string, dest_account string, amount double, "
    "risk_score long, is_suspicious boolean, is_fraud long"
)


def fact_df(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_a_case_ends_after_a_quiet_period(spark):
    rows = [
        (1, "A", "X", 10.0, 2, True, 1),
        (25, "A", "Y", None, 3, True, 0),  # exactly 24 hours later: the same case
        (25, "A", "Y", None, 3, True, 0),
        (50, "A", None, None, 2, True, None),  # 25 hours later: a new case
        (30, "A", "Z", 5.0, 1, False, 1),
        (None, "A", "X", 1.0, 2, True, 1),
        (-(2**63), "B", "X", 1.0, 2, True, 0),
        (2**63 - 1, "B", "X", 2.0, 2, True, 0),
    ]
    got = {tuple(r) for r in investigation.investigation_cases(fact_df(spark, rows)).collect()}
    assert got == {
        ("A", 1, 25, 3, 10.0, 3, 2, 1),
        ("A", 50, 50, 1, None, 2, 0, 0),
        ("B", -(2**63), -(2**63), 1, 1.0, 2, 1, 0),
        ("B", 2**63 - 1, 2**63 - 1, 1, 2.0, 2, 1, 0),
    }


def test_rings_follow_chains_in_both_directions(spark):
    links = [("D", "C", 1.0), ("B", "C", 2.0), ("B", "C", 2.0), ("B", "a", None), ("S", "S", None), (None, "D", 9.0)]
    rows = [(1, a, b, amount, 0, False, 1) for a, b, amount in links] + [(1, "S", "a", 1.0, 3, True, 0)]
    got = {tuple(r) for r in investigation.fraud_rings(fact_df(spark, rows)).collect()}
    assert got == {(a, "B", 4, 4, 5.0) for a in "BCDa"} | {("S", "S", 1, 1, None)}


def test_history_never_looks_at_the_same_hour(spark):
    rows = [
        (5, "A", "X", 10.0, 2, True, 0),
        (5, "A", "X", 20.0, 0, False, 0),
        (9, "A", "X", 1.0, 0, False, 1),
        (9, "A", None, 2.0, 0, False, 1),
    ]
    fact = fact_df(spark, rows)
    other_type = fact_df(spark, [(7, "A", "M", None, 0, False, 0)])
    got = {tuple(r) for r in investigation.account_history_features(fact, fact.union(other_type)).collect()}
    assert got == {
        ("A", 5, "X", 10.0, 0, 0, None, None, 0, False),
        ("A", 5, "X", 20.0, 0, 0, None, None, 0, False),
        ("A", 9, "X", 1.0, 1, 3, 15.0, 2, 1, True),
        ("A", 9, None, 2.0, 1, 3, 15.0, 2, 1, False),
    }


def test_funnel_steps_count_only_in_order(spark):
    new, confirm, receipt = web.PAYMENT_STEPS

    def session(number, pages, channel="app"):
        hits = None if pages is None else [(i, kind, (page, None)) for i, (kind, page) in enumerate(pages)]
        return (number, "20260301", "1", SEEN, channel, hits)

    sessions = [
        session(1, [("PAGE", new + "?a=1#b"), ("EVENT", None), ("PAGE", confirm), ("PAGE", receipt + "#top")]),
        session(1, [("PAGE", new + "?a=1#b"), ("EVENT", None), ("PAGE", confirm), ("PAGE", receipt + "#top")]),
        session(2, [("PAGE", confirm), ("PAGE", new), ("PAGE", receipt)]),
        session(3, [("EVENT", new), ("PAGE", None)]),
        session(4, None),
        session(5, [], None),
    ]
    got = {tuple(r) for r in web.payment_funnel(spark.createDataFrame(sessions, SESSION_SCHEMA)).collect()}
    assert got == {("20260301", "app", 4, 2, 1, 1, 0.5), ("20260301", None, 1, 0, 0, 0, None)}


def test_scoreboard_has_all_rows_without_payments(spark, sf0001):
    board = evaluation.detector_scoreboard(jobs.mart_suspicious_activity(spark, sf0001).limit(0)).collect()
    assert len({(r.transaction_type, r.detector) for r in board}) == len(board) == 14
    assert {tuple(r)[2:] for r in board} == {(0, 0, 0, 0, 0.0, 0.0, None)}


def test_marts_of_the_sample_keep_every_fraud(spark, sf0001):
    sampled = jobs.marts_from_sample(spark, sf0001)
    clean = "amount is not null and origin_account is not null and coalesce(is_fraud, 0) in (0, 1)"
    whole = jobs.fct_transactions(spark, sf0001).where(clean)
    assert sampled.exceptAll(whole).isEmpty()
    assert whole.where("is_fraud = 1").exceptAll(sampled).isEmpty()
