"""Risk propagation, round trips and risk history against plain versions of them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from payrisk.operators import history, propagation, round_trips
from payrisk.operators.history import account_risk_history, class_hours, payments_with_class
from payrisk.plans import jobs

PAID = "origin_account string, dest_account string, step_hour long, is_fraud long"
SMALLEST, LARGEST = -(1 << 63), (1 << 63) - 1


def plain_risks(payments):
    links = [(a, b) for a, b, *_ in payments] + [(b, a) for a, b, *_ in payments]
    leaving, seeds = defaultdict(int), {x for a, b, _, fraud in payments if fraud == 1 for x in (a, b)}
    for a, _ in links:
        leaving[a] += 1
    risk = dict.fromkeys(leaving, 0.0)
    for _ in range(200):
        received = defaultdict(float)
        for a, b in links:
            received[b] += risk[a] / leaving[a]
        risk = {a: 0.15 * (a in seeds) + 0.85 * received[a] for a in leaving}
    return risk, seeds


@pytest.mark.parametrize("links_at_once", [3, 100_000])
def test_risks_equal_plain_rounds(spark, links_at_once):
    draw = random.Random(4)
    payments = [(f"C{draw.randrange(60)}", f"C{draw.randrange(60)}", 1, int(draw.random() < 0.03)) for _ in range(150)]
    # One account deals with a third of all others.
    payments += [("hub", f"C{n}", 1, None) for n in range(40)] + [("C1", "C1", 1, 2), ("far", "away", 1, 0), ("self", "self", 1, 1)]
    rows = spark.createDataFrame([*payments, (None, "C1", 1, 1), ("C1", None, 1, 1)], PAID)
    risk, seeds = plain_risks(payments)
    found = {r.account: r for r in propagation.risk_propagation(rows, links_at_once=links_at_once).collect()}
    assert set(found) == set(risk) and {a for a, r in found.items() if r.is_seed} == seeds
    for account, r in found.items():
        assert abs(r.risk - risk[account]) <= max(0.002 * risk[account], 2e-5)
    assert found["far"].risk == found["away"].risk == 0
    assert sum(r.risk for r in found.values()) == pytest.approx(len(seeds))


def test_without_fraud_or_payments_there_is_no_risk(spark):
    assert [r.risk for r in propagation.risk_propagation(spark.createDataFrame([("a", "b", 1, 0)], PAID)).collect()] == [0, 0]
    assert propagation.risk_propagation(spark.createDataFrame([], PAID)).collect() == []


def test_risks_are_the_same_in_any_number_of_blocks(spark, monkeypatch):
    draw = random.Random(9)
    payments = [(f"C{draw.randrange(50)}", draw.choice(["hub", "hub2", f"C{draw.randrange(50)}"]), 1, int(n < 3)) for n in range(120)]
    monkeypatch.setattr(propagation, "PAYMENTS_A_BLOCK", 25)
    found = {r.account: r.risk for r in propagation.risk_propagation(spark.createDataFrame(payments, PAID), links_at_once=10).collect()}
    assert found == {account: pytest.approx(risk, rel=2e-3, abs=2e-5) for account, risk in plain_risks(payments)[0].items()}


def test_names_that_share_a_number_stay_apart(spark, monkeypatch):
    plain = propagation.account_key
    monkeypatch.setattr(propagation, "account_key", lambda account, salt: plain(account, salt) if salt else F.length(account).cast("long"))
    rows = spark.createDataFrame([("a", "b", 1, 1), ("c", "d", 1, 0)], PAID)
    assert {r.account: round(r.risk, 2) for r in propagation.risk_propagation(rows).collect()} == {"a": 1, "b": 1, "c": 0, "d": 0}


def test_rounds_store_no_accounts(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(propagation, "checkpointed", lambda rows: stored.append(rows.columns) or rows.localCheckpoint())
    rows = spark.createDataFrame([(f"C{n}", f"C{n * 7 % 40}", 1, int(n == 3)) for n in range(40)], PAID)
    assert propagation.risk_propagation(rows).count() == 40
    # Only the result is written, however many rounds there are.
    assert stored == [["account", "is_seed", "risk"]]


def plain_round_trips(payments, within=72):
    sent = defaultdict(set)
    for a, b, hour, _ in payments:
        if a and b and a != b and hour is not None:
            sent[a].add((hour, b))
    found = {}
    for start in sent:
        for first in {hour for hour, _ in sent[start]}:
            holders, count = {(b, first) for hour, b in sent[start] if hour == first}, 1
            while holders:
                count += 1
                holders = {(b, hour) for at, since in holders for hour, b in sent.get(at, ()) if since < hour <= first + within}
                back = [(hour, count) for b, hour in holders if b == start]
                found[start, first] = min([*back, found.get((start, first), (LARGEST + 1, 0))])
                holders = {(b, hour) for b, hour in holders if b != start}
    return {(*key, *best) for key, best in found.items() if best[1]}


@pytest.mark.parametrize("accounts, hours", [(5, 60), (12, 300), (30, 200)])
def test_round_trips_equal_plain_search(spark, accounts, hours):
    draw = random.Random(accounts)
    payments = [(f"C{draw.randrange(accounts)}", f"C{draw.randrange(accounts)}", draw.randrange(-hours // 3, hours), 0) for _ in range(70)]
    payments += [payments[0], (None, "C1", 3, 0), ("C1", None, 4, 0), ("C1", "C2", None, 0), ("C1", "C2", LARGEST - 1, 0), ("C2", "C1", LARGEST, 0), ("C3", "C4", SMALLEST, 0)]
    found = round_trips.round_trips(spark.createDataFrame(payments, PAID))
    assert found.columns == ["origin_account", "first_step", "return_step", "payments"]
    assert {tuple(r) for r in found.collect()} == plain_round_trips(payments)


def test_money_that_never_returns(spark):
    assert round_trips.round_trips(spark.createDataFrame([("a", "b", 1, 0), ("b", "c", 2, 0)], PAID)).collect() == []


SCORED = "origin_account string, step_hour long, risk_score long, is_fraud long, amount double"


def test_history_by_hand(spark):
    payments = [("A", 10, 2, 1, 1.0), ("A", 10, 1, 0, 2.0), ("A", 12, 3, 0, 3.0), ("A", 400, 0, None, 4.0), ("B", LARGEST, 3, 1, 5.0), ("C", SMALLEST, 1, 0, 6.0), (None, 1, 3, 1, 7.0), ("A", None, 3, 1, 8.0)]
    fact = spark.createDataFrame(payments, SCORED)
    classes = class_hours(fact)
    assert {tuple(r) for r in account_risk_history(classes).collect()} == {
        ("A", 0, 10, 10, 2, 1),
        ("A", 2, 11, 12, 1, 0),
        ("A", 3, 13, 180, 0, 0),
        ("A", 0, 181, None, 1, 0),
        ("B", 0, LARGEST, None, 1, 1),
        ("C", 0, SMALLEST, SMALLEST, 1, 0),
        ("C", 1, SMALLEST + 1, SMALLEST + 168, 0, 0),
        ("C", 0, SMALLEST + 169, None, 0, 0),
    }
    matched = {(r.amount, r.risk_class) for r in payments_with_class(fact, classes).collect()}
    assert matched == {(1.0, 0), (2.0, 0), (3.0, 2), (4.0, 0), (5.0, 0), (6.0, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_history_equals_its_sql(spark, sf001, scale):
    folder = sf001.replace("sf0.01", scale)
    assert rows_of(jobs.account_risk_history(spark, folder)) == sql_rows(duck(folder), history.ACCOUNT_RISK_HISTORY_SQL)
