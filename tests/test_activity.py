"""Similar names, distinct accounts over ranges of days, and periods of one fraud rate."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from payrisk.operators import activity
from payrisk.plans import jobs

PAID = "origin_account string, dest_account string, step_hour long, is_fraud long, transaction_type string"


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def test_distinct_accounts_of_any_range(spark, sf001):
    found = {(r.range_days, r.last_day): r.distinct_accounts for r in jobs.distinct_accounts_any_range(spark, sf001).collect()}
    accounts = {}
    for r in jobs.stg_transactions(spark, sf001).select("step_hour", "origin_account").where("step_hour IS NOT NULL").collect():
        accounts.setdefault(math.trunc((r.step_hour - 1) / 24) + 1, set()).add(r.origin_account)
    assert set(found) == {(n, day) for n in (1, 7, 31) for day in accounts}
    for (days, last), estimate in found.items():
        exact = len(set().union(*[accounts.get(d, set()) for d in range(last - days + 1, last + 1)]) - {None})
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_days_without_a_known_account(spark):
    rows = spark.createDataFrame([(None, "B", 1, 0, "X"), ("A", "B", 25, 0, "X"), ("A", "B", None, 0, "X")], PAID)
    found = activity.distinct_accounts(activity.daily_account_summaries(rows), (1, 2))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 0), (2, 1, 0), (1, 2, 1), (2, 2, 1)}


def cost(payments, frauds, starts):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(payments)]):
        n, f = sum(payments[a:b]), sum(frauds[a:b])
        total += 20 - 2 * sum(x * math.log(x / n) for x in (f, n - f) if x)
    return total


def test_periods_cost_least(spark):
    draw = random.Random(7)
    for _ in range(40):
        payments = [draw.randrange(1, 400) for _ in range(9)]
        rate = [draw.choice([0, 0.02, 0.3]) for _ in range(3)]
        frauds = [sum(draw.random() < rate[n // 3] for _ in range(p)) for n, p in enumerate(payments)]
        divisions = [[0, *c] for k in range(9) for c in combinations(range(1, 9), k)]
        assert cost(payments, frauds, activity.periods(payments, frauds)) == pytest.approx(min(cost(payments, frauds, d) for d in divisions), abs=1e-6)


def test_a_planted_change_is_found_and_a_steady_rate_has_one_period(spark):
    rows = [("A", "B", 24 * day + 1, int(n < (2 if day < 5 or kind == "steady" else 40)), kind) for day in range(10) if day != 7 for n in range(100) for kind in ("steady", "changed")]
    rows += [("A", "B", None, 1, "steady"), ("A", "B", 1, 2, "steady"), ("A", "B", 1, None, "steady")]
    found = activity.rate_change_points(spark.createDataFrame(rows, PAID))
    assert {tuple(r) for r in found.collect()} == {("steady", 1, 10, 900, 18, 0.02), ("changed", 1, 5, 500, 10, 0.02), ("changed", 6, 10, 400, 160, 0.4)}
