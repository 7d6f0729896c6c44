"""Jobs whose result is not unique (ties, estimates, samples, models), checked by their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck
from payrisk.plans import jobs

STG = """select step as step_hour, type as transaction_type, amount, nameOrig as origin_account,
                isFraud as is_fraud from raw_transactions"""


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_largest_per_account_all(spark, sf001, con):
    got = {r.origin_account: (r.amount, r.transaction_type) for r in jobs.largest_per_account_all(spark, sf001).collect()}
    best = con.sql(f"select origin_account, max(amount) from ({STG}) s group by 1").fetchall()
    assert len(got) == len(best)
    for account, amount in best:
        assert got[account][0] == amount
    ties = con.sql(
        f"""select s.origin_account, s.transaction_type from ({STG}) s
            join (select origin_account, max(amount) m from ({STG}) x group by 1) b
              on s.origin_account is not distinct from b.origin_account
             and (s.amount = b.m or (b.m is null and s.amount is null))"""
    ).fetchall()
    allowed = {}
    for account, t in ties:
        allowed.setdefault(account, set()).add(t)
    assert all(got[a][1] in allowed[a] for a in got)


def test_largest_per_account_top(spark, sf001, con):
    got = sorted((r.amount for r in jobs.largest_per_account(spark, sf001).collect()), reverse=True)
    exp = [r[0] for r in con.sql(
        f"select max(amount) m from ({STG}) s group by origin_account order by m desc nulls last limit 20"
    ).fetchall()]
    assert got == exp


def _group_bounds(con):
    rows = con.sql(
        f"""select origin_account, step_hour, count(*) g,
                   coalesce(sum(count(*)) over (partition by origin_account order by step_hour nulls first
                        rows between unbounded preceding and 1 preceding), 0) k,
                   list(amount order by amount) amounts
            from ({STG}) s group by 1, 2"""
    ).fetchall()
    return {(a, s): (int(g), int(k), sorted(x for x in amts if x is not None)) for a, s, g, k, amts in rows}


def test_account_velocity_full_numbers_each_group(spark, sf001, con):
    bounds = _group_bounds(con)
    got = {}
    for r in jobs.account_velocity_full(spark, sf001).collect():
        got.setdefault((r.origin_account, r.step_hour), []).append((r.txn_number, r.amount))
    assert set(got) == set(bounds)
    for key, items in got.items():
        g, k, amounts = bounds[key]
        assert sorted(n for n, _ in items) == list(range(k + 1, k + g + 1))
        assert sorted(a for _, a in items if a is not None) == amounts


def test_account_velocity_first_rows(spark, sf001, con):
    bounds = _group_bounds(con)
    got = jobs.account_velocity(spark, sf001).collect()
    assert len(got) == 50
    ordered = sorted(bounds.items(), key=lambda kv: ((kv[0][0] is not None, kv[0][0] or ""), (kv[0][1] is not None, kv[0][1] or 0)))
    expected = []
    for (a, s), (g, k, _) in ordered:
        expected += [(a, s, k + i) for i in range(1, g + 1)]
        if len(expected) >= 50:
            break
    assert [(r.origin_account, r.step_hour, r.txn_number) for r in got] == expected[:50]


def test_velocity_is_stable_under_repartition(spark, sf001):
    from payrisk.operators.patterns import running_count
    from payrisk.operators.staging import stage
    from payrisk.sources.transactions import read_transactions, table_path

    stg = stage(read_transactions(spark, table_path(sf001, "raw_transactions")))
    a = running_count(stg).groupBy("origin_account", "step_hour").agg(F.sort_array(F.collect_list("txn_number")).alias("n"))
    b = running_count(stg.repartition(13)).groupBy("origin_account", "step_hour").agg(
        F.sort_array(F.collect_list("txn_number")).alias("n")
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeat_accounts(spark, sf001, con):
    got = sorted((r.n for r in jobs.repeat_accounts(spark, sf001).collect()), reverse=True)
    exp = [r[0] for r in con.sql(
        f"select count(*) n from ({STG}) s group by origin_account having count(*) > 1 order by n desc limit 10"
    ).fetchall()]
    assert got == exp


PAGES = """select h.page.pagePath as page, shard_day
           from (select shard_day, unnest(hits) h from web_sessions) x where h.type = 'PAGE'"""


@pytest.mark.parametrize(
    "job, where",
    [(jobs.top_pages, "shard_day = '20260301'"), (jobs.top_pages_range, "shard_day between '20260301' and '20260307'")],
)
def test_top_pages(spark, sf001, con, job, where):
    got = sorted((r.hits for r in job(spark, sf001).collect()), reverse=True)
    exp = [r[0] for r in con.sql(f"select count(*) c from ({PAGES}) p where {where} group by page order by c desc limit 20").fetchall()]
    assert got == exp


def test_top_and_riskiest_accounts_take_the_first_keys(spark, sf001):
    dim = jobs.dim_accounts(spark, sf001).collect()
    top = jobs.dashboard_top_accounts(spark, sf001).collect()
    keys = sorted(((-r.flagged_transactions, -(r.total_amount_sent or -math.inf)) for r in dim))[:25]
    assert sorted((-r.flagged_transactions, -(r.total_amount_sent or -math.inf)) for r in top) == keys
    risky = jobs.riskiest_accounts(spark, sf001).collect()
    keys = sorted(((-r.suspicious_rate, -r.total_transactions) for r in dim))[:20]
    assert sorted((-r.suspicious_rate, -r.total_transactions) for r in risky) == keys


def _within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2)


def test_approx_distinct(spark, sf001, con):
    exact = dict(con.sql(
        f"select cast(trunc((step_hour - 1) / 24) as bigint) + 1 d, count(distinct origin_account) from ({STG}) s group by 1"
    ).fetchall())
    got = {r.day_number: r.distinct_accounts for r in jobs.approx_distinct_accounts_by_day(spark, sf001).collect()}
    assert set(got) == set(exact) and all(_within(got[d], exact[d]) for d in exact)
    exact = dict(con.sql("select shard_day, count(distinct visitor_id) from web_sessions group by 1").fetchall())
    got = {r.day: r.visitors for r in jobs.approx_distinct_visitors_by_day(spark, sf001).collect()}
    assert set(got) == set(exact) and all(_within(got[d], exact[d]) for d in exact)


def _rank_ok(value, ordered, q):
    n = len(ordered)
    i = max(1, math.ceil((q - 0.01) * n))
    j = min(n, math.ceil((q + 0.01) * n))
    return ordered[i - 1] <= value <= ordered[j - 1]


def test_approx_quantiles(spark, sf001, con):
    values = {}
    for t, a in con.sql(f"select transaction_type, amount from ({STG}) s where amount is not null").fetchall():
        values.setdefault(t, []).append(a)
    for r in jobs.approx_amount_quantiles_by_type(spark, sf001).collect():
        ordered = sorted(values.get(r.transaction_type, []))
        if not ordered:
            assert r.p50 is None
            continue
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, ordered, q)


def test_balance_error_quantiles(spark, sf001, con):
    values = {}
    for label, e in con.sql(
        """select isFraud, oldbalanceDest + amount - newbalanceDest from raw_transactions
           where type in ('TRANSFER', 'CASH_OUT') and isFraud in (0, 1)"""
    ).fetchall():
        values.setdefault(label, [])
        if e is not None:
            values[label].append(e)
    got = jobs.balance_error_quantiles(spark, sf001).collect()
    assert {r.is_fraud for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.is_fraud])
        assert r.rows == len(ordered)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(v, ordered, q)


def test_sample_keeps_every_fraud_and_a_share_of_the_rest(spark, sf001, con):
    first = sorted(map(tuple, jobs.sample_keep_fraud(spark, sf001).collect()), key=str)
    sample = jobs.sample_keep_fraud(spark, sf001)
    # A rerun with the same seed replaces the stored sample with the same rows.
    assert sorted(map(tuple, sample.collect()), key=str) == first
    frauds = con.sql("select count(*) from raw_transactions where isFraud = 1").fetchall()[0][0]
    assert sample.where("isFraud = 1").count() == frauds
    f = 0.04
    for t, m in con.sql("select type, count(*) from raw_transactions where isFraud is distinct from 1 group by 1").fetchall():
        kept = sample.where(F.col("type").eqNullSafe(F.lit(t)) & ~F.coalesce(F.col("isFraud") == 1, F.lit(False))).count()
        assert abs(kept - f * m) <= 4 * math.sqrt(f * (1 - f) * m) + 1


def test_prevalence_corrected_precision(spark, sf001, con):
    r = jobs.prevalence_corrected_metrics(spark, sf001).first()
    fp_full = con.sql(
        """select count(*) from raw_transactions where type in ('TRANSFER', 'CASH_OUT') and isFraud = 0
           and ((case when oldbalanceDest = 0 and newbalanceDest = 0 then 1 else 0 end)
              + (case when newbalanceOrig = 0 and amount > 0 then 1 else 0 end)
              + (case when amount >= 200000 then 1 else 0 end)) >= 2"""
    ).fetchall()[0][0]
    f = 0.04
    assert abs(r.fp_estimate - fp_full) <= 4 * math.sqrt(fp_full * (1 - f) / f) + 1 / f


def test_fraud_classifier_ranks_at_least_as_well_as_rules(spark, sf001):
    r = jobs.fraud_classifier(spark, sf001).first()
    assert r.test_rows > 0 and r.test_frauds > 0
    assert 0.5 <= r.auc_rules <= 1 and r.auc_model >= r.auc_rules


def test_split_and_expand_counts(spark):
    from payrisk.operators.patterns import expand_counts, split_counts

    df = spark.createDataFrame([("a", 1), ("b", 5), ("c", 7)], "k string, c long")
    items = split_counts(df, "c", chunk=2).collect()
    assert sorted((r.k, r._chunk, r.c) for r in items if r.k == "c") == [("c", 0, 2), ("c", 1, 2), ("c", 2, 2), ("c", 3, 1)]
    starts = spark.createDataFrame([("b", 5, 10)], "k string, c long, first long")
    assert sorted(r.n for r in expand_counts(starts, "c", "first", "n").collect()) == list(range(10, 15))


def test_running_count_on_heavy_copies(spark):
    from payrisk.operators.patterns import running_count

    # Made-up rows: one account repeats one payment many times in one hour.
    rows = [("A", 5, 10.0)] * 40 + [("A", 3, 1.0), ("A", 5, 2.0), (None, None, None), (None, None, None)]
    stg = spark.createDataFrame(rows, "origin_account string, step_hour long, amount double")
    got = running_count(stg, buckets=4, chunk=7).collect()
    a = sorted((r.step_hour, r.txn_number) for r in got if r.origin_account == "A")
    assert a[0] == (3, 1) and sorted(n for s, n in a if s == 5) == list(range(2, 43))
    assert sorted(r.txn_number for r in got if r.origin_account is None) == [1, 2]
