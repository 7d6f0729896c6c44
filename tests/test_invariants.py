"""Laws that tie the models together, on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from payrisk.plans import jobs


def test_row_counts_agree_across_models(spark, sf001):
    fact = jobs.fct_transactions(spark, sf001).count()
    assert fact == jobs.mart_suspicious_activity(spark, sf001).count()
    assert fact == jobs.confusion_matrix(spark, sf001).agg(F.sum("txns")).first()[0]
    assert fact == jobs.dim_accounts(spark, sf001).agg(F.sum("total_transactions")).first()[0]
    assert fact == jobs.score_label_counts(spark, sf001).agg(F.sum("txns")).first()[0]
    assert fact == jobs.fact_wide(spark, sf001).count()


def test_recall_never_rises_with_the_threshold(spark, sf001):
    from payrisk.operators.evaluation import threshold_sweep

    rows = threshold_sweep(jobs.mart_suspicious_activity(spark, sf001), (0, 1, 2, 3, 4)).collect()
    recalls = [r.recall for r in rows]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    assert len({r.tp + r.fn for r in rows}) == 1 and len({r.fp + r.tn for r in rows}) == 1


def test_dashboards_agree(spark, sf001):
    card = jobs.dashboard_scorecards(spark, sf001).first()
    by_hour = jobs.dashboard_time_series(spark, sf001).agg(F.sum("txns"), F.sum("frauds")).first()
    assert card.total_transactions == by_hour[0] and card.total_fraud == by_hour[1]
    by_type = jobs.dashboard_fraud_rate(spark, sf001).agg(F.sum("txns")).first()[0]
    assert by_type == card.total_transactions
    daily = jobs.daily_activity(spark, sf001).agg(F.sum("flagged")).first()[0]
    null_steps = jobs.fct_transactions(spark, sf001).where("step_hour IS NULL AND is_suspicious").count()
    assert daily + null_steps == card.total_flagged


def test_quality_report_counts_match_check_rows(spark, sf001):
    report = {r.check_name: r.failures for r in jobs.quality_report(spark, sf001).collect()}
    rows = jobs.check_not_null(spark, sf001).unionByName(jobs.check_accepted_values(spark, sf001))
    counted = {r.check_name: r["count"] for r in rows.groupBy("check_name").count().collect()}
    for name, failures in report.items():
        assert counted.get(name, 0) == failures


def test_structuring_by_day_never_exceeds_all_time(spark, sf001):
    total = {r.origin_account: r.sub_threshold_transfers for r in jobs.structuring(spark, sf001).collect()}
    for r in jobs.structuring_by_day(spark, sf001).collect():
        assert r.sub_threshold_transfers <= total[r.origin_account]


def test_batch_and_streaming_structuring_alerts_agree(spark, sf001):
    from payrisk.operators.patterns import structuring_alert_steps

    batch = {r.origin_account: r.alert_step for r in structuring_alert_steps(jobs.stg_transactions(spark, sf001)).collect()}
    streamed = {r.origin_account: r.alert_step for r in jobs.stream_structuring_alerts(spark, sf001).collect()}
    assert batch == streamed and len(batch) > 0
