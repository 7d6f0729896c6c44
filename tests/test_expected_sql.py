"""Every exactly defined job equals the DuckDB SQL that states its result, on sf0.01 and odd rows."""

from __future__ import annotations

import os

import pytest

from conftest import duck, rows_of, sql_rows
from payrisk.operators import checks, evaluation, investigation, patterns, reports, scoring, staging, star, web
from payrisk.plans import jobs
from payrisk.sources import landing, transactions
from payrisk.streaming import payments

CASES = {
    "scan_transactions": (jobs.scan_transactions, transactions.SCAN_TRANSACTIONS_SQL),
    "scan_columns": (jobs.scan_columns, transactions.SCAN_COLUMNS_SQL),
    "materialize_table": (jobs.materialize_table, scoring.SUSPICIOUS_ACTIVITY_SQL),
    "clustered_table": (jobs.clustered_table, transactions.SCAN_TRANSACTIONS_SQL),
    "clustered_filter_count": (jobs.clustered_filter_count, reports.COUNT_OF_TYPE_SQL),
    "land_payment_files": (jobs.land_payment_files, landing.LAND_PAYMENT_FILES_SQL),
    "apply_file_redeliveries": (jobs.apply_file_redeliveries, landing.APPLY_FILE_REDELIVERIES_SQL),
    "land_new_deliveries": (jobs.land_new_deliveries, landing.APPLY_FILE_REDELIVERIES_SQL),
    "delivery_audit": (jobs.delivery_audit, landing.DELIVERY_AUDIT_SQL),
    "safe_cast": (jobs.safe_cast, landing.STEP_TEXT_CAST_SQL),
    "stg_transactions": (jobs.stg_transactions, staging.STAGED_TRANSACTIONS_SQL),
    "fraud_bearing_types": (jobs.fraud_bearing_types, staging.FRAUD_BEARING_TYPES_SQL),
    "balance_error_features": (jobs.balance_error_features, staging.TRANSACTION_FEATURES_SQL),
    "int_transactions_features": (jobs.int_transactions_features, staging.TRANSACTION_FEATURES_SQL),
    "rule_zero_dest_balance": (jobs.rule_zero_dest_balance, scoring.RULE_ZERO_DEST_BALANCE_SQL),
    "rule_origin_emptied": (jobs.rule_origin_emptied, scoring.RULE_ORIGIN_EMPTIED_SQL),
    "rule_large_amount": (jobs.rule_large_amount, scoring.RULE_LARGE_AMOUNT_SQL),
    "risk_score": (jobs.risk_score, scoring.RISK_SCORE_SQL),
    "mart_suspicious_activity": (jobs.mart_suspicious_activity, scoring.SUSPICIOUS_ACTIVITY_SQL),
    "fct_transactions": (jobs.fct_transactions, star.FACT_TRANSACTIONS_SQL),
    "dim_time": (jobs.dim_time, star.DIM_TIME_SQL),
    "dim_accounts": (jobs.dim_accounts, star.DIM_ACCOUNTS_SQL),
    "dim_transaction_types": (jobs.dim_transaction_types, star.DIM_TRANSACTION_TYPES_SQL),
    "account_type": (jobs.account_type, star.ACCOUNT_TYPE_SQL),
    "missing_steps": (jobs.missing_steps, star.MISSING_STEPS_SQL),
    "fact_wide": (jobs.fact_wide, star.FACT_WIDE_SQL),
    "check_not_null": (jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (jobs.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (jobs.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    "quality_report": (jobs.quality_report, checks.QUALITY_REPORT_SQL),
    "quarantine_staging_rows": (jobs.quarantine_staging_rows, checks.QUARANTINE_STAGING_ROWS_SQL),
    "load_summary": (jobs.load_summary, reports.LOAD_SUMMARY_SQL),
    "fraud_pct_by_type": (jobs.fraud_pct_by_type, reports.FRAUD_PCT_BY_TYPE_SQL),
    "dashboard_scorecards": (jobs.dashboard_scorecards, reports.SCORECARDS_SQL),
    "dashboard_fraud_rate": (jobs.dashboard_fraud_rate, reports.FRAUD_RATE_BY_TYPE_SQL),
    "dashboard_time_series": (jobs.dashboard_time_series, reports.ACTIVITY_BY_STEP_SQL),
    "dashboard_hour_of_day": (jobs.dashboard_hour_of_day, reports.HOUR_OF_DAY_ACTIVITY_SQL),
    "daily_activity": (jobs.daily_activity, reports.DAILY_ACTIVITY_SQL),
    "type_hour_activity": (jobs.type_hour_activity, reports.TYPE_HOUR_ACTIVITY_SQL),
    "fraud_rate_by_account_type": (jobs.fraud_rate_by_account_type, reports.FRAUD_RATE_BY_ACCOUNT_TYPE_SQL),
    "star_join_types": (jobs.star_join_types, reports.TYPE_RATE_SUMMARY_SQL),
    "first_steps": (jobs.first_steps, reports.FIRST_STEPS_SQL),
    "types_by_fraud_rate": (jobs.types_by_fraud_rate, reports.TYPES_BY_FRAUD_RATE_SQL),
    "confusion_matrix": (jobs.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "precision_recall": (jobs.precision_recall, evaluation.PRECISION_RECALL_SQL),
    "threshold_sweep": (jobs.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    "score_label_counts": (jobs.score_label_counts, evaluation.SCORE_LABEL_COUNTS_SQL),
    "rule_hit_rates": (jobs.rule_hit_rates, evaluation.RULE_HIT_RATES_SQL),
    "rule_grid_sweep": (jobs.rule_grid_sweep, evaluation.RULE_GRID_SWEEP_SQL),
    "tune_large_amount_limit": (jobs.tune_large_amount_limit, evaluation.TUNE_LARGE_AMOUNT_LIMIT_SQL),
    "detector_scoreboard": (jobs.detector_scoreboard, evaluation.DETECTOR_SCOREBOARD_SQL),
    "legacy_flag_evaluation": (jobs.legacy_flag_evaluation, evaluation.LEGACY_FLAG_EVALUATION_SQL),
    "balance_error_summary": (jobs.balance_error_summary, patterns.BALANCE_ERROR_SUMMARY_SQL),
    "rule_drift_by_day": (jobs.rule_drift_by_day, evaluation.RULE_DRIFT_BY_DAY_SQL),
    "balance_error_rule_candidate": (jobs.balance_error_rule_candidate, evaluation.BALANCE_ERROR_RULE_CANDIDATE_SQL),
    "rules_with_balance_error": (jobs.rules_with_balance_error, evaluation.RULES_WITH_BALANCE_ERROR_SQL),
    "mule_fan_in": (jobs.mule_fan_in, patterns.MULE_FAN_IN_SQL),
    "destination_velocity_24h": (jobs.destination_velocity_24h, patterns.DESTINATION_VELOCITY_24H_SQL),
    "marts_from_files": (jobs.marts_from_files, landing.MARTS_FROM_FILES_SQL),
    "restated_figures": (jobs.restated_figures, landing.RESTATED_FIGURES_SQL),
    "landed_vs_loaded": (jobs.landed_vs_loaded, landing.LANDED_VS_LOADED_SQL),
    "structuring": (jobs.structuring, patterns.STRUCTURING_SQL),
    "structuring_by_day": (jobs.structuring_by_day, patterns.STRUCTURING_BY_DAY_SQL),
    "investigation_cases": (jobs.investigation_cases, investigation.INVESTIGATION_CASES_SQL),
    "fraud_rings": (jobs.fraud_rings, investigation.FRAUD_RINGS_SQL),
    "account_history_features": (jobs.account_history_features, investigation.ACCOUNT_HISTORY_FEATURES_SQL),
    "alert_to_fraud_lag": (jobs.alert_to_fraud_lag, patterns.ALERT_TO_FRAUD_LAG_SQL),
    "destination_type_mix": (jobs.destination_type_mix, patterns.DESTINATION_TYPE_MIX_SQL),
    "velocity_24h": (jobs.velocity_24h, patterns.VELOCITY_24H_SQL),
    "read_session_shards": (jobs.read_session_shards, web.SESSIONS_IN_RANGE_SQL),
    "sharded_daily_counts": (jobs.sharded_daily_counts, web.SESSIONS_PER_SHARD_SQL),
    "unnest_hits": (jobs.unnest_hits, web.UNNEST_HITS_SQL),
    "payment_funnel": (jobs.payment_funnel, web.PAYMENT_FUNNEL_SQL),
    "daily_session_tables": (jobs.daily_session_tables, web.DAILY_SESSIONS_SQL),
    "page_hits_by_day": (jobs.page_hits_by_day, web.PAGE_HITS_BY_DAY_SQL),
    "approx_top_pages": (jobs.approx_top_pages, web.HEAVY_HITTER_PAGES_SQL),
    "stream_score_payments": (jobs.stream_score_payments, star.FACT_TRANSACTIONS_SQL),
    "stream_hourly_activity": (jobs.stream_hourly_activity, reports.ACTIVITY_BY_STEP_SQL),
    "stream_confusion_counts": (jobs.stream_confusion_counts, evaluation.CONFUSION_MATRIX_SQL),
    "stream_structuring_alerts": (jobs.stream_structuring_alerts, payments.STRUCTURING_ALERTS_SQL),
    "stream_upsert_dim_accounts": (jobs.stream_upsert_dim_accounts, star.DIM_ACCOUNTS_SQL),
    "stream_land_files": (jobs.stream_land_files, landing.APPLY_FILE_REDELIVERIES_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_expected_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert rows_of(job(spark, sf001)) == sql_rows(con, sql)


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd-rows dataset next to the scale folders")
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_expected_sql_on_odd_rows(spark, name):
    # The odd dataset holds NULLs in every column, repeated rows and repeated keys.
    job, sql = CASES[name]
    assert rows_of(job(spark, ODD)) == sql_rows(duck(ODD), sql)
