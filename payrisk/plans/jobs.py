"""Named jobs over a dataset folder.

Each job takes a ``SparkSession`` and the folder holding the three raw tables
(``raw_transactions``, ``payment_file_lines`` and ``web_sessions`` as Parquet)
and returns a ``DataFrame``. Reports with a ``fact`` parameter read the fact stored
at that path instead of scoring the raw payments again. Jobs that store tables write them under the
session's store (see ``payrisk.sources.sinks``), one namespace per input
folder, and return the rows read back from storage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import (
    activity,
    checks,
    classifier,
    drift,
    evaluation,
    history,
    investigation,
    page_sequences as sequences,
    patterns,
    propagation,
    reports,
    round_trips as trips,
    sampling,
    scoring,
    similar_names,
    star,
    unusual_accounts as unusual,
    web,
)
from payrisk.operators.staging import keep_types, stage, transaction_features
from payrisk.plans.refresh import build_from_clean_rows, refresh_dashboards, refresh_marts as build_marts, trace_reports as store_and_trace
from payrisk.plans.releases import weekly_model_release as release_weekly
from payrisk.schema import (
    LARGE_AMOUNT_MINIMUM,
    RAW_COLUMNS,
    RAW_SCHEMA,
    STAGED_COLUMNS,
    STRUCTURING_HIGH,
    STRUCTURING_LOW,
    STRUCTURING_MIN_COUNT,
    SUSPICIOUS_THRESHOLD,
)
from payrisk.sources import landing as landing_ops
from payrisk.sources.sinks import dataset_store, read_stored, write_clustered, write_table
from payrisk.sources.transactions import (
    read_daily_tables,
    read_file_lines,
    read_sessions,
    read_transactions,
    scan_columns as scan_raw_columns,
    table_path,
    write_daily_tables,
)
from payrisk.streaming import landing as landing_stream
from payrisk.streaming import payments as payment_stream

SHARD_LO = "20260301"
SHARD_HI = "20260307"
SAMPLE_FRACTION = 0.04
SAMPLE_SEED = 7


# Inputs and models ---------------------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "raw_transactions"))


def _stg(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(_raw(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_features(_stg(spark, data_dir))


def _mart(
    spark: SparkSession,
    data_dir: str,
    large_amount_minimum: float = LARGE_AMOUNT_MINIMUM,
    threshold: int = SUSPICIOUS_THRESHOLD,
) -> DataFrame:
    return scoring.suspicious_activity(_features(spark, data_dir), large_amount_minimum, threshold)


def _fact(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The fact stored at ``stored`` if given, else scored from the raw payments."""
    if stored:
        return spark.read.parquet(stored).select(*star.FACT_COLUMNS)
    return star.fact_transactions(_mart(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_lines(spark, table_path(data_dir, "payment_file_lines"))


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sessions(spark, table_path(data_dir, "web_sessions"))


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_store(spark, data_dir)}/{name}"


# Scans and sinks -----------------------------------------------------------------------------


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw payment rows with the declared 11-column schema."""
    return _raw(spark, data_dir)


def scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and amount of every raw payment; the scan reads only those two columns."""
    return scan_raw_columns(spark, table_path(data_dir, "raw_transactions"), ("type", "amount"))


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scoring mart (replacing earlier contents) and return it read back."""
    return write_table(_mart(spark, data_dir), _store(spark, data_dir, "mart_suspicious_activity"))


def clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the raw payments ordered by type, so type filters skip files; return it read back."""
    return write_clustered(_raw(spark, data_dir), _store(spark, data_dir, "raw_transactions_by_type"), "type")


def clustered_filter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRANSFER rows counted in the raw table and in its stored clustered copy, which is made if there is none."""
    clustered = read_stored(spark, _store(spark, data_dir, "raw_transactions_by_type"), RAW_SCHEMA)
    if clustered.isEmpty():
        clustered = clustered_table(spark, data_dir)
    plain = reports.count_of_type(_raw(spark, data_dir), "TRANSFER")
    copy = reports.count_of_type(clustered, "TRANSFER")
    return plain.select(F.lit("plain").alias("source"), "rows").unionByName(
        copy.select(F.lit("clustered").alias("source"), "rows")
    )


def sample_keep_fraud(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Store a repeatable sample keeping every fraud row and a share of the others; return it read back.

    The sample's folder is laid out like a dataset folder, so every job can run on it.
    """
    sample = sampling.sample_keep_positives(_raw(spark, data_dir), fraction, seed)
    return write_table(sample, _store(spark, data_dir, "sample/raw_transactions.parquet")).select(*RAW_COLUMNS)


def marts_from_sample(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Build and store all marts from the stored fraud-keeping sample; returns the stored fact."""
    sample = sample_keep_fraud(spark, data_dir, fraction, seed)
    return build_from_clean_rows(sample, _store(spark, data_dir, "sample/marts"))


# Landing -------------------------------------------------------------------------------------


def land_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of CSV export files as the raw payments table; lines that do not parse go to quarantine."""
    return landing_ops.land_csv(spark, folder, _store(spark, folder, "csv/raw_payments"), _store(spark, folder, "csv/quarantine"))


def land_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed line once; store parsed rows and quarantined lines as two tables."""
    parsed = landing_ops.parse_payment_lines(_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = write_table(landing_ops.parsed_rows(parsed), _store(spark, data_dir, "landed/raw_payments"))
        write_table(landing_ops.quarantined_rows(parsed), _store(spark, data_dir, "landed/quarantine"))
    finally:
        parsed.unpersist()
    return stored


def apply_file_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the stored raw table by file; superseded rows are not kept."""
    table = _store(spark, data_dir, "raw_payments_merged")
    landing_ops.land_deliveries(_lines(spark, data_dir), table)
    return landing_ops.landed_rows(spark, table)


def land_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental run: land every delivery not committed yet, then read the stored table."""
    table = _store(spark, data_dir, "raw_payments_incremental")
    landing_ops.land_next(_lines(spark, data_dir), table)
    return landing_ops.landed_rows(spark, table)


def marts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all marts from the landed files; every fact row names its delivery and line."""
    lines = _lines(spark, data_dir)
    current = landing_ops.first_and_current(lines).where("is_current").select("delivery_id")
    parsed = landing_ops.parse_payment_lines(lines).join(current, "delivery_id", "left_semi")
    parsed = write_table(parsed, _store(spark, data_dir, "files/parsed_lines"))
    write_table(landing_ops.quarantined_rows(parsed), _store(spark, data_dir, "files/quarantine"))
    rows = landing_ops.parsed_rows(parsed)
    return build_from_clean_rows(rows, _store(spark, data_dir, "files/marts"), keys=("delivery_id", "line_number"))


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, payments, frauds and flags as first reported and after files were delivered again."""
    lines = _lines(spark, data_dir)
    versions = ("is_first", "is_current")
    # Stored first, so that each line is parsed once and not again for every check and sum.
    parsed = write_table(landing_ops.parsed_rows(landing_ops.parse_payment_lines(lines)), _store(spark, data_dir, "restated/parsed_lines"))
    rows = parsed.join(landing_ops.first_and_current(lines), "delivery_id")
    clean, _ = checks.split_staged(stage(rows, versions))
    return reports.restated_figures(scoring.suspicious_activity(transaction_features(clean)))


def landed_vs_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per elapsed hour, rows landed from the export files (current deliveries) against loaded raw rows."""
    return landing_ops.landed_vs_loaded(landing_ops.apply_redeliveries(_lines(spark, data_dir)), _raw(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed delivery: lines received, parsed and rejected, loader repeats, and whether it was superseded."""
    return landing_ops.delivery_audit(_lines(spark, data_dir))


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed data line's step text and its value as a 64-bit integer, NULL when the text is not one."""
    return landing_ops.step_text_cast(_lines(spark, data_dir))


# Models --------------------------------------------------------------------------------------


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments with clean column names; nothing cast, filtered or repaired."""
    return _stg(spark, data_dir)


def fraud_bearing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments of the two types fraud occurs in, TRANSFER and CASH_OUT."""
    return keep_types(_stg(spark, data_dir))


def balance_error_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-bearing payments with their origin and destination balance errors."""
    return _features(spark, data_dir)


def int_transactions_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features model: fraud-bearing payments with both balance errors."""
    return _features(spark, data_dir)


def _with_one_rule(spark: SparkSession, data_dir: str, index: int) -> DataFrame:
    return scoring.add_rule_flag(_features(spark, data_dir), scoring.rules()[index])


def rule_zero_dest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features plus the flag for a destination balance of zero before and after."""
    return _with_one_rule(spark, data_dir, 0)


def rule_origin_emptied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features plus the flag for an origin left at zero by a positive amount."""
    return _with_one_rule(spark, data_dir, 1)


def rule_large_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features plus the flag for an amount of at least 200,000."""
    return _with_one_rule(spark, data_dir, 2)


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, the three rule flags and their sum, the risk score."""
    return scoring.score(_features(spark, data_dir))


def mart_suspicious_activity(
    spark: SparkSession,
    data_dir: str,
    large_amount_minimum: float = LARGE_AMOUNT_MINIMUM,
    threshold: int = SUSPICIOUS_THRESHOLD,
) -> DataFrame:
    """The scoring mart: features, flags, risk score and the suspicious flag (score >= 2 by default)."""
    return _mart(spark, data_dir, large_amount_minimum, threshold)


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: one row per scored payment with its keys, measures, flags and label."""
    return _fact(spark, data_dir)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: each observed elapsed hour with its day number and hour of day."""
    return star.dim_time(_stg(spark, data_dir))


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account dimension: per origin account of the mart, volume, amount, frauds, flags and suspicious rate."""
    return star.dim_accounts(_mart(spark, data_dir))


def dim_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type dimension: per staged type, rows, frauds and fraud rate."""
    return star.dim_transaction_types(_stg(spark, data_dir))


def account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct origin account classed as customer, merchant or unknown."""
    return star.account_types(_stg(spark, data_dir))


def missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the documented range 1..743 in which no payment was loaded."""
    return star.missing_steps(spark, _stg(spark, data_dir))


def fact_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with the attributes of its hour, account and type."""
    stg, mart = _stg(spark, data_dir), _mart(spark, data_dir)
    return star.fact_wide(
        star.fact_transactions(mart), star.dim_time(stg), star.dim_accounts(mart), star.dim_transaction_types(stg)
    )


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    large_amount_minimum: float = LARGE_AMOUNT_MINIMUM,
    threshold: int = SUSPICIOUS_THRESHOLD,
) -> DataFrame:
    """Build, store and check the star schema; one status row per model and check."""
    store = f"{dataset_store(spark, data_dir)}/marts"
    return build_marts(_raw(spark, data_dir), store, large_amount_minimum, threshold)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact once, then build the five dashboard tables from the stored copy."""
    store = _store(spark, data_dir, "dashboards")
    fact = write_table(_fact(spark, data_dir), f"{store}/fct_transactions")
    # The account dimension reads only account, amount, label and flag, all in the fact.
    return refresh_dashboards(fact, star.dim_time(_stg(spark, data_dir)), star.dim_accounts(fact), store)


def trace_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the marts and six reports made from them; compare each report's totals with the raw payments."""
    return store_and_trace(_raw(spark, data_dir), _store(spark, data_dir, "traced"))


# Checks --------------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with a NULL amount, type or origin account, once per failed check."""
    return checks.check_not_null(_stg(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with an unknown type or a label other than 0 and 1, once per failed check."""
    return checks.check_accepted_values(_stg(spark, data_dir))


def _star(spark: SparkSession, data_dir: str):
    stg, mart = _stg(spark, data_dir), _mart(spark, data_dir)
    return (
        stg,
        star.fact_transactions(mart),
        star.dim_transaction_types(stg),
        star.dim_accounts(mart),
        star.dim_time(stg),
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose type, account or hour is missing from its dimension."""
    _, fact, types, accounts, times = _star(spark, data_dir)
    return checks.check_relationships(fact, types, accounts, times)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight data checks with their failure counts and outcome."""
    return checks.quality_report(*_star(spark, data_dir))


def quarantine_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean staged rows and rejected rows (with reasons) as two tables; return both, marked."""
    marked = checks.quarantine_staging_rows(_stg(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_rows = marked.where(~F.col("rejected")).select(*STAGED_COLUMNS)
        rejected_rows = marked.where(F.col("rejected")).select(*STAGED_COLUMNS, "reasons")
        clean = write_table(clean_rows, _store(spark, data_dir, "staged/clean"))
        rejected = write_table(rejected_rows, _store(spark, data_dir, "staged/quarantine"))
    finally:
        marked.unpersist()
    no_reasons = F.array().cast("array<string>")
    return clean.select(*STAGED_COLUMNS, no_reasons.alias("reasons"), F.lit(False).alias("rejected")).unionByName(
        rejected.withColumn("rejected", F.lit(True))
    )


# Reports -------------------------------------------------------------------------------------


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and summed fraud labels of the raw payments, to verify a load."""
    return reports.load_summary(_raw(spark, data_dir))


def fraud_pct_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud percentage of every raw payment type, highest first."""
    return reports.fraud_pct_by_type(_stg(spark, data_dir))


def dashboard_scorecards(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Headline totals of the fact: payments, frauds and flagged payments."""
    return reports.scorecards(_fact(spark, data_dir, fact))


def dashboard_fraud_rate(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Fraud rate per type in the fact, highest first."""
    return reports.fraud_rate_by_type(_fact(spark, data_dir, fact))


def dashboard_time_series(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Payments and frauds per elapsed hour of the fact."""
    return reports.activity_by_step(_fact(spark, data_dir, fact))


def dashboard_hour_of_day(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Payments and frauds per hour of the day through the time dimension."""
    return reports.hour_of_day_activity(_fact(spark, data_dir, fact), star.dim_time(_stg(spark, data_dir)))


def dashboard_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most-flagged accounts, larger senders first among equals."""
    return reports.top_flagged_accounts(star.dim_accounts(_mart(spark, data_dir)))


def daily_activity(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Payments, frauds and flagged payments per synthetic day."""
    return reports.daily_activity(_fact(spark, data_dir, fact), star.dim_time(_stg(spark, data_dir)))


def type_hour_activity(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Payments and frauds per type and hour of day, the cells of a heat map."""
    return reports.type_hour_activity(_fact(spark, data_dir, fact), star.dim_time(_stg(spark, data_dir)))


def fraud_rate_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, frauds, flags and fraud rate of customers, merchants and unknown accounts."""
    mart = _mart(spark, data_dir)
    return reports.fraud_rate_by_account_type(star.fact_transactions(mart), star.dim_accounts(mart))


def star_join_types(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Fact rows per type next to the type's fraud rate from the type dimension."""
    return reports.type_rate_summary(_fact(spark, data_dir, fact), star.dim_transaction_types(_stg(spark, data_dir)))


def first_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 30 hours of the time dimension."""
    return reports.first_steps(star.dim_time(_stg(spark, data_dir)))


def types_by_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type dimension ordered by fraud rate, highest first."""
    return reports.types_by_fraud_rate(star.dim_transaction_types(_stg(spark, data_dir)))


def riskiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accounts with the highest suspicious rate, busier ones first among equals."""
    return reports.riskiest_accounts(star.dim_accounts(_mart(spark, data_dir)))


# Evaluation ----------------------------------------------------------------------------------


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: int = SUSPICIOUS_THRESHOLD) -> DataFrame:
    """Payments per (suspicious flag, fraud label) pair of the mart."""
    return evaluation.confusion_matrix(_mart(spark, data_dir, threshold=threshold))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, FP, FN, TN, recall and precision of the suspicious flag."""
    return evaluation.precision_recall(_mart(spark, data_dir))


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = evaluation.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Confusion counts, recall and precision of the risk score at each threshold (2 and 3 by default)."""
    return evaluation.threshold_sweep(_mart(spark, data_dir), thresholds)


def score_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per (risk score, label) pair, from which any threshold's matrix follows."""
    return evaluation.score_label_counts(_mart(spark, data_dir))


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rule fires, how often on fraud, and its own precision and recall."""
    return evaluation.rule_hit_rates(_mart(spark, data_dir))


def rule_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision for every pair of large-amount minimum and score threshold."""
    return evaluation.rule_grid_sweep(_features(spark, data_dir))


def tune_large_amount_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The large-amount minimum (10,000 to 1,000,000) with the best F1 at threshold 2."""
    return evaluation.tune_large_amount_limit(_features(spark, data_dir))


def detector_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each rule, score threshold and the legacy flag catch, miss and cost in alerts, per type."""
    board = evaluation.detector_scoreboard(materialize_table(spark, data_dir))
    return write_table(board, _store(spark, data_dir, "detector_scoreboard"))


def legacy_flag_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy system flag and the rule-based flag, scored against the label."""
    return evaluation.legacy_flag_evaluation(_mart(spark, data_dir))


def prevalence_corrected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision estimated from a fraud-keeping sample by reweighting, next to the exact value."""
    return sampling.prevalence_corrected_precision(_raw(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store the model and the test-row scores, and report both AUCs."""
    mart = _mart(spark, data_dir)
    model = classifier.train(mart)
    model.write().overwrite().save(_store(spark, data_dir, "fraud_model"))
    scores = write_table(
        classifier.score_later_hours(model, mart).select(*STAGED_COLUMNS, "label", "risk_score", "fraud_score"),
        _store(spark, data_dir, "fraud_scores"),
    )
    return classifier.compare_with_rules(scores)


def weekly_model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the fraud model every week; release it if it ranks that week's frauds better than the one in use."""
    return release_weekly(_mart(spark, data_dir), _store(spark, data_dir, "weekly_models"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature and recent day, how far its distribution has moved from the hours the model learned from."""
    return drift.feature_drift(_mart(spark, data_dir))


def rule_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per synthetic day and rule: hits, hits on fraud, precision and recall."""
    return evaluation.rule_drift_by_day(_mart(spark, data_dir))


def balance_error_rule_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision of a candidate rule on the destination balance error."""
    return evaluation.balance_error_rule_candidate(_features(spark, data_dir))


def rules_with_balance_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold sweeps of the three-rule score and of the score with a destination-error rule."""
    return evaluation.rules_with_balance_error(_features(spark, data_dir))


def mule_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations receiving from at least three distinct origins in a day (money-mule pattern)."""
    return patterns.mule_fan_in(_features(spark, data_dir))


def balance_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile of the destination error for fraud and non-fraud."""
    return patterns.balance_error_quantiles(_features(spark, data_dir))


def balance_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean balance errors and the share of destination errors above 0.01 per type and label."""
    return patterns.balance_error_summary(_features(spark, data_dir))


# Account patterns ----------------------------------------------------------------------------


def largest_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest of every origin account's single largest payment."""
    return patterns.largest_per_account(_stg(spark, data_dir))


def largest_per_account_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origin account's single largest payment with its type."""
    return patterns.largest_per_account_all(_stg(spark, data_dir))


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 rows, by account and hour, of the running payment count per account."""
    return patterns.account_velocity(_stg(spark, data_dir))


def account_velocity_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its running position among its account's payments in time order."""
    return patterns.running_count(_stg(spark, data_dir))


def velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its account's payment count over the trailing 24 elapsed hours."""
    return patterns.velocity_24h(_stg(spark, data_dir))


def destination_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud-bearing payment with the payments its destination received in the trailing 24 hours."""
    return patterns.destination_velocity_24h(_features(spark, data_dir))


def destination_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination account, payments received by type and fraud-labelled ones."""
    return patterns.destination_type_mix(_stg(spark, data_dir))


def repeat_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten origin accounts with the most payments among those with more than one."""
    return patterns.repeat_accounts(_stg(spark, data_dir))


def structuring(
    spark: SparkSession,
    data_dir: str,
    lo: float = STRUCTURING_LOW,
    hi: float = STRUCTURING_HIGH,
    min_count: int = STRUCTURING_MIN_COUNT,
) -> DataFrame:
    """Accounts with at least two transfers of 9,000 to 10,000 (by default) over all time."""
    return patterns.structuring(_stg(spark, data_dir), lo, hi, min_count)


def investigation_cases(
    spark: SparkSession, data_dir: str, quiet_hours: int = investigation.QUIET_HOURS, fact: str | None = None
) -> DataFrame:
    """Each account's suspicious payments grouped into cases separated by quiet periods."""
    return investigation.investigation_cases(_fact(spark, data_dir, fact), quiet_hours)


def fraud_rings(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Accounts connected through fraud-labelled payments, with the size of their ring."""
    return investigation.fraud_rings(_fact(spark, data_dir, fact))


def account_history_features(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Each scored payment with its origin account's behaviour in earlier hours."""
    return investigation.account_history_features(_fact(spark, data_dir, fact), _stg(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk that spreads from accounts in fraud-labelled payments to the accounts they deal with."""
    return propagation.risk_propagation(_stg(spark, data_dir))


def round_trips(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Money that returns to its sender within 72 hours, through any number of other accounts."""
    return trips.round_trips(_fact(spark, data_dir, fact))


def account_risk_history(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Store each account's risk classes over time and every payment with the class valid at its hour; return the history."""
    store = _store(spark, data_dir, "risk_history")
    payments = _fact(spark, data_dir, fact)
    classes = write_table(history.class_hours(payments), f"{store}/class_hours")
    write_table(history.payments_with_class(payments, classes), f"{store}/payments")
    return write_table(history.account_risk_history(classes), f"{store}/classes")


def similar_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders who paid two accounts whose names differ by one character, as after a typing error."""
    return similar_names.similar_account_names(_stg(spark, data_dir))


def distinct_accounts_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small summary of each day's accounts; estimate from these the distinct accounts of 1, 7 and 31 days."""
    summaries = write_table(activity.daily_account_summaries(_stg(spark, data_dir)), _store(spark, data_dir, "daily_accounts"))
    return activity.distinct_accounts(summaries)


def rate_change_points(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Per transaction type, periods of days with one fraud rate; the rate changed lastingly where a period begins."""
    return activity.rate_change_points(_fact(spark, data_dir, fact))


def unusual_accounts(spark: SparkSession, data_dir: str, seed: int = 5, fact: str | None = None) -> DataFrame:
    """Store a forest of random cuts grown without labels; score how unlike all others each account behaves."""
    store = _store(spark, data_dir, "unusual_accounts")
    behaviour = write_table(unusual.account_behaviour(_fact(spark, data_dir, fact)), f"{store}/behaviour")
    forest = write_table(unusual.grow_forest(behaviour, seed), f"{store}/forest")
    return unusual.score_accounts(behaviour, forest)


def alert_to_fraud_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per structuring alert, the account's first fraud-labelled hour and the lag from the alert."""
    return patterns.alert_to_fraud_lag(_stg(spark, data_dir))


def structuring_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with two or more transfers of 9,000 to 10,000 within one synthetic day."""
    return patterns.structuring_by_day(_stg(spark, data_dir))


def approx_distinct_accounts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct origin accounts active per synthetic day."""
    return patterns.approx_distinct_accounts_by_day(_stg(spark, data_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per type."""
    return patterns.approx_amount_quantiles_by_type(_stg(spark, data_dir))


# Sessions ------------------------------------------------------------------------------------


def read_session_shards(spark: SparkSession, data_dir: str, lo: str = SHARD_LO, hi: str = SHARD_HI) -> DataFrame:
    """Sessions of the daily shards lo..hi (20260301 to 20260307 by default), with the shard's day."""
    return web.sessions_in_range(_sessions(spark, data_dir), lo, hi)


def sharded_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per daily shard from 20260301 to 20260307."""
    return web.sessions_per_shard(_sessions(spark, data_dir), SHARD_LO, SHARD_HI)


def daily_session_tables(spark: SparkSession, data_dir: str, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Store each day's sessions in a table named by the day; report on the tables from ``lo`` to ``hi``, or on all."""
    tables = _store(spark, data_dir, "sessions_by_day")
    write_daily_tables(_sessions(spark, data_dir), tables)
    return web.daily_sessions(read_daily_tables(spark, tables, lo, hi))


def page_sequences(spark: SparkSession, data_dir: str, least_share: float = 0.05) -> DataFrame:
    """Sequences of pages that at least a twentieth of all sessions visit in that order."""
    return sequences.page_sequences(_sessions(spark, data_dir), least_share)


def unnest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session hit with its position, number, type and page path."""
    return web.unnest_hits(_sessions(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str, day: str = SHARD_LO) -> DataFrame:
    """The 20 most-viewed pages of one daily shard (20260301 by default)."""
    return web.top_pages_in_shard(_sessions(spark, data_dir), day)


def top_pages_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most-viewed pages of the shards 20260301 to 20260307."""
    return web.top_pages_in_range(_sessions(spark, data_dir), SHARD_LO, SHARD_HI)


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that start, confirm and complete a payment, per daily shard and channel."""
    return web.payment_funnel(_sessions(spark, data_dir))


def page_hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per page and daily shard."""
    return web.page_hits_by_day(_sessions(spark, data_dir))


def approx_distinct_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct visitors per daily shard."""
    return web.approx_distinct_visitors_by_day(_sessions(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages holding at least 1% of all page views, with their view counts."""
    return web.heavy_hitter_pages(_sessions(spark, data_dir))


# Streams -------------------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = _store(spark, data_dir, f"streams/{name}")
    return f"{root}/table", f"{root}/checkpoint"


def _streamed(data_dir: str, name: str) -> str:
    # The table that batch jobs read, as a pattern: the file stream takes a single file only so.
    return table_path(data_dir, name).removesuffix("t") + "[t]"


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_stream.payment_stream(spark, _streamed(data_dir, "raw_transactions"), base_path=data_dir)


def stream_score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream arriving payments through scoring into an append-only fact table."""
    table, ckpt = _stream_paths(spark, data_dir, "scored_fact")
    return payment_stream.append_scored_fact(_payments(spark, data_dir), table, ckpt)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live payment and fraud counts per elapsed hour, revised as late payments arrive."""
    table, ckpt = _stream_paths(spark, data_dir, "hourly_activity")
    return payment_stream.live_hourly_activity(_payments(spark, data_dir), table, ckpt)


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live confusion matrix of the suspicious flag against the label."""
    table, ckpt = _stream_paths(spark, data_dir, "confusion_counts")
    return payment_stream.live_confusion_counts(_payments(spark, data_dir), table, ckpt)


def stream_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per account at the hour of its second transfer of 9,000 to 10,000."""
    table, ckpt = _stream_paths(spark, data_dir, "structuring_alerts")
    return payment_stream.structuring_alerts(_payments(spark, data_dir), table, ckpt)


def stream_upsert_dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account dimension kept current by merging arriving payments into per-account totals."""
    table, ckpt = _stream_paths(spark, data_dir, "dim_accounts")
    return payment_stream.live_account_dimension(_payments(spark, data_dir), table, ckpt)


def live_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigation cases kept current as payments arrive; quiet ones are closed."""
    table, ckpt = _stream_paths(spark, data_dir, "cases")
    return payment_stream.live_cases(_payments(spark, data_dir), table, ckpt)


def stream_land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed CSV deliveries into the raw table, applying re-deliveries and quarantine."""
    root = _store(spark, data_dir, "streams/landed_files")
    lines = landing_stream.file_line_stream(spark, _streamed(data_dir, "payment_file_lines"), base_path=data_dir)
    return landing_stream.land_file_stream(lines, f"{root}/table", f"{root}/checkpoint")
