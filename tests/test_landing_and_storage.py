"""Landing of hand-written CSV lines, stored tables, restarts and streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from payrisk.plans import jobs
from payrisk.plans.refresh import refresh_marts
from payrisk.schema import FILE_LINE_SCHEMA, RAW_SCHEMA
from payrisk.sources import landing
from payrisk.sources.sinks import write_clustered, write_table
from payrisk.streaming import payments
from conftest import rows_of

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
T0 = dt.datetime(2026, 3, 1, 1, 30)


def lines_df(spark, deliveries):
    """deliveries: list of (delivery_id, file_name, landed_at, [lines])."""
    rows = []
    for delivery_id, file_name, landed_at, lines in deliveries:
        for i, line in enumerate(lines, start=1):
            rows.append((delivery_id, file_name, landed_at, i, line))
    return spark.createDataFrame(rows, FILE_LINE_SCHEMA)


# Made-up export lines covering the parsing rules.
LINES = [
    "﻿" + HEADER,
    "1,TRANSFER,100.50,C1,200.0,99.5,C2,0.0,100.5,0,0",
    " 2 ,CASH_OUT,1.5e+03,C3,2000,500,C4,,,1,0\r",
    '3,PAYMENT,10.0,"C5,6",10,0,M7,0,0,0,0',
    '4,PAYMENT,10.0,"say ""hi""",10,0,M7,0,0,2,0',
    "5,transfer,not_a_number,C8,1,1,C9,1,1,0,0",
    "6,TRANSFER,1,C8,1,1,C9,1,1,0",
    "7,TRANSFER,1,C8,1,1,C9,1,1,0,0,9",
    '8,TRANSFER,1,C"8,1,1,C9,1,1,0,0',
    "9223372036854775808,TRANSFER,1,C8,1,1,C9,1,1,0,0",
    "",
]


def test_parse_lines(spark):
    parsed = landing.parse_payment_lines(lines_df(spark, [(1, "exports/0001/txn_001_a.csv", T0, LINES)]))
    by_line = {r.line_number: r for r in parsed.collect()}
    assert set(by_line) == set(range(2, 11))
    ok = {n for n, r in by_line.items() if r.reason is None}
    assert ok == {2, 3, 4, 5}
    assert by_line[3].step == 2 and by_line[3].amount == 1500.0 and by_line[3].oldbalanceDest is None
    assert by_line[4].nameOrig == "C5,6"
    assert by_line[5].nameOrig == 'say "hi"' and by_line[5].isFraud == 2
    assert "amount" in by_line[6].reason
    assert "11 fields" in by_line[7].reason and "11 fields" in by_line[8].reason
    assert by_line[9].reason == "malformed quoting"
    assert "step" in by_line[10].reason


def test_redeliveries_replace_earlier_rows(spark):
    first = (1, "exports/0001/txn_001_a.csv", T0, [HEADER, LINES[1], LINES[2]])
    again = (2, "exports/0001/txn_001_a.csv", T0 + dt.timedelta(hours=3), [HEADER, LINES[1]])
    other = (3, "exports/0001/txn_001_b.csv", T0, [HEADER, LINES[3]])
    lines = lines_df(spark, [first, again, other])
    got = sorted((r.delivery_id, r.line_number) for r in landing.apply_redeliveries(lines).collect())
    assert got == [(2, 2), (3, 2)]
    audit = {r.delivery_id: r for r in landing.delivery_audit(lines.unionByName(lines.where("delivery_id = 3"))).collect()}
    assert audit[1].superseded and not audit[2].superseded and not audit[3].superseded
    assert audit[3].stored_twice and not audit[1].stored_twice
    assert (audit[1].data_lines, audit[1].parsed_lines, audit[1].rejected_lines) == (2, 2, 0)


def landed(spark, table):
    return sorted((r.delivery_id, r.line_number) for r in landing.landed_rows(spark, table).collect())


def test_deliveries_land_in_any_order_and_superseded_rows_go(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="landing-"), "t")
    first = (1, "exports/f 1=a.csv", T0, [HEADER, LINES[1], LINES[2]])
    other = (2, "f2", T0, [HEADER, LINES[3], LINES[6]])
    again = (3, "exports/f 1=a.csv", T0 + dt.timedelta(hours=1), [HEADER, LINES[1]])
    landing.land_deliveries(lines_df(spark, [first, other]), table)
    assert landed(spark, table) == [(1, 2), (1, 3), (2, 2)]
    for deliveries in ([again], [first], [first, again], [other, other]):
        landing.land_deliveries(lines_df(spark, deliveries), table)
        assert landed(spark, table) == [(2, 2), (3, 2)]
        assert {r.delivery_id for r in spark.read.parquet(table).collect()} == {2, 3}
    assert [(r.delivery_id, r.line_number) for r in landing.landed_quarantine(spark, table).collect()] == [(2, 3)]
    # A new delivery without any payment leaves none of its file.
    landing.land_deliveries(lines_df(spark, [(4, "f2", T0 + dt.timedelta(hours=1), [HEADER])]), table)
    assert landed(spark, table) == [(3, 2)]


def test_incremental_runs_take_a_backlog_in_turn(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="incremental-"), "t")
    deliveries = [(i, f"f{i % 3}", T0 + dt.timedelta(days=i), [HEADER, LINES[1], LINES[2]]) for i in range(1, 6)]
    lines, runs = lines_df(spark, deliveries), 0
    while landing.land_next(lines, table, window_hours=24):
        runs += 1
        assert runs <= 5
    assert runs == 5
    assert landed(spark, table) == sorted((r.delivery_id, r.line_number) for r in landing.apply_redeliveries(lines).collect())
    # An old hour's file from a second node lands late.
    late = lines_df(spark, [*deliveries, (9, "f9", T0, [HEADER, LINES[2]])])
    assert landing.land_next(late, table) and not landing.land_next(late, table)
    assert (9, 2) in landed(spark, table)


def test_late_lines_of_a_landed_delivery_are_landed(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    whole = lines_df(spark, [(1, "f1", T0, [HEADER, LINES[1], LINES[2], LINES[3]])])
    assert landing.land_next(whole.where("line_number <= 2"), table)
    assert landing.land_next(whole, table) and not landing.land_next(whole, table)
    landing.land_deliveries(whole.where("line_number = 3"), table)
    assert landed(spark, table) == [(1, 2), (1, 3), (1, 4)]


def test_write_table_replaces_contents(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    write_table(spark.range(5), path)
    assert write_table(spark.range(3), path).count() == 3


def test_clustered_copy_keeps_rows_and_orders_files(spark, sf001):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf001}/raw_transactions.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="clustered-"), "t")
    copy = write_clustered(raw, path, "type", partitions=4)
    assert copy.exceptAll(raw).count() == 0 and raw.exceptAll(copy).count() == 0
    per_file = copy.groupBy(F.input_file_name().alias("f")).agg(
        F.min("type").alias("lo"), F.max("type").alias("hi")
    ).orderBy("lo").collect()
    his = [r.hi for r in per_file if r.hi is not None]
    los = [r.lo for r in per_file if r.lo is not None]
    assert all(h <= l for h, l in zip(his, los[1:]))


def test_refresh_skips_models_after_failed_checks(spark, sf001):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf001}/raw_transactions.parquet")
    out = {r.item: r for r in refresh_marts(raw, tempfile.mkdtemp(prefix="marts-")).collect()}
    assert len(out) == 15
    assert out["stg_transactions"].status == "built" and out["stg_transactions"].rows == raw.count()
    assert any(out[c].status == "fail" for c in ("not_null_amount", "accepted_values_is_fraud"))
    assert out["fct_transactions"].status == "skipped" and out["fct_transactions"].rows is None
    assert out["relationships_step_hour"].status == "skipped"


def test_refresh_builds_and_stores_on_clean_data(spark, sf001):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf001}/raw_transactions.parquet")
    clean = raw.where(
        F.col("amount").isNotNull() & F.col("nameOrig").isNotNull()
        & F.col("type").isin("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT") & F.col("isFraud").isin(0, 1)
    )
    store = tempfile.mkdtemp(prefix="marts-")
    first = {r.item: (r.rows, r.status) for r in refresh_marts(clean, store).collect()}
    again = {r.item: (r.rows, r.status) for r in refresh_marts(clean, store).collect()}
    assert first == again
    assert all(status in ("built", "pass") for _, status in first.values())
    stored = spark.read.parquet(f"{store}/fct_transactions")
    assert stored.count() == first["fct_transactions"][0] == first["mart_suspicious_activity"][0]
    assert spark.table("dim_time").count() == first["dim_time"][0]


def test_dashboard_refresh_counts(spark, sf001):
    counts = {r.dashboard: r.rows for r in jobs.dashboard_refresh(spark, sf001).collect()}
    assert counts["dashboard_scorecards"] == 1 and counts["dashboard_top_accounts"] == 25
    assert counts["dashboard_time_series"] == jobs.dashboard_time_series(spark, sf001).count()
    assert counts["dashboard_hour_of_day"] == jobs.dashboard_hour_of_day(spark, sf001).count()


def test_streams_resume_without_repeats(spark, sf001):
    src = tempfile.mkdtemp(prefix="arrivals-")
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf001}/raw_transactions.parquet")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.mode("overwrite").parquet(f"{src}/part1")
    out = tempfile.mkdtemp(prefix="stream-out-")

    def run():
        stream = payments.payment_stream(spark, f"{src}/*", max_files_per_trigger=1)
        return payments.live_confusion_counts(stream, f"{out}/cells", f"{out}/ckpt")

    run()
    # More payments arrive; the restarted stream adds only them.
    halves[1].write.mode("overwrite").parquet(f"{src}/part2")
    got = {(r.is_suspicious, r.is_fraud): r.txns for r in run().collect()}
    again = {(r.is_suspicious, r.is_fraud): r.txns for r in run().collect()}
    exp = {(r.is_suspicious, r.is_fraud): r.txns for r in jobs.confusion_matrix(spark, sf001).collect()}
    assert got == exp == again


def test_scored_stream_appends_each_row_once(spark, sf001):
    first = jobs.stream_score_payments(spark, sf001).count()
    assert jobs.stream_score_payments(spark, sf001).count() == first == jobs.fct_transactions(spark, sf001).count()


def test_shard_folders_read_as_one_table(spark, sf001):
    from payrisk.sources.transactions import read_sessions, read_shard_folders

    root = tempfile.mkdtemp(prefix="shards-")
    sessions = read_sessions(spark, f"{sf001}/web_sessions.parquet")
    for day in ("20260301", "20260302", "20260308"):
        sessions.where(F.col("shard_day") == day).drop("shard_day").write.parquet(f"{root}/sessions_{day}")
    got = read_shard_folders(spark, f"{root}/sessions_*", "20260301", "20260307")
    counts = {r.day: r["count"] for r in got.groupBy("day").count().collect()}
    exp = {r.shard_day: r["count"] for r in sessions.where(F.col("shard_day").isin("20260301", "20260302")).groupBy("shard_day").count().collect()}
    assert counts == exp
    # Only the files of the two folders in range are scanned.
    got.collect()
    assert _scan_metric(got._jdf.queryExecution().executedPlan(), "numFiles") == sum(
        1 for day in ("20260301", "20260302") for f in os.listdir(f"{root}/sessions_{day}") if f.endswith(".parquet")
    )


def _scan_metric(node, name):
    total = 0
    if "Scan" in node.nodeName() and node.metrics().contains(name):
        total += node.metrics().apply(name).value()
    children = node.children()
    for i in range(children.size()):
        total += _scan_metric(children.apply(i), name)
    return total


def test_land_csv_parses_like_landed_lines(spark):
    src = tempfile.mkdtemp(prefix="csv-")
    # Made-up export files: the lines of the parsing test, one file with a byte-order mark and carriage returns.
    with open(os.path.join(src, "txn_001.csv"), "w", newline="") as f:
        f.write("\ufeff" + "\r\n".join(line.rstrip("\r") for line in [HEADER, *LINES[1:5]]) + "\r\n")
    with open(os.path.join(src, "txn_002.csv"), "w", newline="") as f:
        f.write("\n".join([HEADER, *LINES[5:], ""]))
    out = tempfile.mkdtemp(prefix="csv-out-")
    got = landing.land_csv(spark, src, f"{out}/raw", f"{out}/quarantine")
    parsed = landing.parse_payment_lines(lines_df(spark, [(1, "f", T0, LINES)]))
    assert sorted(got.collect()) == sorted(parsed.where("reason is null").select(got.columns).collect())
    bad = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.reason for r in bad.collect()) == sorted(r.reason for r in parsed.where("reason is not null").collect())


def test_numeric_text_is_parsed_strictly(spark):
    from payrisk.functions.columns import text_to_double, text_to_long

    texts = [" 42 ", "-7", "4.7", "abc", "9223372036854775808", "12\r", "1e3", " .5 ", "1.", "NaN", "0x2A", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.i, r.d) for r in df.select("t", text_to_long("t").alias("i"), text_to_double("t").alias("d")).collect()}
    assert got[" 42 "] == (42, 42.0) and got["-7"] == (-7, -7.0)
    assert got["4.7"] == (None, 4.7) and got["1e3"] == (None, 1000.0) and got[" .5 "] == (None, 0.5)
    assert got["1."] == (None, 1.0)
    for bad in ("abc", "12\r", "NaN", "0x2A", ""):
        assert got[bad] == (None, None)
    assert got["9223372036854775808"][0] is None


def test_structuring_alert_moves_earlier_with_a_late_row(spark):
    src, out = tempfile.mkdtemp(prefix="alerts-in-"), tempfile.mkdtemp(prefix="alerts-out-")

    def payments_file(name, rows):
        # Made-up transfers in the structuring band (and one outside it).
        full = [(s, t, a, acct, 0.0, 0.0, "C9", 0.0, 0.0, 0, 0) for s, t, a, acct in rows]
        spark.createDataFrame(full, RAW_SCHEMA).write.mode("overwrite").parquet(f"{src}/{name}")

    def run():
        stream = payments.payment_stream(spark, f"{src}/*", max_files_per_trigger=1)
        return {r.origin_account: r.alert_step for r in payments.structuring_alerts(stream, f"{out}/t", f"{out}/c").collect()}

    payments_file("a", [(10, "TRANSFER", 9500.0, "A"), (20, "TRANSFER", 9000.0, "A"), (3, "TRANSFER", 9999.0, "B")])
    assert run() == {"A": 20}
    payments_file("b", [(5, "TRANSFER", 10000.0, "A"), (4, "TRANSFER", 12000.0, "B"), (2, "TRANSFER", 9100.0, "B")])
    assert run() == {"A": 10, "B": 3}


def test_streamed_landing_resumes_and_applies_later_redeliveries(spark):
    from payrisk.streaming.landing import file_line_stream, land_file_stream

    src, out = tempfile.mkdtemp(prefix="lines-in-"), tempfile.mkdtemp(prefix="lines-out-")
    first = (1, "f1", T0, [HEADER, LINES[1], LINES[2]])
    other = (2, "f2", T0, [HEADER, LINES[3], LINES[6]])
    again = (3, "f1", T0 + dt.timedelta(hours=5), [HEADER, LINES[2]])

    def run():
        return land_file_stream(file_line_stream(spark, f"{src}/*", max_files_per_trigger=1), f"{out}/table", f"{out}/ckpt")

    lines_df(spark, [first, other]).write.parquet(f"{src}/part1")
    assert sorted((r.delivery_id, r.line_number) for r in run().collect()) == [(1, 2), (1, 3), (2, 2)]
    lines_df(spark, [again]).write.parquet(f"{src}/part2")
    assert sorted((r.delivery_id, r.line_number) for r in run().collect()) == [(2, 2), (3, 2)]
    quarantined = {(r.delivery_id, r.line_number) for r in landing.landed_quarantine(spark, f"{out}/table").collect()}
    assert quarantined == {(2, 3)}


def test_reports_read_a_stored_fact_when_given(spark, sf0001, tmp_path):
    stored = str(tmp_path / "fact")
    jobs.fct_transactions(spark, sf0001).write.parquet(stored)
    for report in (jobs.dashboard_scorecards, jobs.type_hour_activity, jobs.star_join_types):
        assert rows_of(report(spark, sf0001, fact=stored)) == rows_of(report(spark, sf0001))
    empty = str(tmp_path / "no-payments")
    spark.read.parquet(stored).limit(0).write.parquet(empty)
    assert jobs.dashboard_scorecards(spark, sf0001, fact=empty).first()[0] == 0


def test_live_cases_equal_cases_of_all_payments(spark, sf0001):
    src, out = tempfile.mkdtemp(prefix="cases-in-"), tempfile.mkdtemp(prefix="cases-out-")
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf0001}/raw_transactions.parquet")

    def run():
        stream = payments.payment_stream(spark, f"{src}/*", max_files_per_trigger=1)
        return payments.live_cases(stream, f"{out}/t", f"{out}/c")

    assert run_is_empty(run, src, raw)
    # Parts arrive out of order, with a restart before each.
    for n, part in enumerate(raw.randomSplit([0.4, 0.3, 0.3], seed=5)):
        part.write.parquet(f"{src}/{n}")
        found = run()
    expected = jobs.investigation_cases(spark, sf0001)
    assert rows_of(found.drop("status")) == rows_of(expected) == rows_of(run().drop("status"))
    now = raw.agg(F.max("step")).first()[0]
    assert {(r.last_step, r.status) for r in found.collect()} == {(r.last_step, "closed" if now - r.last_step > 24 else "open") for r in expected.collect()}
    assert found.columns == [*expected.columns, "status"]


def run_is_empty(run, src, raw):
    raw.limit(0).write.parquet(f"{src}/none")
    return run().isEmpty()
