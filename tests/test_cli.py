"""The command-line runner."""

from __future__ import annotations

import tempfile

from payrisk.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "refresh_marts" in names and "confusion_matrix" in names and "stream_land_files" in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_to_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["precision_recall", sf0001, "--output", out])
    row = spark.read.parquet(out).first()
    assert row.tp + row.fn > 0


def test_parameters_reach_the_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/sweep"
    main(["threshold_sweep", sf0001, "--set", "thresholds=1,2,3", "--output", out])
    assert sorted(r.threshold for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_refresh_takes_minimum_and_threshold(spark, sf0001):
    from payrisk.plans import jobs

    strict = {r.item: r for r in jobs.refresh_marts(spark, sf0001, large_amount_minimum=150000.0, threshold=3).collect()}
    assert len(strict) == 15


def test_list_describes_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(job_names()) and all(len(line.split(None, 1)) == 2 for line in out)
