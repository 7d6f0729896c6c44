"""Run one named job from the command line.

    python -m payrisk confusion_matrix /data/payments            # print the result
    python -m payrisk refresh_marts /data/payments --set large_amount_minimum=150000 --set threshold=3
    python -m payrisk threshold_sweep /data/payments --set thresholds=1,2,3 --output /out/sweep
    python -m payrisk --list                                      # every job with its description

The session comes from the usual Spark configuration (spark-submit, or
SPARK_CONF_DIR); stored tables go under ``payrisk.store.dir`` or
``<spark.checkpoint.dir>/payrisk``.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from pyspark.sql import SparkSession

from payrisk.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def parse_setting(text: str) -> tuple[str, object]:
    """``name=value`` with the value read as a Python literal when it is one (1,2,3 is a tuple)."""
    name, _, raw = text.partition("=")
    try:
        value = ast.literal_eval(raw)
    except (ValueError, SyntaxError):
        value = raw
    return name.strip(), value


def describe_jobs() -> str:
    """One line per job: its name and the first line of its description."""
    lines = []
    for name in job_names():
        doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
        lines.append(f"{name:34s} {doc}")
    return "\n".join(lines)


def main(argv: list[str] | None = None) -> None:
    given = sys.argv[1:] if argv is None else list(argv)
    if given[:1] == ["--list"]:
        print(describe_jobs())
        return
    parser = argparse.ArgumentParser(prog="python -m payrisk", description="Run a payrisk job on a dataset folder.")
    parser.add_argument("job", choices=job_names(), help="job name")
    parser.add_argument("data_dir", help="folder holding raw_transactions, payment_file_lines and web_sessions")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter, e.g. threshold=3"
    )
    args = parser.parse_args(given)
    job = getattr(jobs, args.job)
    settings = dict(parse_setting(s) for s in args.set)
    unknown = set(settings) - set(inspect.signature(job).parameters)
    if unknown:
        parser.error(f"{args.job} takes no parameter {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"payrisk-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **settings)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
