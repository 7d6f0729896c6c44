"""Reading the raw payments table with its declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.schema import FILE_LINE_SCHEMA, RAW_SCHEMA, SESSION_SCHEMA

# A day-folder shard holds the session columns; its day comes from the folder name.
SESSION_SCHEMA_WITHOUT_DAY = T.StructType([f for f in SESSION_SCHEMA.fields if f.name != "shard_day"])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a dataset folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """All 11 raw columns with the declared types; never inferred."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def scan_columns(spark: SparkSession, path: str, columns: Sequence[str] = ("type", "amount")) -> DataFrame:
    """Only the named raw columns; the Parquet scan reads no others."""
    return read_transactions(spark, path).select(*columns)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV export lines, one row per text line."""
    return spark.read.schema(FILE_LINE_SCHEMA).parquet(path)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Daily session export with nested hits.

    Works on a single Parquet file holding a ``shard_day`` column and on a
    folder partitioned by ``shard_day=yyyyMMdd``; the day is declared a string
    either way, so filters on it prune whole shards in the partitioned layout.
    """
    return spark.read.schema(SESSION_SCHEMA).parquet(path)


def read_shard_folders(spark: SparkSession, pattern: str, lo: str, hi: str, schema=None) -> DataFrame:
    """Same-prefix tables stored as one folder per day (``<prefix>yyyyMMdd``), read as one.

    ``pattern`` globs the folders, e.g. ``/data/sessions_*``. The day suffix
    comes from each file's path as a string column ``day``; the filter on it
    is a filter on file metadata, so folders outside [lo, hi] are not read.
    """
    df = spark.read.schema(schema or SESSION_SCHEMA_WITHOUT_DAY).parquet(pattern)
    day = F.regexp_extract(F.col("_metadata.file_path"), r"_([0-9]{8})/[^/]*$", 1)
    return df.withColumn("day", day).where(day.between(F.lit(lo), F.lit(hi)))


def write_daily_tables(sessions: DataFrame, root: str) -> None:
    """Store each day's sessions as a table of its own under ``root``, in a folder named by the day.

    Days that are stored already are replaced; tables of other days are not touched. A session
    exported twice is stored once. ``read_daily_tables`` reads a range of days.
    """
    once = sessions.dropDuplicates(["session_id"])
    # Brings a day's rows together in files of a good size, and spreads a busy day over several.
    by_day = once.hint("rebalance", "shard_day").write.partitionBy("shard_day")
    by_day.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)


def read_daily_tables(spark: SparkSession, root: str, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Sessions of the tables named ``lo`` to ``hi``, both included; folders of other days are not read."""
    tables = read_sessions(spark, root)
    if lo is not None:
        tables = tables.where(F.col("shard_day") >= lo)
    if hi is not None:
        tables = tables.where(F.col("shard_day") <= hi)
    return tables


# DuckDB SQL stating the expected result for the scans.
SCAN_TRANSACTIONS_SQL = "select * from raw_transactions"
SCAN_COLUMNS_SQL = "select type, amount from raw_transactions"
