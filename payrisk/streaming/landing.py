"""Streaming landing of CSV file deliveries into the raw payments table.

Each micro-batch of landed lines is upserted by file, so the stored table always equals the
current delivery of every file that has arrived, whatever the order. A replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.schema import FILE_LINE_SCHEMA
from payrisk.sources.landing import land_deliveries, landed_rows
from payrisk.streaming.payments import run_available


def file_line_stream(
    spark: SparkSession, path: str, base_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed export lines as a stream of arriving Parquet files (a folder, or a glob in ``base_path``)."""
    reader = spark.readStream.schema(FILE_LINE_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def land_file_stream(line_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Land everything that has arrived, then return the payment rows of the table."""
    run_available(line_stream.writeStream.foreachBatch(lambda lines, _: land_deliveries(lines, table)), checkpoint)
    return landed_rows(line_stream.sparkSession, table)
