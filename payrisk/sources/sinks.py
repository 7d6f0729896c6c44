"""Where stored tables live and how they are written.

Stored tables sit under one shared root. The root is read from the session:
``payrisk.store.dir`` if set, else ``<spark.checkpoint.dir>/payrisk``. Only a
local-mode session with neither setting gets a fresh folder of its own (as in
tests); a cluster session without a shared folder is an error, because a
machine-local folder would lose tables with their executor.

Writes replace the whole table (overwrite), and a table is always read back
from storage, so a rerun after a stop leaves the same contents as one
uninterrupted run.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

STORE_CONF = "payrisk.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions only when unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before storing tables"
        )
    local = tempfile.mkdtemp(prefix="payrisk-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, stored in the session's checkpoint folder and read from there.

    Later steps do not compute them again, and losing an executor costs only the tasks
    it was running.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_root(spark: SparkSession) -> str:
    """Root folder of all stored tables for this session."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/payrisk"


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """A store namespace per input dataset, so builds from different inputs never collide."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark)}/{key}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` at ``path``, replacing earlier contents, and return the stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows stored at a path or glob; none when nothing has been stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a model for SQL users without storing it; it stays a lazy plan."""
    df.createOrReplaceTempView(name)
    return df


def write_clustered(df: DataFrame, path: str, by: str = "type", partitions: int | None = None) -> DataFrame:
    """Store a copy ordered by ``by`` so filters on it skip files and row groups.

    Rows are range-partitioned on ``by`` plus a row hash: one very common value
    spreads over several files instead of one task, while every file still
    covers a narrow, sorted slice of ``by`` and its Parquet min/max statistics
    let a filter on ``by`` skip the rest. Every row is kept, NULLs included.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    keys = (F.col(by).asc_nulls_first(), F.col("_spread"))
    spread_rows = df.withColumn("_spread", spread)
    # Without an explicit count the shuffle-partition setting applies and adaptive
    # execution may merge small ranges.
    ranged = spread_rows.repartitionByRange(partitions, *keys) if partitions else spread_rows.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys).drop("_spread")
    ordered.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
