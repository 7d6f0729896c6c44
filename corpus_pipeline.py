"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, stored as Parquet, and
returns those it keeps with the same columns. The last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import decontamination, language, quality, queries, simhash
from payrisk.llm.common import fold
from payrisk.sources.sinks import store_root
from payrisk.sources.transactions import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, because they have no letters."""
    profiles = language.fit_profiles(docs.where(fold("doc_id", 3) != 1))
    found = language.with_language(docs, profiles, name="_found")
    return found.where(F.col("_found.language") != language.UNDETERMINED).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier marks as junk."""
    model = quality.fit_quality(docs, queries.labels_to_learn(spark, sf_dir))
    return quality.with_quality(docs, model, name="_score").where(F.col("_score") >= queries.GOOD).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle=4, radius=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence."""
    return queries.packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a dataset folder; each run stores its stages in a new folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    store = f"{store_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{store}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
