"""The corpus pipeline on the small tables: columns stay, every stage decides, clean documents remain."""

from __future__ import annotations

import sys

from conftest import REPO

sys.path.insert(0, REPO)

import corpus_pipeline
from payrisk.sources.transactions import table_path


def test_stages(spark, sf0001):
    documents = spark.read.parquet(table_path(sf0001, "documents"))
    packed = corpus_pipeline.run(spark, sf0001)
    kept = packed.select("doc_id").distinct()
    assert kept.join(documents, "doc_id", "left_anti").count() == 0
    good = spark.read.parquet(table_path(sf0001, "labels")).where("quality = 1").count()
    assert 0.5 * good < kept.count() < documents.count()
    assert packed.where("length > 1024 OR offset + length > 1024").count() == 0


def test_only_letterless_documents_fail_the_language_stage(spark, sf0001):
    rows = [(1, "A text with letters", "en", "s", 19), (2, "12 34", "en", "s", 5), (3, None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, documents, sf0001)
    assert kept.columns == documents.columns and [r.doc_id for r in kept.collect()] == [1]
