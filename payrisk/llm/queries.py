"""Jobs that run the training-data operators over whole tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import byte_pairs, decontamination, language, packing, quality, sharding, simhash, toxicity, vectors, whitening
from payrisk.llm.common import fold, settled
from payrisk.llm.main_text import with_main_text
from payrisk.sources.transactions import table_path

#: From this score on, a document counts as good or as toxic.
GOOD, TOXIC = 0.3, 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def labels_to_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that may be learned from: all but one fold in five."""
    return _table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, labels_to_learn(spark, data_dir))
    return _scored(quality.with_quality(documents, model), GOOD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, labels_to_learn(spark, data_dir))
    return _scored(toxicity.with_toxicity(documents, model), TOXIC)


def _scored(rows: DataFrame, least: float) -> DataFrame:
    return rows.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = with_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two folds in three."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.fit_profiles(documents.where(fold("doc_id", 3) != 1))
    found = language.with_language(documents.select("doc_id", "text"), profiles)
    return found.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("language.language").alias("lang_pred"), F.col("language.score").alias("score")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items found."""
    return decontamination.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group; the smallest id of a group is kept."""
    found = vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.95)
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the first four whitened components."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return whitening.with_whitened(rows, whitening.fit_whitening(rows))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes. Documents of like length and like script lie together."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.length("text").alias("letters")
    )
    # Both follow from the text alone, so that copies agree on them.
    dimensions = {"length": F.log2("size"), "script": F.try_divide("size", "letters")}
    placed = sharding.assign_shards(documents, "size", dimensions, F.col("text_crc32"), "doc_id", shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(documents: DataFrame) -> DataFrame:
    """Documents as pieces of at most 1024 tokens, with their places in training sequences."""
    pieces = packing.token_pieces(documents, capacity=1024).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(settled(pieces), capacity=1024)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_documents(_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as digests."""
    encoded = byte_pairs.with_token_ids(_table(spark, data_dir, "documents").select("doc_id", "text"))
    decoded = byte_pairs.with_text(encoded.select("doc_id", "ids"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
