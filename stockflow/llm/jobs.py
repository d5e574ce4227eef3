"""The corpus operators applied to a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.contamination import contaminated
from stockflow.llm.licenses import license_notices
from stockflow.llm.line_dedup import drop_repeated_lines
from stockflow.llm.near_duplicates import near_duplicate_groups
from stockflow.llm.packing import pack_sequences
from stockflow.llm.pieces import encode_pieces
from stockflow.llm.private_data import private_spans
from stockflow.llm.quality import judge_quality
from stockflow.llm.sharding import balanced_shards
from stockflow.llm.token_counts import count_tokens
from stockflow.llm.toxicity import score_toxicity, train


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of near-equal bytes, equal texts together."""
    return (balanced_shards(_table(spark, data_dir, "documents"), n_shards=24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score per document. A third of the documents, told by a
    checksum of their id, never lend their labels and measure the accuracy."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs, labels.where(~held_out))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies (85 % of three-word shingles shared); the first of a group is kept."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), threshold=0.85, shingle_words=3)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return (pack_sequences(_table(spark, data_dir, "documents"), length=2048)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because at least five documents hold them, and a digest of the text that stays."""
    kept = drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and subword tokens of each document, and whether it exceeds 4096 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"), limit=4096)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the plain finds, and all spans, disguised ones included."""
    found = private_spans(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("plain_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text and whether it is kept; documents labelled as good are the trusted target."""
    trusted = _table(spark, data_dir, "labels").where(F.col("quality") == 1)
    return judge_quality(_table(spark, data_dir, "documents"), trusted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, one row per document and item."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose notices each document carries."""
    return license_notices(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of subword tokens of each document, with digests of their ids and of the text that they decode to."""
    return (encode_pieces(_table(spark, data_dir, "documents"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
