"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps,
with their columns; the last one returns packed pieces of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.contamination import contaminated
from stockflow.llm.line_dedup import drop_repeated_lines
from stockflow.llm.near_duplicates import near_duplicate_groups
from stockflow.llm.packing import pack_sequences
from stockflow.llm.storage import stored
from stockflow.llm.toxicity import score_toxicity, train


def _own_columns(docs: DataFrame, added: tuple[str, ...], operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operate`` on the documents and return their own columns. Those with a name
    that the operator gives to what it ``added`` have another one meanwhile."""
    aside = {c: f"own {c}" for c in docs.columns if c.lower() in added}
    return operate(docs.withColumnsRenamed(aside)).select([F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, from a model of the labelled ones.

    Null and empty texts have the score of a text without toxic words. Rows with a
    null or repeated ``doc_id`` are scored like any other; equal texts stay or go together.
    """
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _own_columns(docs, ("score", "toxic_spans"), lambda d: score_toxicity(d, model).where(F.col("score") < 0.7))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines of 40 characters or more that five documents share stay in one of them,
    that with the largest ``doc_id``; ``n_chars`` follows the text.

    All rows stay. A null text becomes an empty one. Rows without a ``doc_id`` keep their lines.
    """
    kept = _own_columns(docs, ("n_lines", "n_dropped"), drop_repeated_lines)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def _without(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """Documents whose id is not among the ``doc_id`` of ``found``; rows without an id stay."""
    return docs.join(stored(found.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Texts without words, null ones included, are copies of nothing and stay, as do
    rows without a ``doc_id``. Rows that repeat an id stay or go together.
    """
    return _without(docs, near_duplicate_groups(docs).where(F.col("component_id") != F.col("doc_id")), "copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item in them.

    Null and empty texts hold none and stay, as do rows without a ``doc_id``.
    """
    return _without(docs, contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")), "leaks")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, similar documents together; every row is packed, one
    with a null or empty text as just its end token."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``, each written and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
