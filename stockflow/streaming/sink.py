"""Idempotent upserts of micro-batches into partitioned Parquet tables.

A micro-batch touches few partitions of the result (late rows and
corrections land in a handful of weeks), so each upsert reads only the
partitions the batch touches (their values, few by design, prune the scan),
merges by key, and rewrites just those partitions with dynamic partition overwrite. The merge is a pure function of
(current rows, batch rows), so replaying a batch after a failure writes the
same result: together with the stream checkpoint this gives each batch an
effectively-once effect.

The merged rows are checkpointed (written to the shared checkpoint folder)
before the overwrite, because a plan may not overwrite the files it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.session import materialize

BUCKETS = 64


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def key_bucket(*keys: str, buckets: int = BUCKETS) -> Column:
    """A stable hash bucket of the key, for tables with no natural partition."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def partition_values(rows: DataFrame, partition: str) -> list:
    """The partitions that ``rows`` touch: weeks or hash buckets, so a short list."""
    return [r[0] for r in rows.select(partition).distinct().collect()]


def upsert(batch: DataFrame, path: str, key: Sequence[str], partition: str,
           newest_first: Sequence[Column] | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` by ``key``.

    With ``newest_first`` (ordering expressions), the row ordered first wins
    among the current and incoming rows of a key (e.g. greatest loaded_at);
    without it the incoming row replaces the current one.
    """
    spark = batch.sparkSession
    current = read_table_or_none(spark, path)
    incoming = batch.withColumn("_incoming", F.lit(1))
    if current is not None:
        current = (current.where(F.col(partition).isin(partition_values(batch, partition)))
                   .select(*batch.columns).withColumn("_incoming", F.lit(0)))
        incoming = current.unionByName(incoming)
    order = list(newest_first or []) + [F.col("_incoming").desc()]
    pick = Window.partitionBy(*key).orderBy(*order)
    merged = (incoming.withColumn("_pick", F.row_number().over(pick))
              .where(F.col("_pick") == 1).drop("_pick", "_incoming"))
    (materialize(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Overwrite the partitions present in ``rows`` with ``rows``."""
    (materialize(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
