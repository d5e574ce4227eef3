"""Streaming jobs over the goods-movement log.

Each movement counts once however often and however late it arrives: clean
movements are merged by ``movement_id`` into a table partitioned by week, and
the result is recomputed for the weeks that a micro-batch touches. Replaying a
batch changes nothing. Movements that fail the staging checks go to a
quarantine folder through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import monday_of
from stockflow.operators.ledger import movement_reason
from stockflow.policy import DEFAULT_PERIOD, Period
from stockflow.sources.tables import MOVEMENT_SCHEMA
from stockflow.streaming.sink import partition_values, replace_partitions, upsert

# Load files per micro-batch: bounds a batch when a backlog has built up.
FILES_PER_BATCH = 100


def read_movement_stream(spark: SparkSession, source_dir: str,
                         files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(MOVEMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(MOVEMENT_SCHEMA.fieldNames())


def _validated(stream: DataFrame, period: Period) -> DataFrame:
    return stream.withColumn("reason", movement_reason(period))


def _follow(validated: DataFrame, summarise, table_dir: str, checkpoint: str) -> None:
    """Keep ``summarise(movements)`` at ``table_dir``, one partition per week;
    the clean movements themselves are kept beside it."""
    clean = (validated.where(F.col("reason").isNull())
             .select("movement_id", "sku_id", "warehouse_id", F.upper(F.trim("movement_type")).alias("movement_type"),
                     "quantity", "moved_at", monday_of("moved_at").alias("week_start_date")))
    movements_dir = f"{table_dir.rstrip('/')}_movements"

    def merge(batch: DataFrame, batch_id: int) -> None:
        weeks = partition_values(batch, "week_start_date")
        if weeks:
            upsert(batch, movements_dir, ["movement_id"], "week_start_date")
            touched = batch.sparkSession.read.parquet(movements_dir).where(F.col("week_start_date").isin(weeks))
            replace_partitions(summarise(touched), table_dir, "week_start_date")

    (clean.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _quarantine(validated: DataFrame, quarantine_dir: str, checkpoint: str) -> None:
    rejected = validated.where(F.col("reason").isNotNull())
    (rejected.writeStream.format("parquet").option("path", quarantine_dir)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def track_weekly_movements(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                           checkpoint: str, period: Period = DEFAULT_PERIOD,
                           files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Weekly issues, receipts and movement counts per SKU, kept current from
    the stream; rejected movements are written to ``quarantine_dir``."""
    validated = _validated(read_movement_stream(spark, source_dir, files_per_batch), period)
    _quarantine(validated, quarantine_dir, f"{checkpoint}/quarantine")
    kind = F.col("movement_type")
    _follow(validated, lambda moves: moves.groupBy("sku_id", "week_start_date").agg(
        F.sum(F.when(kind == "ISSUE", F.col("quantity")).otherwise(0.0)).alias("demand"),
        F.sum(F.when(kind == "RECEIPT", F.col("quantity")).otherwise(0.0)).alias("received"),
        F.count(F.lit(1)).alias("n_movements")), table_dir, f"{checkpoint}/totals")


def weekly_movements_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select("sku_id", "week_start_date", "demand", "received", "n_movements")


def track_book_stock(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                     period: Period = DEFAULT_PERIOD, files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Running book stock (receipts minus issues) and last movement time per
    SKU and store, from clean movements, each counted once."""
    signed = F.when(F.col("movement_type") == "RECEIPT", F.col("quantity")).otherwise(-F.col("quantity"))
    validated = _validated(read_movement_stream(spark, source_dir, files_per_batch), period)
    _follow(validated, lambda moves: moves.groupBy("sku_id", "warehouse_id", "week_start_date").agg(
        F.sum(signed).alias("net"), F.max("moved_at").alias("last_moved_at")), table_dir, checkpoint)


def book_stock_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return (spark.read.parquet(table_dir).groupBy("sku_id", "warehouse_id")
            .agg(F.sum("net").alias("book_stock"), F.max("last_moved_at").alias("last_moved_at")))
