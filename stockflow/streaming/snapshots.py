"""Streaming jobs over the snapshot feed.

The feed lands as files in a folder, each holding one or more loads. Versions
of a SKU-week may arrive weeks late or be corrected later; no row is dropped
for lateness: the newest loaded_at always wins, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.staging import RAW_COLUMNS, latest_versions
from stockflow.sources.tables import SNAPSHOT_SCHEMA
from stockflow.streaming.sink import key_bucket, read_table_or_none, replace_partitions, upsert

KEY = ["sku_id", "week_start_date"]
# Load files per micro-batch: bounds a batch when a backlog has built up.
FILES_PER_BATCH = 100


def read_snapshot_stream(spark: SparkSession, source_dir: str,
                         files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(RAW_COLUMNS)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_snapshots(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                     files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Upsert every micro-batch into the current snapshot table (partitioned by
    week), newest loaded_at winning; processes what has landed, then stops."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(latest_versions(batch), table_dir, KEY, "week_start_date", [F.col("loaded_at").desc()])

    _run(read_snapshot_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(merge), checkpoint)


def current_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(RAW_COLUMNS)


def track_current_stock(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Keep, per SKU, its latest week and that week's newest ending stock.

    A streaming aggregation holds the state: the maximum of
    (week, loaded_at, ending_stock) orders by week, then by load time. Each
    micro-batch upserts the changed SKUs into the current-stock table."""
    latest = (read_snapshot_stream(spark, source_dir, files_per_batch)
              .groupBy("sku_id")
              .agg(F.max(F.struct("week_start_date", "loaded_at", "ending_stock")).alias("_latest"))
              .select("sku_id", F.col("_latest.week_start_date").alias("latest_week"),
                      F.col("_latest.ending_stock").alias("ending_stock"), key_bucket("sku_id").alias("_bucket")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table_dir, ["sku_id"], "_bucket")

    _run(latest.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def current_stock_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select("sku_id", "latest_week", "ending_stock")


def track_stockout_alerts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                          files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """One alert per SKU-week whose versions ever showed ending stock exactly 0:
    raised at the first such load, cleared when the newest version is non-zero.

    State per SKU-week lives in the streaming aggregation, so repeated rows and
    restarts never add alerts or move ``alerted_at``."""
    state = (read_snapshot_stream(spark, source_dir, files_per_batch)
             .groupBy(*KEY)
             .agg(F.min(F.when(F.col("ending_stock") == 0, F.col("loaded_at"))).alias("alerted_at"),
                  F.max(F.struct("loaded_at", "ending_stock")).alias("_newest"))
             .where(F.col("alerted_at").isNotNull())
             .select(*KEY, "alerted_at",
                     F.coalesce(F.col("_newest.ending_stock") != 0, F.lit(False)).alias("cleared")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table_dir, KEY, "week_start_date")

    _run(state.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def stockout_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select("sku_id", "week_start_date", "alerted_at", "cleared")


def weekly_totals(snapshots: DataFrame) -> DataFrame:
    """National totals per week over one row per SKU-week."""
    value = F.col("ending_stock") * F.col("unit_cost")
    return snapshots.groupBy("week_start_date").agg(
        F.sum("qty_used").alias("total_qty_used"),
        F.sum("qty_received").alias("total_qty_received"),
        F.sum(value).alias("total_stock_value"),
        F.count_if(F.col("ending_stock") == 0).alias("stockout_sku_count"),
        F.count(F.lit(1)).alias("active_sku_count"))


def track_weekly_trend(spark: SparkSession, source_dir: str, snapshot_dir: str, trend_dir: str,
                       checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Keep the national weekly trend current: each micro-batch upserts its
    versions into the snapshot table, then recomputes only the weeks it
    touched (partition-pruned) and replaces those weeks in the trend table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(latest_versions(batch), snapshot_dir, KEY, "week_start_date", [F.col("loaded_at").desc()])
        touched = batch.select("week_start_date").distinct()
        current = spark.read.parquet(snapshot_dir).join(touched, "week_start_date", "left_semi")
        replace_partitions(weekly_totals(current), trend_dir, "week_start_date")

    _run(read_snapshot_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(merge), checkpoint)


def weekly_trend_table(spark: SparkSession, trend_dir: str) -> DataFrame:
    t = spark.read.parquet(trend_dir)
    return t.select("week_start_date", "total_qty_used", "total_qty_received", "total_stock_value",
                    "stockout_sku_count", "active_sku_count").orderBy("week_start_date")


__all__ = ["current_snapshots", "current_stock_table", "ingest_snapshots", "read_snapshot_stream",
           "read_table_or_none", "stockout_alerts", "track_current_stock", "track_stockout_alerts",
           "track_weekly_trend", "weekly_totals", "weekly_trend_table"]
