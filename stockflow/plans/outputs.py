"""The weekly batch: stage the snapshot feed, build the five analytic outputs
and write them for the BI tool.

The staged fact is written first and the other four outputs are computed from
the written copy, so the feed is scanned and deduplicated once per run instead
of once per output, and the run survives losing executors after that point.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import metrics, reports, staging
from stockflow.policy import DEFAULT_POLICY, Policy
from stockflow.session import write_observed
from stockflow.sources.tables import csv_reader

OUTPUT_NAMES = ["fct_inventory_weekly", "dim_sku_summary", "dim_supplier_performance",
                "fct_expiry_risk", "fct_weekly_trend_national"]


def build_outputs(staged: DataFrame, p: Policy = DEFAULT_POLICY, as_of=None,
                  ordered: bool = True, only: str | None = None) -> dict[str, DataFrame]:
    """The five outputs over a staged fact (or just ``only``). ``as_of`` (a
    date) is the analysis date when already known; as a literal it also
    reaches the Parquet scan as a pushed filter. The SKU dimension
    materialises its small per-SKU frame when it is built."""
    at = staging.last_date(staged) if as_of is None else F.lit(as_of)
    builders = {
        "fct_inventory_weekly": lambda: staged,
        "dim_sku_summary": lambda: metrics.sku_summary(staged, p),
        "dim_supplier_performance": lambda: reports.supplier_performance(staged, ordered),
        "fct_expiry_risk": lambda: reports.expiry_risk(staged, at, p),
        "fct_weekly_trend_national": lambda: reports.weekly_trend(staged, ordered),
    }
    names = [only] if only else OUTPUT_NAMES
    return {name: builders[name]() for name in names}


def write_output(df: DataFrame, path: str, fmt: str) -> None:
    w = df.write.mode("overwrite")
    if fmt == "csv":
        # Values are written as they are: no trimming of padded text.
        (w.option("header", True).option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("dateFormat", "yyyy-MM-dd").csv(path))
    else:
        w.format(fmt).save(path)


def read_output(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    if fmt == "csv":
        reader = csv_reader(spark).option("dateFormat", "yyyy-MM-dd")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.format(fmt).load(path)


def stage_to_parquet_observed(raw: DataFrame, sku_master: DataFrame | None, path: str):
    """Write the staged fact to ``path`` (replacing it); returns the written
    copy and, observed during the same job, its row count and last week."""
    return write_observed(staging.stage_snapshots(raw, sku_master), path,
                          rows=F.count(F.lit(1)), last_date=F.max("week_start_date"))


def stage_to_parquet(spark: SparkSession, raw: DataFrame, sku_master: DataFrame | None, path: str) -> DataFrame:
    """Write the staged fact to ``path`` (replacing it) and return the written copy."""
    return stage_to_parquet_observed(raw, sku_master, path)[0]


def write_outputs(spark: SparkSession, raw: DataFrame, sku_master: DataFrame, out_dir: str,
                  p: Policy = DEFAULT_POLICY) -> dict[str, int]:
    """Write the five outputs as Parquet under ``out_dir`` (one folder each,
    replacing earlier runs); returns output name -> rows written, counted
    while writing."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in OUTPUT_NAMES}
    staged, info = stage_to_parquet_observed(raw, sku_master, paths["fct_inventory_weekly"])
    counts = {"fct_inventory_weekly": info["rows"]}
    rest = OUTPUT_NAMES[1:]

    def write(name: str) -> int:
        # Built inside the thread: the SKU dimension runs its own small jobs.
        df = build_outputs(staged, p, as_of=info["last_date"], ordered=False, only=name)[name]
        return write_observed(df, paths[name], rows=F.count(F.lit(1)))[1]["rows"]

    # The four outputs only read the written fact, so their jobs are submitted
    # together and Spark runs their stages side by side.
    with ThreadPoolExecutor(max_workers=len(rest)) as pool:
        counts.update(zip(rest, pool.map(write, rest)))
    return counts


def run_inventory_analytics(spark: SparkSession, raw: DataFrame, sku_master: DataFrame, out_dir: str,
                            p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the five outputs as Parquet and report the rows written per output."""
    counts = write_outputs(spark, raw, sku_master, out_dir, p)
    return spark.createDataFrame([(name, counts[name]) for name in OUTPUT_NAMES],
                                 "output_name string, row_count bigint")


def export_csv(spark: SparkSession, outputs: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each output as headered CSV (one folder each, replacing earlier
    exports; NULL as an empty field, dates as yyyy-MM-dd) and report the
    header and the data lines read back."""
    def export(item):
        name, df = item
        path = f"{out_dir.rstrip('/')}/{name}"
        write_output(df, path, "csv")
        return name, ",".join(df.columns), read_output(spark, path, "csv", df.schema).count()

    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        rows = list(pool.map(export, outputs.items()))
    return spark.createDataFrame(rows, "output_name string, header string, row_count bigint")


def materialize_tables(spark: SparkSession, outputs: dict[str, DataFrame], location: str,
                       database: str | None = None) -> DataFrame:
    """Create or replace one named table per output, stored under
    ``location/<name>``, and report the rows read back by table name.

    Tables are external with a fixed folder, so a rerun (even from a session
    whose catalog forgot the table) replaces the same data instead of failing
    on a leftover managed folder or leaving a second copy."""
    def save(item):
        name, df = item
        table = f"{database}.{name}" if database else name
        df.write.mode("overwrite").option("path", f"{location.rstrip('/')}/{name}").saveAsTable(table)
        return name, spark.table(table).count()

    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        rows = list(pool.map(save, outputs.items()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_orders(lines: DataFrame, location: str, database: str | None = None) -> None:
    """Publish a purchase run as tables, in place of the run before: ``supplier_orders``,
    one partition per active supplier (its order), and ``lines_without_supplier``.

    Each run writes to a new folder under ``location`` and only the table names move
    on to it, so orders sent earlier stay on record. The lines of a large supplier may
    be written by several tasks.
    """
    run = f"{location.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    active = F.col("supplier_status") == "active"
    prefix = f"{database}." if database else ""
    (lines.where(active).drop("supplier_status").hint("rebalance", "supplier_id")
     .write.mode("overwrite").partitionBy("supplier_id").option("path", f"{run}/orders").saveAsTable(f"{prefix}supplier_orders"))
    (lines.where(~active)
     .write.mode("overwrite").option("path", f"{run}/without-supplier").saveAsTable(f"{prefix}lines_without_supplier"))


__all__ = ["OUTPUT_NAMES", "build_outputs", "export_csv", "materialize_tables", "publish_orders", "run_inventory_analytics",
           "stage_to_parquet", "stage_to_parquet_observed", "write_outputs"]
