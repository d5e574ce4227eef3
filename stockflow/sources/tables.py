"""Declared schemas of the inventory inputs and readers that apply them by name.

Columns are always picked by name and cast to the declared type, never by
position, so a feed with reordered or extra columns reads the same. Declaring
the schema also saves an inference pass over CSV input.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import parse_iso_date

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("week_start_date", T.DateType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("beginning_stock", T.DoubleType()),
    T.StructField("qty_received", T.DoubleType()),
    T.StructField("qty_used", T.DoubleType()),
    T.StructField("ending_stock", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("lead_time_days", T.DoubleType()),
    T.StructField("min_order_qty", T.LongType()),
    T.StructField("expiry_date", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

MOVEMENT_SCHEMA = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("moved_at", T.TimestampNTZType()),
    T.StructField("movement_type", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("doc_ref", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SKU_MASTER_SCHEMA = T.StructType([
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("min_order_qty", T.LongType()),
    T.StructField("opening_stock", T.DoubleType()),
    T.StructField("planned_weekly_demand", T.DoubleType()),
    T.StructField("planned_lead_days", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SUPPLIER_MASTER_SCHEMA = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("payment_terms_days", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("onboarded_on", T.DateType()),
])

SHELF_LIFE_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("shelf_life_days", T.IntegerType()),
])

PURCHASE_ORDER_SCHEMA = T.StructType([
    T.StructField("po_line_id", T.LongType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("ordered_on", T.DateType()),
    T.StructField("ordered_qty", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ORDER_RECEIPT_SCHEMA = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("po_line_id", T.LongType()),
])

CATEGORY_COST_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("ordering_cost", T.DoubleType()),
    T.StructField("holding_rate", T.DoubleType()),
])

SCHEMAS = {
    "stock_snapshots": SNAPSHOT_SCHEMA,
    "stock_movements": MOVEMENT_SCHEMA,
    "sku_master": SKU_MASTER_SCHEMA,
    "supplier_master": SUPPLIER_MASTER_SCHEMA,
    "shelf_life": SHELF_LIFE_SCHEMA,
    "purchase_orders": PURCHASE_ORDER_SCHEMA,
    "order_receipts": ORDER_RECEIPT_SCHEMA,
    "category_costs": CATEGORY_COST_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema.

    Parquet resolves columns by name, so extra or reordered columns in the
    files do not matter, and a declared schema skips reading every footer to
    infer one (a large share of driver time for small jobs)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Comma-separated values with a header, in which an empty field is null and a quoted empty one is empty text.

    Spark turns every field equal to ``nullValue`` into null, and by default that is
    the empty text; no value of these feeds holds the character used instead.
    Quoted values may hold line breaks, so a file is read as a whole, by one task;
    large feeds come as many files."""
    return spark.read.options(header=True, multiLine=True, escape='"', nullValue="\0", emptyValue="")


def csv_files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their columns. Only first lines are read."""
    files = [r.path for r in spark.read.format("binaryFile").load(path).where("length > 0").select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda file: tuple(csv_reader(spark).csv(file).columns), files)
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        groups.setdefault(header, []).append(file)
    return groups


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """The weekly snapshots in the headered CSV files under ``path``.

    Each file's own header says where its columns are, so files may order them
    differently and have further ones. A file that lacks a column is an error
    (except ``loaded_at``, which older files lack), and so is a ``week_start_date``
    that is no date as ``yyyy-MM-dd``, once it is read. ``expiry_date`` stays text for
    the staging step to parse leniently. Text is kept as it is: outer spaces,
    quotes, line breaks, and empty text apart from null.
    """
    parts = []
    for header, files in csv_files_by_header(spark, path).items():
        missing = [name for name in SNAPSHOT_SCHEMA.fieldNames() if name not in (*header, "loaded_at")]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        raw = csv_reader(spark).schema(T.StructType([T.StructField(name, T.StringType()) for name in header])).csv(files)
        parts.append(raw.select([F.col(f"`{name}`") if name in header else F.lit(None).cast("string").alias(name)
                                 for name in SNAPSHOT_SCHEMA.fieldNames()]))
    if not parts:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    week = F.coalesce(parse_iso_date("week_start_date"), F.raise_error(
        F.concat(F.lit("week_start_date is no date: "), F.coalesce("week_start_date", F.lit("null")))).cast("date"))
    return reduce(DataFrame.unionAll, parts).select(
        week.alias("week_start_date"), *(F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMA.fields[1:]))


class InventoryTables:
    """Lazy access to the inventory tables stored as Parquet in one folder;
    each table's DataFrame is created once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    @property
    def snapshots(self) -> DataFrame:
        return self._read("stock_snapshots")

    @property
    def movements(self) -> DataFrame:
        return self._read("stock_movements")

    @property
    def sku_master(self) -> DataFrame:
        return self._read("sku_master")

    @property
    def supplier_master(self) -> DataFrame:
        return self._read("supplier_master")

    @property
    def shelf_life(self) -> DataFrame:
        return self._read("shelf_life")

    @property
    def purchase_orders(self) -> DataFrame:
        return self._read("purchase_orders")

    @property
    def order_receipts(self) -> DataFrame:
        return self._read("order_receipts")

    @property
    def category_costs(self) -> DataFrame:
        return self._read("category_costs")
