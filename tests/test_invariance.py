"""Results do not depend on the order of input rows or on the number of
shuffle partitions."""

import pytest
from compare import diff_frames
from pyspark.sql import functions as F

from stockflow.operators import ledger, metrics, staging
from stockflow.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return f"{test_data_dir}/odd"


def summary_and_ledger(spark, folder, shuffled: bool):
    raw = read_table(spark, folder, "stock_snapshots")
    moves = read_table(spark, folder, "stock_movements")
    master = read_table(spark, folder, "sku_master")
    if shuffled:
        raw = raw.repartition(7, "loaded_at").sortWithinPartitions(F.xxhash64(*raw.columns))
        moves = moves.repartition(5, "moved_at").sortWithinPartitions(F.xxhash64(*moves.columns))
    summary = metrics.sku_summary(staging.stage_snapshots(raw, master))
    led = ledger.stock_ledger(ledger.weekly_totals_from_log(moves), master)
    return summary.toPandas(), led.toPandas()


def test_row_order_and_partitioning_do_not_matter(spark, folder):
    base = summary_and_ledger(spark, folder, shuffled=False)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = summary_and_ledger(spark, folder, shuffled=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for a, b in zip(base, other):
        assert diff_frames(a, b) is None
