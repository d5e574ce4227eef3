"""Merging loads into the snapshot table: newest load wins, reapplying a load
or applying loads in another order leaves the same table. Rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from stockflow.operators.staging import KEY, RAW_COLUMNS, latest_versions
from stockflow.plans import batch
from stockflow.sources.tables import SNAPSHOT_SCHEMA
from stockflow.streaming import sink


def rows():
    w1, w2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    def r(week, sku, ending, loaded):
        return (week, sku, "n", "c", "W", 1, ending, 0.0, 0.0, ending, 1.0, 7.0, 10, None, loaded)
    day1 = [r(w1, "a", 5.0, dt.datetime(2024, 1, 8, 9)), r(w1, "b", 1.0, dt.datetime(2024, 1, 8, 9)),
            r(w1, "b", 1.0, dt.datetime(2024, 1, 8, 9))]
    day2 = [r(w1, "a", 4.0, dt.datetime(2024, 1, 9, 9)), r(w2, "a", 3.0, dt.datetime(2024, 1, 15, 9))]
    return day1, day2


def merge(spark, path, load):
    df = spark.createDataFrame(load, SNAPSHOT_SCHEMA)
    sink.upsert(latest_versions(df), path, KEY, "week_start_date", [F.col("loaded_at").desc()])


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(RAW_COLUMNS).collect())


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    day1, day2 = rows()
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    merge(spark, forward, day1)
    merge(spark, forward, day2)
    merge(spark, forward, day2)
    merge(spark, backward, day2)
    merge(spark, backward, day1)
    want = sorted(tuple(r) for r in latest_versions(spark.createDataFrame(day1 + day2, SNAPSHOT_SCHEMA))
                  .select(RAW_COLUMNS).collect())
    assert table(spark, forward) == want == table(spark, backward)
    assert len(want) == 3


def test_job_merges_each_load_day(spark, tmp_path, monkeypatch):
    day1, day2 = rows()
    spark.createDataFrame(day2 + day1, SNAPSHOT_SCHEMA).write.parquet(str(tmp_path / "feed" / "stock_snapshots.parquet"))
    merged, upsert = [], sink.upsert

    def watched(load, *args):
        merged.append(sorted({r.loaded_at.day for r in load.collect()}))
        upsert(load, *args)

    monkeypatch.setattr(sink, "upsert", watched)
    tables = [sorted(tuple(r) for r in batch.snapshot_upsert(spark, str(tmp_path / "feed"), str(tmp_path / f"t{n}"), n).collect()) for n in (9, 1, 0)]
    assert merged == [[8], [9], [15], [8, 9], [15], [8, 9, 15]]
    assert tables[0] == tables[1] == tables[2] and len(tables[0]) == 3
