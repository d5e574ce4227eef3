"""CSV export and import round trips, and the five-output batch run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.plans import outputs as weekly_outputs
from stockflow.sources.tables import SNAPSHOT_SCHEMA, read_snapshot_csv


def feed(spark):
    # Made-up rows: a name with a comma and quotes, a line break, NULLs.
    rows = [
        (dt.date(2024, 1, 1), "A1", 'Bolt, "hex" 10', "Fasteners", "W1", 1, 10.0, 0.0, 2.0, 8.0, 5.0, 7.0, 10,
         "2024-03-01", dt.datetime(2024, 1, 8, 1)),
        (dt.date(2024, 1, 8), "A1", "Bolt\nlong", "Fasteners", "W1", 1, 8.0, 0.0, None, 8.0, None, None, 10,
         None, dt.datetime(2024, 1, 15, 1)),
        (dt.date(2024, 1, 8), "B2", "Glue", "Adhesives ", "W2", 99, 3.0, 1.0, 4.0, 0.0, 2.0, 14.0, 20,
         "n/a", dt.datetime(2024, 1, 15, 2)),
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_csv_export_round_trip(spark, tmp_path):
    df = feed(spark)
    report = weekly_outputs.export_csv(spark, {"feed": df}, str(tmp_path / "out")).collect()
    assert [(r.output_name, r.row_count) for r in report] == [("feed", 3)]
    assert report[0].header == ",".join(df.columns)
    back = weekly_outputs.read_output(spark, str(tmp_path / "out" / "feed"), "csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    again = weekly_outputs.export_csv(spark, {"feed": df}, str(tmp_path / "out")).collect()
    assert again[0].row_count == 3


def test_csv_reader_picks_columns_by_name(spark, tmp_path):
    df = feed(spark)
    shuffled = df.select(list(reversed(df.columns)))
    path = str(tmp_path / "shuffled")
    (shuffled.write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    back = read_snapshot_csv(spark, path)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())


def write_feed(df, path):
    df.write.mode("append").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    df, path = feed(spark).repartition(1), str(tmp_path / "feed")
    # Made-up text that is easily lost: padded, empty, quoted, of several lines, not ASCII.
    odd = ['  padded ', "", '""', '"quoted", once', "two\r\nlines\n", "Rohstoff für Öl 油", "NULL", None]
    names = df.sparkSession.createDataFrame([(f"N{i}", t) for i, t in enumerate(odd)], "sku_id string, odd string")
    more = names.crossJoin(df.limit(1).drop("sku_id", "sku_name")).withColumnRenamed("odd", "sku_name").select(df.columns)
    write_feed(df, path)
    write_feed(more.withColumn("note", F.lit("further column")).select("note", *sorted(df.columns)).repartition(3), path)
    back = read_snapshot_csv(spark, path)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.unionAll(more).collect()))


def test_csv_files_must_have_all_columns_and_dated_weeks(spark, tmp_path):
    df = feed(spark)
    write_feed(df, str(tmp_path / "short"))
    write_feed(df.drop("unit_cost"), str(tmp_path / "short"))
    with pytest.raises(ValueError, match="lacks the columns unit_cost"):
        read_snapshot_csv(spark, str(tmp_path / "short"))
    for i, week in enumerate(("2025-02-30", "01/02/2025", None)):
        write_feed(df.withColumn("week_start_date", F.lit(week).cast("string")), str(tmp_path / f"week{i}"))
        with pytest.raises(Exception, match="week_start_date is no date"):
            read_snapshot_csv(spark, str(tmp_path / f"week{i}")).collect()


def test_exported_empty_text_is_not_null(spark, tmp_path):
    df = feed(spark).select("sku_id", F.when(F.col("sku_id") == "A1", "").alias("sku_name"))
    weekly_outputs.write_output(df, str(tmp_path / "names"), "csv")
    back = weekly_outputs.read_output(spark, str(tmp_path / "names"), "csv", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_inventory_run_writes_five_outputs_and_overwrites(spark, tmp_path):
    df = feed(spark)
    master = spark.createDataFrame([("A1", "Fasteners")], "sku_id string, category string")
    first = {r.output_name: r.row_count for r in weekly_outputs.run_inventory_analytics(spark, df, master, str(tmp_path)).collect()}
    second = {r.output_name: r.row_count for r in weekly_outputs.run_inventory_analytics(spark, df, master, str(tmp_path)).collect()}
    assert first == second
    assert first == {"fct_inventory_weekly": 3, "dim_sku_summary": 2, "dim_supplier_performance": 2,
                     "fct_expiry_risk": 0, "fct_weekly_trend_national": 2}


def test_materialized_tables_replace_earlier_versions(spark, tmp_path):
    df = feed(spark)
    outputs = weekly_outputs.build_outputs(weekly_outputs.stage_to_parquet(spark, df, None, str(tmp_path / "fact")))
    for _ in range(2):
        report = {r.table_name: r.row_count for r in
                  weekly_outputs.materialize_tables(spark, outputs, str(tmp_path / "tables")).collect()}
    assert report["fct_inventory_weekly"] == 3
    assert spark.table("dim_sku_summary").count() == 2
