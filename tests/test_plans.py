"""Plan shape: projections and filters reach the Parquet scan, the hot path has
no Python evaluation, and no exchange funnels fact rows into one partition."""

import contextlib
import io
import re

import pytest

from stockflow.plans import batch


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return f"{test_data_dir}/sf0.001"


def explained(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_sku_summary_has_no_python_and_orders_only_per_sku_rows(spark, folder):
    text = explained(batch.sku_summary(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text
    # The fact is scanned and aggregated once, into a written per-SKU frame;
    # what follows reads only those rows and never gathers them in one task.
    assert "stock_snapshots.parquet" not in text
    for block in re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition", text):
        assert "sku_id#" not in block, block


def test_large_frames_never_order_all_rows_in_one_task(spark):
    from stockflow.functions.ordered import descending_order

    df = spark.range(1000).selectExpr("cast(id as string) as k", "cast(id % 7 as double) as v")
    plan = explained(descending_order(df, "v", "k", "r", "s"))
    for block in re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition", plan):
        assert "k#" not in block, block


def test_scan_reads_only_needed_columns(spark, folder):
    text = explained(batch.weekly_trend(spark, folder))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("sku_name" not in s and "expiry_date" not in s for s in schemas)


def test_filter_is_pushed_to_the_scan(spark, folder):
    text = explained(batch.snapshot_as_known_at(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(loaded_at", text)


def test_movement_totals_aggregate_before_the_shuffle(spark, folder):
    text = explained(batch.movement_weekly_totals(spark, folder))
    assert len(re.findall(r"HashAggregate", text)) >= 4


@pytest.fixture
def sorted_copies(monkeypatch):
    """How many frames are sorted as a whole and written in that order."""
    from stockflow.functions import ordered

    calls, sort = [], ordered.sorted_positions
    monkeypatch.setattr(ordered, "sorted_positions", lambda *a, **k: calls.append(a) or sort(*a, **k))
    return calls


@pytest.mark.parametrize("job, copies", [("stock_status", 0), ("stock_health", 0), ("executive_kpis", 0), ("replenishment_plan", 0),
                                         ("slow_movers", 0), ("dead_stock", 0), ("pareto_top_k", 0), ("pareto_curve", 1), ("sku_summary", 1)])
def test_all_skus_are_only_sorted_for_the_pareto_order(spark, folder, sorted_copies, job, copies):
    getattr(batch, job)(spark, folder).collect()
    assert len(sorted_copies) == copies


@pytest.fixture
def fact_scans(monkeypatch):
    """Plans of all frames that are written on the way, to count the scans of the feed."""
    from stockflow.operators import metrics

    plans, write = [], metrics.materialize_observed
    monkeypatch.setattr(metrics, "materialize_observed", lambda df, *a, **k: plans.append(explained(df)) or write(df, *a, **k))
    return plans


@pytest.mark.parametrize("job", ["dead_stock", "idle_capital", "sku_summary", "supplier_scorecard", "policy_backtest"])
def test_the_feed_is_scanned_once(spark, folder, fact_scans, job):
    fact_scans.append(explained(getattr(batch, job)(spark, folder)))
    assert sum(len(re.findall(r"Location: \w+ \[[^\]]*stock_snapshots", plan)) for plan in fact_scans) == 1


def test_the_master_is_joined_to_skus_and_not_to_weeks(spark, folder, fact_scans):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch.sku_summary(spark, folder)
        text = explained(batch.sku_statistics(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Join" not in fact_scans[0] and "sku_master" not in fact_scans[0]
    # The tree lists parents first: both aggregations lie below the join with the master.
    assert text.index("Join") < text.index("Aggregate")
