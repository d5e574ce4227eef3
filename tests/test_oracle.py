"""Every batch job with oracle SQL equals DuckDB's answer on the small and the
odd tables (nulls, repeated rows, repeated keys)."""

import pytest
from compare import diff_frames
from conftest import duckdb_over

from stockflow.plans import batch
from stockflow.plans.oracle import oracle_queries

ORACLES = oracle_queries()
BATCH_JOBS = sorted(n for n in ORACLES if hasattr(batch, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_oracle(spark, folder, con, name):
    expected = con.execute(ORACLES[name]).df()
    got = getattr(batch, name)(spark, folder).toPandas()
    problem = diff_frames(got, expected)
    assert problem is None, f"{name}: {problem}"


def test_every_oracle_names_a_job():
    streaming = {"snapshot_stream_ingest", "current_stock_stream", "stockout_alert_stream",
                 "weekly_trend_stream", "movement_stream_weekly_totals", "movement_stream_running_stock"}
    assert set(ORACLES) - set(BATCH_JOBS) <= streaming


HEADLINE = ["snapshot_staging", "sku_summary", "supplier_performance", "expiry_risk", "weekly_trend",
            "stock_ledger"]


@pytest.fixture(scope="module")
def mid(test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", [n for n in HEADLINE if n in ORACLES])
def test_headline_jobs_match_oracle_at_larger_scale(spark, mid, name):
    folder, con = mid
    expected = con.execute(ORACLES[name]).df()
    got = getattr(batch, name)(spark, folder).toPandas()
    problem = diff_frames(got, expected)
    assert problem is None, f"{name}: {problem}"
