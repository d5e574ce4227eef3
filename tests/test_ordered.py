"""The bucketed global-order helpers equal a plain single-task computation,
on random values with ties, zeros and negatives."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockflow.functions.ordered import descending_order, exact_quantile

values = st.lists(st.one_of(st.sampled_from([0.0, 1.0, 2.5, -3.0, 1e6]),
                            st.floats(-1e9, 1e9, allow_nan=False, allow_infinity=False)),
                  min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_running(vals):
    order = sorted(range(len(vals)), key=lambda i: (-vals[i], f"k{i:03d}"))
    out, acc = {}, 0.0
    for rank, i in enumerate(order, start=1):
        acc += vals[i]
        out[f"k{i:03d}"] = (acc, rank)
    return out


@SETTINGS
@given(values)
def test_bucketed_running_sum_and_rank(spark, vals):
    df = spark.createDataFrame([(f"k{i:03d}", v) for i, v in enumerate(vals)], "k string, v double")
    want = expected_running(vals)
    placed = descending_order(df, "v", "k", "r", "s").collect()
    summed, ranked = {r.k: r.s for r in placed}, {r.k: r.r for r in placed}
    scale = max(1.0, sum(abs(v) for v in vals))
    for k, (acc, rank) in want.items():
        assert summed[k] == pytest.approx(acc, abs=1e-9 * scale)
        assert ranked[k] == rank


@SETTINGS
@given(values, st.sampled_from([0.0, 0.25, 0.5, 0.9, 1.0]), st.sampled_from([1, 5, 100]))
def test_quantile_with_any_number_of_values_left_to_sort(spark, vals, q, few):
    df = spark.createDataFrame([(v,) for v in [*vals, None]], "v double")
    got = exact_quantile(df, "v", q, few)
    assert got == pytest.approx(float(np.percentile(vals, q * 100)), rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("tie", [0.0, 3.0])
def test_huge_tie_group_is_split_by_key(spark, tie):
    rows = [(f"z{i:05d}", tie) for i in range(3000)] + [("big", 5.0), ("mid", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.k: r.s for r in descending_order(df, "v", "k", running_sum="s").collect()}
        ranks = {r.k: r.r for r in descending_order(df, "v", "k", "r").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got["big"] == 5.0 and got["mid"] == 9.0
    assert got["z00000"] == 9.0 + tie and got["z02999"] == 9.0 + 3000 * tie
    assert ranks["big"] == 1 and ranks["z00000"] == 3 and ranks["z02999"] == 3002
