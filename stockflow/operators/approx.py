"""Approximate aggregates for very large catalogues (mergeable sketches).

``approx_count_distinct`` is a HyperLogLog++ sketch and ``percentile_approx``
a Greenwald-Khanna summary; both aggregate partially on each task and merge
small fixed-size states, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; keeps estimates
# well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, column: str, qs=(0.25, 0.5, 0.75)) -> DataFrame:
    """One row per q: an approximate ``q`` quantile of non-NULL ``column``."""
    arr = F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY)
    return (df.where(F.col(column).isNotNull()).agg(arr.alias("_v"))
            .select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                           F.col("_v").alias("value"))).alias("_z"))
            .select(F.col("_z.q").alias("q"), F.col("_z.value").alias("value")))


def approx_active_skus_per_week(raw: DataFrame) -> DataFrame:
    """Approximate distinct SKUs with a row each week."""
    return (raw.groupBy("week_start_date")
            .agg(F.approx_count_distinct("sku_id", DISTINCT_RSD).alias("active_skus"))
            .orderBy("week_start_date"))


def approx_distinct_skus_per_supplier(raw: DataFrame) -> DataFrame:
    """Approximate distinct SKUs per supplier over the whole history."""
    return (raw.groupBy("supplier_id")
            .agg(F.approx_count_distinct("sku_id", DISTINCT_RSD).alias("sku_count"))
            .orderBy("supplier_id"))


def approx_demand_quantiles_by_category(staged: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly usage per category."""
    q = F.percentile_approx("qty_used", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), QUANTILE_ACCURACY)
    return (staged.where(F.col("qty_used").isNotNull()).groupBy("category").agg(q.alias("_q"))
            .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
            .orderBy("category"))
