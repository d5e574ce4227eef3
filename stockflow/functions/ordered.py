"""Order statistics over a whole frame without a one-partition window.

A running sum "ordered by value over the whole table" (the Pareto curve), a
unique rank in that order and an exact interpolated percentile all need a
global order. Spark plans a window with no PARTITION BY, or an exact
``percentile`` aggregate, in a single task.

So for the first two the frame is sorted with Spark's distributed sort: range partitioning on the
full sort key (value, then key) balances the partitions by sampling, so even a
huge group of tied values is split by key. The sorted rows are written once with
their partition index and in-partition position; per-partition counts and sums
(one row per partition, so small) give each partition's offset; the global
position or running sum is the offset plus the in-partition one. Everything
stays in the JVM, and a re-executed task reads the same written positions. A
percentile needs no sorted copy: counting narrows the range that it lies in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_positions(df: DataFrame, order: list[Column], amount: Column | None = None) -> DataFrame:
    """``df`` sorted by ``order`` across the cluster, with ``_part`` (partition
    of the sort), ``_pos`` (position inside it), ``_offset`` (rows in all
    earlier partitions) and, when ``amount`` is given, ``_amount`` and
    ``_amount_offset`` (its sum over all earlier partitions)."""
    from stockflow.session import materialize

    sorted_df = df.orderBy(*order)
    if amount is not None:
        sorted_df = sorted_df.withColumn("_amount", amount)
    ordered = materialize(sorted_df.withColumn("_part", F.spark_partition_id())
                          .withColumn("_pos", F.monotonically_increasing_id()
                                      - F.shiftleft(F.col("_part").cast("long"), 33)))
    aggs = [F.count(F.lit(1)).alias("_size")]
    if amount is not None:
        aggs.append(F.sum("_amount").alias("_part_amount"))
    sizes = ordered.groupBy("_part").agg(*aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    cols = ["_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")]
    if amount is not None:
        cols.append(F.coalesce(F.sum("_part_amount").over(before), F.lit(0.0)).alias("_amount_offset"))
    # One row per partition of the sort: the window and the broadcast are small.
    return ordered.join(F.broadcast(sizes.select(*cols)), "_part")


def _descending(value: str, key: str) -> list[Column]:
    return [F.col(value).desc(), F.col(key).asc()]


def descending_order(df: DataFrame, value: str, key: str, rank: str | None = None, running_sum: str | None = None) -> DataFrame:
    """Place every row in the order of ``value`` descending, then ``key`` ascending.

    Adds ``rank``, the unique position from 1, and ``running_sum``, the sum of
    ``value`` over all rows up to this one (a ROWS frame, so tied values get
    distinct sums in the order of their keys), as far as they are named. Both come
    from the same sort. ``value`` must not be NULL for a running sum.
    """
    placed = sorted_positions(df, [F.col(value).desc(), F.col(key).asc()], F.col(value) if running_sum else None)
    if running_sum:
        inside = (Window.partitionBy("_part").orderBy("_pos")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        placed = placed.withColumn(running_sum, F.col("_amount_offset") + F.sum("_amount").over(inside))
    if rank:
        placed = placed.withColumn(rank, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
    return placed.drop("_part", "_pos", "_offset", "_amount", "_amount_offset")


def exact_quantile(df: DataFrame, value: str, q: float, few: int = 20_000) -> float | None:
    """The ``q`` quantile of non-NULL ``value``, linearly interpolated between order
    statistics (PERCENTILE_CONT); None when there is no value.

    Nothing is sorted but the last ``few`` values: the range is narrowed around the
    wanted position by estimates, and counts tell which side of them it lies on.
    """
    values = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if not n:
        return None
    place = q * (n - 1)
    at, fraction = int(place), place - int(place)
    low = _value_at(values, n, at, few)
    if not fraction:
        return low
    up_to, above = values.agg(F.count_if(F.col("v") <= low), F.min(F.when(F.col("v") > low, F.col("v")))).first()
    return low if up_to > at + 1 else low + (above - low) * fraction


def _value_at(values: DataFrame, n: int, at: int, few: int) -> float:
    """The value at position ``at`` (from 0) of the sorted column ``v`` of ``n`` rows."""
    v = F.col("v")
    while n > few:
        near = [max(0.0, at / n - 0.001), min(1.0, at / n + 0.001)]
        low, high = values.agg(F.percentile_approx(v, near, 10_000)).first()[0]
        # In each round, at least the rows that equal an estimate are done with.
        parts = [v < low, v == low, (v > low) & (v < high), (v == high) & (v > low), v > high]
        counts = values.agg(*map(F.count_if, parts)).first()
        for part, count in zip(parts, counts):
            if at < count:
                break
            at -= count
        if part is parts[1] or part is parts[3]:
            return low if part is parts[1] else high
        values, n = values.where(part), count
    return values.orderBy("v").offset(at).limit(1).first()[0]
