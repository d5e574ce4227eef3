"""Deal documents into shards of near-equal bytes, keeping equal texts together.

Longest-processing-time scheduling: units of work, largest first, each go to
the least-loaded shard, found through a heap. A unit is a group of equal texts.
Groups smaller than a fixed share of the corpus are first hashed into a fixed
number of bundles, so that the schedule covers a bounded number of units
however large the corpus is; every larger group is a unit of its own.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.storage import stored

ROW_BYTES = 8


def longest_first(sizes: dict[str, int], n_shards: int) -> dict[str, int]:
    """Shard per unit: units by falling size (ties by name), each to the shard
    with the least bytes so far (ties to the lowest number)."""
    loads = [(0, shard) for shard in range(n_shards)]
    out = {}
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        load, shard = heapq.heappop(loads)
        out[unit] = shard
        heapq.heappush(loads, (load + sizes[unit], shard))
    return out


def _numbered(n_shards: int):
    """Add each row's partition and its place among the partition's rows of the same shard."""
    def run(batches):
        seen, part = np.zeros(n_shards, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            counts = np.bincount(shard, minlength=n_shards)
            at = np.empty(len(shard), dtype=np.int64)
            at[np.argsort(shard, kind="stable")] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(shard), part, dtype=np.int32)), pa.array(seen[shard] + at)],
                                             names=[*batch.schema.names, "part", "at"])
            seen += counts
    return run


def balanced_shards(docs: DataFrame, n_shards: int = 24, bundles_per_shard: int = 1000) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 8 for the row), ``text_crc32``,
    ``shard`` and ``slot`` (position in the shard, without gaps) for every row.

    Null texts count as empty, and both form one group of equal texts. Rows with
    a null or repeated ``doc_id`` are dealt like any other. Other columns are
    ignored; an empty table gives no rows.

    Two shards differ by at most the smallest unit that had to be placed last,
    about 1/1000 of a shard, unless one group of equal texts outweighs a shard.
    """
    spark, n_bundles = docs.sparkSession, n_shards * bundles_per_shard
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("text_key")),
                  "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    bundle = F.concat(F.lit("bundle-"), F.pmod(F.xxhash64("text_key"), F.lit(n_bundles)))
    # At most n_bundles groups can reach this size, so at most 2 x n_bundles units come to the driver.
    alone = F.col("size") * n_bundles >= total
    units = groups.groupBy(F.when(alone, F.col("text_key")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size"))
    plan = longest_first({r.unit: r["size"] for r in units.collect()}, n_shards)
    table = spark.createDataFrame(pd.DataFrame({"unit": list(plan), "unit_shard": list(plan.values())}),
                                  "unit string, unit_shard int")
    own, shared = F.broadcast(table.toDF("text_key", "own_shard")), F.broadcast(table.toDF("bundle", "bundle_shard"))
    dealt = (rows.join(own, "text_key", "left").withColumn("bundle", bundle).join(shared, "bundle", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    placed = stored(dealt.mapInArrow(_numbered(n_shards), "doc_id long, size long, text_crc32 long, shard int, part int, at long"),
                    "shard-slots")
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (placed.join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot")))
