"""Where jobs keep files they create: under the cluster's shared checkpoint folder.

Jobs that materialise intermediate tables, stream checkpoints or exports under
their own name take a folder from ``spark.checkpoint.dir``. A local session
without that setting gets a fresh temporary folder, set as its checkpoint dir;
a cluster session without it is an error, because a machine-local folder is not
visible to other executors and does not survive losing one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's files, set up if running locally."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="stockflow-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used for small frames that several branches of one plan read (the per-SKU
    statistics feed the Pareto order, the percentile and the final projection):
    without it each branch would re-run the scan, dedup and aggregation of the
    whole fact.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_observed(df, path: str, **metrics):
    """Write ``df`` as Parquet to ``path`` (replacing it) and collect the named
    aggregate ``metrics`` (Columns) during the same job; returns the written
    copy, read back, and the metric values."""
    from pyspark.sql import Observation

    obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, *[c.alias(name) for name, c in metrics.items()]) if metrics else df
    observed.write.mode("overwrite").parquet(path)
    # The schema is known, so reading back skips footer inference.
    return df.sparkSession.read.schema(df.schema).parquet(path), (obs.get if metrics else {})


def materialize_observed(df, name: str, **metrics):
    """``write_observed`` into a fresh folder under the shared folder: cuts
    lineage like a checkpoint and returns metrics (such as the row count)
    without a second job."""
    return write_observed(df, new_run_dir(df.sparkSession, name), **metrics)
