"""Intermediate tables and caches shared by the corpus operators."""

from __future__ import annotations

import sys
import types

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import new_run_dir

# Workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules["stockflow"])


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back: later steps start from files that every executor can read, so a
    lost executor costs no recomputation of what came before."""
    path = new_run_dir(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``ids``, a column of numbers, marked for broadcast if a count finds at most
    ``max_rows`` (some megabytes); with more, Spark joins by a shuffle."""
    return F.broadcast(ids) if ids.count() <= max_rows else ids


def worker_cached(name: str, make):
    """``make()``, kept in the Python worker process until another name is asked
    for: workers live on from stage to stage, and so would the models and word
    caches of operators that are done. Task functions reach the workers by value,
    so a module's own globals do not outlive a task; a placeholder module does."""
    held = sys.modules.setdefault("stockflow_worker_cache", types.ModuleType("stockflow_worker_cache"))
    if getattr(held, "name", None) != name:
        held.name = held.value = None  # frees the old one before the new one is made
        held.value, held.name = make(), name
    return held.value


def free_worker_cache() -> None:
    """Give back what an earlier operator keeps in this Python worker. Called in the tasks of operators that keep nothing."""
    worker_cached("", lambda: None)


class WordCache(dict):
    """``make(word)`` for every word looked up, kept within about ``limit`` bytes.

    Words live in two generations. A full younger one becomes the older, whose
    words come back when they are met again, so frequent words stay."""

    def __init__(self, make, limit: int = 96_000_000):
        super().__init__()
        self.make, self.limit, self.held, self.older = make, limit, 0, {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.make(word)
        if self.held > self.limit // 2:
            self.older, self.held = dict(self), 0
            self.clear()
        self[word] = found
        # Two objects' headers and their place in the table, besides their contents.
        self.held += 150 + len(word) + (len(found) if isinstance(found, bytes) else 0)
        return found
