"""Drop lines that many documents share, keeping each in one document.

The index of line keys is kept as runs in levels: each batch of documents adds a
run of its own keys (documents holding it, last document), and when a level is
full its runs are merged into one run of the next level, so that adding a batch
seldom rewrites the whole index. A line's fate depends on how many documents
hold it. So a batch adds known keys too, and runs are merged, and read, by
grouping on the key and adding up its counts; this needs no order of the runs.
Four batches, the default, fill one level and end in a single run.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.llm.storage import free_worker_cache, stored

KEY_SCHEMA = "key binary, n_docs long, last_doc long"


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """A key per line: a hash of the line without white space at its ends and
    with A-Z in lower case, or None below ``min_chars`` characters."""
    out = []
    for line in text.lower().split(b"\n"):
        line = line.strip()
        long = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        out.append(hashlib.md5(line, usedforsecurity=False).digest() if long else None)
    return out


def _raw(column: pa.Array) -> list[bytes]:
    return column.fill_null("").cast(pa.binary()).to_pylist()


def document_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id`` and ``key``, once per distinct long line of each row."""
    def run(batches):
        free_worker_cache()
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _raw(batch.column("text"))):
                found = {k for k in line_keys(text, min_chars) if k}
                ids += [doc_id] * len(found)
                keys += found
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())})
    return (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, key binary"))


class LineIndex:
    """Line keys of all documents added so far, as sorted runs in levels."""

    def __init__(self, runs_per_level: int = 4):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("key")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def add(self, keys: DataFrame) -> None:
        """Add one batch's (``doc_id``, ``key``) rows as a run. Documents must not repeat between batches."""
        self._write(keys.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)

    def lookup(self) -> DataFrame:
        """One row per key over all runs."""
        runs = [run for level in self.levels for run in level]
        return runs[0] if len(runs) == 1 else self._merged(runs)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, n_batches: int = 4) -> DataFrame:
    """The documents without lines that ``min_docs`` of them share, with
    ``n_lines`` (before) and ``n_dropped`` added or replaced.

    Lines are compared without white space at their ends and with A-Z in lower
    case; shorter ones than ``min_chars`` always stay. A shared line stays, as
    often as it stands there, in the document with the largest ``doc_id``
    holding it. A null text counts as empty, one empty line. Rows without a
    ``doc_id`` are neither counted nor changed; rows that repeat a ``doc_id``
    count as documents of their own and keep or lose the same lines. All other
    columns are returned as they are.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)).cast("int")
    keys = stored(document_keys(docs, min_chars).withColumn("batch", batch), "line-keys", partition_by="batch")
    index = LineIndex()
    for n in range(n_batches):
        index.add(keys.where(F.col("batch") == n).drop("batch"))
    shared = index.lookup().where(F.col("n_docs") >= min_docs).select("key", "last_doc")
    lost = (keys.join(shared, "key").where(F.col("doc_id") != F.col("last_doc"))
            .groupBy(F.col("doc_id").alias("_lost_from")).agg(F.collect_set("key").alias("_lost_keys")))
    kept = docs.drop("n_lines", "n_dropped")
    schema = StructType([*kept.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    at, width, names = kept.columns.index("text"), len(kept.columns), schema.names

    def run(batches):
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, lost in zip(_raw(batch.column(at)), batch.column(width).to_pylist()):
                split = text.split(b"\n")
                lines.append(len(split))
                if lost:
                    lost = set(lost)
                    split = [line for line, key in zip(split, line_keys(text, min_chars)) if key not in lost]
                texts.append(b"\n".join(split))
                dropped.append(lines[-1] - len(split))
            columns = batch.columns[:width]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                             names=names)

    return (kept.join(lost, F.col("doc_id") == F.col("_lost_from"), "left").drop("_lost_from")
            .mapInArrow(run, schema))
