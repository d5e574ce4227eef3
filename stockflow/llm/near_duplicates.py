"""Find groups of near-duplicate documents with HyperMinHash sketches.

A document is its set of distinct word shingles. Its sketch has one register
per bucket of the hash space: the smallest hash there, kept as its number of
leading zeros and a few mantissa bits. Bands of registers bring likely pairs
together; the share of equal registers, corrected for chance collisions,
estimates their similarity. Pairs that can still reach the threshold form
clusters, inside which documents are compared on their full shingle sets.

Equal sets are collapsed before banding. Members of a band bucket, and of a
cluster, are compared in blocks of bounded size, so no large group meets in one
task. A block returns only as many pairs as it takes to connect what is linked
in it, so the output grows with the documents, not with their pairs, and no
document is cut off from any other that it is linked with.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.grouped import group_layout, map_key_groups
from stockflow.llm.hashing import mix, shingle_sets, slices
from stockflow.llm.storage import broadcast_if_small, free_worker_cache, stored

BUCKETS, MANTISSA = 256, 10
#: Largest chance that a pair at the threshold shares no band.
MISSED = 5e-5
BORROWED = np.uint16(1 << 15)
#: Chance that the registers of two different smallest hashes are equal.
COLLISION = 0.35 / 2**MANTISSA
#: A pair is checked if its estimate is at most so many standard errors below the threshold.
ERRORS = 4
BLOCK = 256

_VALUE_BITS = 64 - (BUCKETS.bit_length() - 1)
_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(_VALUE_BITS)
#: For each bucket, the order in which it borrows from the others when it is empty.
_DONORS = mix(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS).argsort(1).argsort(1)


def compress(values: np.ndarray) -> np.ndarray:
    """Hashes of _VALUE_BITS bits as leading zeros (5 bits; more than 31 do not
    occur in practice) and the MANTISSA bits after the first one."""
    length = np.frexp(values.astype(np.float64))[1].astype(np.int64)
    length -= (values >> np.maximum(length - 1, 0).astype(np.uint64)) == 0  # the conversion may round up
    shift = length - 1 - MANTISSA
    top = (values >> np.maximum(shift, 0).astype(np.uint64)) << np.maximum(-shift, 0).astype(np.uint64)
    return ((np.minimum(_VALUE_BITS - length, 31) << MANTISSA) | (top.astype(np.int64) & (2**MANTISSA - 1))).astype(np.uint16)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set of hashes. An empty bucket borrows the
    register of the first filled one in its own fixed order, so that small sets
    can be banded like large ones; the BORROWED bit marks it."""
    at = np.searchsorted(shingles, _STARTS)
    full = np.append(at[1:], len(shingles)) > at
    out = np.zeros(BUCKETS, dtype=np.uint16)
    out[full] = compress(shingles[at[full]] & np.uint64(2**_VALUE_BITS - 1))
    if not full.all():
        out[~full] = out[np.where(full, _DONORS[~full], BUCKETS).argmin(1)] | BORROWED
    return out


def similarity(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of one sketch with others, estimated from the equal share
    of the buckets that either set fills, and the number of these buckets."""
    own, theirs = one < BORROWED, others < BORROWED
    filled = (theirs | own).sum(1)
    equal = ((others == one) & own).sum(1) / filled
    return np.maximum(0, (equal - COLLISION) / (1 - COLLISION)), filled


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers``."""
    def run(batches):
        free_worker_cache()
        for batch in batches:
            for part in slices(batch, "text"):
                n, keys, regs = [], [], []
                for s in shingle_sets(part.column("text"), shingle_words):
                    n.append(len(s))
                    keys.append(s.sum().tobytes() + mix(s).sum().tobytes())
                    regs.append(registers(s).tobytes() if len(s) else b"")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.binary()),
                                                  pa.array(regs, pa.binary())],
                                                 names=["doc_id", "n_shingles", "set_key", "registers"])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_shingles long, set_key binary, registers binary"))


def band_width(threshold: float) -> int:
    """Registers per band: as many as keep the chance to miss a pair at the
    threshold within MISSED. For 0.85 these are 8 (32 bands), for 0.8 6 (42 bands)."""
    return max((r for r in range(1, BUCKETS + 1) if (1 - threshold**r) ** (BUCKETS // r) <= MISSED), default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """A key per document (row) and band of ``width`` registers (column)."""
    bands = registers.shape[1] // width
    regs = registers[:, :bands * width].reshape(-1, bands, width) & ~BORROWED
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), regs.shape[:2])
    for i in range(width):
        keys = mix(keys * np.uint64(65_599) + regs[:, :, i])
    return keys.view(np.int64)


def connecting_pairs(n: int, linked) -> list[tuple[int, int]]:
    """Pairs that connect all of 0 to ``n`` - 1 that links connect. ``linked(i,
    others)`` tells which of the others are linked with i; it is asked only about
    those not yet connected with anything before i."""
    left, out = np.arange(n), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = linked(i, left)
            out += [(i, j) for j in left[near].tolist()]
            reached += left[near].tolist()
            left = left[~near]
    return out


def _in_blocks(compare):
    """Apply ``compare(rows) -> linked`` to each complete block and return connecting pairs."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, chunk, across = (rows[c].to_numpy() for c in ("doc_id", "chunk", "across"))
        starts, lengths, _, _ = group_layout(rows["block"])
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for start, n in zip(starts[lengths > 1].tolist(), lengths[lengths > 1].tolist()):
            linked, chunks = compare(rows.iloc[start:start + n]), chunk[start:start + n]
            if across[start]:
                found = connecting_pairs(n, lambda i, others: linked(i, others) & (chunks[others] != chunks[i]))
            else:
                found = connecting_pairs(n, linked)
            if found:
                pairs.append(ids[start + np.array(found)])
        return pd.DataFrame(np.concatenate(pairs), columns=["a", "b"])
    return run


def _likely(threshold: float):
    def compare(rows: pd.DataFrame):
        regs = np.frombuffer(b"".join(rows["registers"]), dtype=np.uint16).reshape(-1, BUCKETS)
        sizes = rows["n_shingles"].to_numpy()

        def linked(i, others):
            estimate, filled = similarity(regs[i], regs[others])
            # Each filled bucket shows one shingle of the union; what none shows is left to chance.
            union = (sizes[others] + sizes[i]) / (1 + threshold)
            error = np.sqrt(threshold * (1 - threshold) / filled * np.maximum(0, 1 - filled / union))
            return estimate >= threshold - ERRORS * error - 1 / filled
        return linked
    return compare


def _confirmed(threshold: float):
    def compare(rows: pd.DataFrame):
        sizes = rows["shingles"].str.len().to_numpy() // 8
        at = np.concatenate([[0], np.cumsum(sizes)])
        _, shingles = np.unique(np.frombuffer(b"".join(rows["shingles"]), dtype=np.uint64), return_inverse=True)
        held = np.zeros(shingles.max() + 1, dtype=np.int64)

        def linked(i, others):
            held[shingles[at[i]:at[i + 1]]] = 1
            common = np.add.reduceat(held[shingles], at[:-1])[others]
            held[shingles[at[i]:at[i + 1]]] = 0
            return common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9
        return linked
    return compare


def _blocks(members: DataFrame) -> DataFrame:
    """``members`` (``key``, ``doc_id``) of keys with two or more, dealt into
    chunks of about BLOCK; each chunk, and each two chunks (``across``), is a block."""
    counts = members.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    n = F.ceil(F.col("members") / BLOCK).cast("int")
    return (members.join(counts, "key").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), n).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
            .select("doc_id", "chunk", (F.col("chunk") != F.col("other")).alias("across"),
                    F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block")))


def likely_clusters(sets: DataFrame, threshold: float) -> DataFrame:
    """``doc_id`` and ``component_id`` of all documents of ``sets`` (``doc_id``,
    ``n_shingles``, ``registers``) whose sketches leave room for a link."""
    width = band_width(threshold)

    def banded(batches):
        for batch in batches:
            regs = np.frombuffer(b"".join(batch.column("registers").to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
            keys = band_keys(regs, width)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(np.repeat(batch.column("doc_id").to_numpy(), keys.shape[1])),
                                              "key": pa.array(keys.reshape(-1))})
    keys = sets.select("doc_id", "registers").mapInArrow(banded, "doc_id long, key long")
    rows = _blocks(keys).join(sets, "doc_id")
    return components(map_key_groups(rows, "block", "doc_id", _in_blocks(_likely(threshold)), "a long, b long"))


def confirmed_groups(docs: DataFrame, clusters: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """``doc_id`` and ``component_id`` of all documents in ``clusters`` that are linked by their full shingle sets."""
    def full_sets(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"), shingle_words)], pa.binary())],
                    names=["doc_id", "shingles"])
    sets = (docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(clusters.select("doc_id")), "doc_id")
            .mapInArrow(full_sets, "doc_id long, shingles binary").where(F.length("shingles") > 0))
    rows = _blocks(clusters.select("doc_id", F.col("component_id").alias("key"))).join(sets, "doc_id")
    return components(map_key_groups(rows, "block", "doc_id", _in_blocks(_confirmed(threshold)), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id`` (the smallest id reachable) for every id
    in ``links`` (``a``, ``b``), by alternating star contractions: each id's larger
    neighbours, then its smaller ones, are tied to the smallest of them. The
    number of rounds grows with the logarithm of the largest component."""
    edges, before = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
                 .select("e.a", F.col("e.m").alias("b")).where(F.col("a") != F.col("b")).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).unionAll(
        edges.select("b", "b").distinct())


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id``
    reachable over links, itself included) for every row.

    Documents are linked if the Jaccard similarity of their sets of distinct
    word shingles is at least ``threshold``. A text with fewer words than a
    shingle has its word sequence as its only shingle; null texts and texts
    without words are linked with nothing. Rows without a ``doc_id`` are left
    alone (null ``component_id``); rows that repeat one count as one document.
    Other columns are ignored.
    """
    found = stored(sketches(docs, shingle_words), "sketches")
    some = found.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = some.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    first = stored(some.join(classes, "set_key").where(F.col("doc_id") == F.col("first_id"))
                   .select("doc_id", "n_shingles", "registers"), "distinct-sets")
    groups = confirmed_groups(docs, likely_clusters(first, threshold), shingle_words, threshold).toDF("first_id", "group_id")
    ids = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return (ids.join(classes, "set_key", "left").join(groups, "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "first_id", "doc_id")).alias("component_id")))
