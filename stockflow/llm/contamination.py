"""Find short benchmark items inside documents of any length.

A short item and a long document have almost no similarity as sets, so items
are partitioned by size and compared with document windows of a size to match:
twice the partition's largest item, overlapping by half, so that every
occurrence lies in one window and makes up at least a fifth of it. MinHash
signatures retrieve the items of a window, also those of which it holds only a
piece; exact containment of the item's shingles in the whole document confirms
them, so other text between the pieces of an item does not hide it.

Equal signature values imply a shared shingle. So only windows that hold one of
the items' signature shingles get a signature at all; the rest cannot match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.hashing import mix, shingle_sets, slices, window_hashes, word_hashes
from stockflow.llm.storage import free_worker_cache

#: At a share of one fifth, 64 functions miss an item once in 1.6 million times.
_SEEDS = mix(np.arange(1, 65, dtype=np.uint64))
#: Items searched in one pass; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000


def _signed(shingles: np.ndarray) -> np.ndarray:
    """Hashes of each shingle (row) under each function (column)."""
    return mix(shingles[:, None] ^ _SEEDS)


def index_items(ids: list, texts: pa.Array, shingle_words: int) -> dict:
    """By shingle width: the signature shingles of all its items, and by size
    partition (a power of two) the items' ids, signatures and shingles. Items
    with fewer words than a shingle are searched by their whole word sequence;
    items without words are left out."""
    out: dict = {}
    _, at = word_hashes(texts)
    for item, words, shingles in zip(ids, np.diff(at).tolist(), shingle_sets(texts, shingle_words)):
        if words:
            signed = _signed(shingles)
            telling, partitions = out.setdefault(min(words, shingle_words), ([], {}))
            telling.append(shingles[signed.argmin(0)])
            size = 1 << max(0, words - shingle_words).bit_length()
            partitions.setdefault(size, []).append((item, signed.min(0), shingles))
    return {width: (np.unique(np.concatenate(telling)),
                    {size: ([i for i, _, _ in rows], np.stack([s for _, s, _ in rows]), [s for _, _, s in rows])
                     for size, rows in partitions.items()})
            for width, (telling, partitions) in out.items()}


def search(texts: pa.Array, index: dict, containment: float) -> list[tuple[int, object, float, int]]:
    """(text number, item, share of its shingles in the text, first word of the
    window with most of them) for the items in each text."""
    words, at = word_hashes(texts)
    found: dict = {}
    for width, (telling, partitions) in index.items():
        best: dict = {}
        shingles = window_hashes(words, width)
        hits = np.flatnonzero(telling[np.minimum(np.searchsorted(telling, shingles), len(telling) - 1)] == shingles)
        text = np.searchsorted(at, hits, side="right") - 1
        inside = hits + width <= at[text + 1]
        hits, text = hits[inside], text[inside]
        for size, (items, signatures, sets) in partitions.items():
            number = (hits - at[text]) // size
            windows = np.unique(np.stack([np.tile(text, 2), np.concatenate([number, np.maximum(number - 1, 0)])], 1), axis=0)
            for t, k in windows.tolist():
                start, end = at[t] + k * size, min(at[t] + (k + 2) * size, at[t + 1] - width + 1)
                window = shingles[start:end]
                for i in np.flatnonzero((signatures == _signed(window).min(0)).any(1)).tolist():
                    held = int(np.isin(sets[i], window).sum())
                    if held > best.get((t, size, i), (0, 0))[0]:
                        best[t, size, i] = (held, int(start - at[t]))
        last, whole = -1, shingles[:0]
        for (t, size, i), (_, start) in sorted(best.items()):
            if t != last:
                last, whole = t, np.unique(shingles[at[t]:at[t + 1] - width + 1])
            items, _, sets = partitions[size]
            share = float((whole[np.minimum(np.searchsorted(whole, sets[i]), len(whole) - 1)] == sets[i]).mean())
            if share >= containment - 1e-9 and share > found.get((t, items[i]), (0.0, 0))[0]:
                found[t, items[i]] = (share, start)
    return [(t, item, share, start) for (t, item), (share, start) in found.items()]


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``item_id``, ``containment`` (share of the item's word shingles
    that the document has) and ``near_word`` (where most of them are, to within a
    window) for each ``benchmark`` item (``item_id``, ``text``) in each document.

    Words are compared with A-Z in lower case. Null and empty texts on either
    side match nothing; an item text that repeats is found under each of its ids.
    Rows with a null or repeated ``doc_id`` are searched like any other. Other
    columns are ignored.
    """
    schema = "doc_id long, item_id long, containment double, near_word long"
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    n_passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = docs.sparkSession.createDataFrame([], schema)
    for n in range(n_passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == n).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            index_items(block.column("item_id").to_pylist(), block.column("text").combine_chunks(), shingle_words))

        def run(batches, index=index):
            free_worker_cache()
            for batch in batches:
                for part in slices(batch, "text"):
                    rows, ids = search(part.column("text"), index.value, containment), part.column("doc_id")
                    t, item, share, start = zip(*rows) if rows else ((),) * 4
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(t, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(start, pa.int64())],
                        names=["doc_id", "item_id", "containment", "near_word"])
        found = found.unionAll(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return found
