"""Vectorised 64-bit hashes of the words and word shingles of Arrow text columns.

A word is a run of bytes without ASCII white space, with A-Z lower-cased. All
words of a slice of documents are hashed at once from prefix sums of a
polynomial over the raw bytes, so there is no Python loop over words.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PRIME = 0x9E3779B97F4A7C15 | 1
_SLICE_BYTES = 250_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(1, 257, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64. Those for ordinary slices are
    kept; a single word longer than a slice gets its own."""
    held = sys.modules.setdefault("stockflow_powers", types.ModuleType("stockflow_powers")).__dict__
    if base not in held or n > len(held[base]):
        steps = np.full(max(n, 4 * _SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        powers = np.cumprod(steps, dtype=np.uint64)
        if n > 4 * _SLICE_BYTES:
            return powers
        held[base] = powers
    return held[base][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offsets in them; a null text is empty."""
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text each, by default
    few enough for working arrays to stay in the processor's caches; a longer text stands alone."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _blocks(data: np.ndarray, at: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of bytes, of a few slices each, that cut no word."""
    start, size = 0, 4 * _SLICE_BYTES
    while start < len(data):
        end = start + size
        if end < len(data):
            text = int(at[np.searchsorted(at, end, side="right") - 1])
            gap = np.flatnonzero(separators[data[end - _SLICE_BYTES:end]])
            end = max(text, end - _SLICE_BYTES + int(gap[-1]) + 1 if len(gap) else 0)
            if end <= start:  # one word longer than a block
                gap = np.flatnonzero(separators[data[start + size:]])
                end = min(start + size + int(gap[0]) + 1 if len(gap) else len(data), int(at[np.searchsorted(at, start, side="right")]))
        yield start, min(end, len(data))
        start = end


def find_words(texts: pa.Array, separators: np.ndarray = _SPACE, stems: tuple[int, ...] = ()):
    """All words, text after text: their hashes, each text's offsets in them, and
    each word's first byte and end in the column's bytes. ``separators`` marks
    the bytes that stand between words. With ``stems``, the hashes have a row for
    the whole words and one for their first so many bytes, for each number.
    Long texts are hashed in blocks of fixed size."""
    data, at = text_bytes(texts)
    none = np.zeros(0, dtype=np.int64)
    found = [(np.zeros((1 + len(stems), 0) if stems else 0, dtype=np.uint64), none, none)]
    for first, last in _blocks(data, at, separators):
        part, n = data[first:last], last - first
        space = separators[part]
        breaks = np.zeros(n + 1, dtype=bool)
        breaks[at[np.searchsorted(at, first):np.searchsorted(at, last, side="right")] - first] = True
        start, end = ~space, ~space
        start[1:] &= space[:-1] | breaks[1:-1]
        end[:-1] &= space[1:] | breaks[1:-1]
        s, e = np.flatnonzero(start), np.flatnonzero(end) + 1
        prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_FOLD[part] * _powers(_PRIME, n), out=prefix[1:])
        ends = np.stack([e, *(np.minimum(e, s + k) for k in stems)]) if stems else e
        found.append((mix((prefix[ends] - prefix[s]) * _powers(pow(_PRIME, -1, 2**64), n)[s]), s + first, e + first))
    hashes, s, e = (np.concatenate(x, axis=-1) for x in zip(*found))
    return hashes, np.searchsorted(s, at), s, e


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and each text's offsets in them."""
    return find_words(texts)[:2]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on (none for the last
    ``size`` - 1 positions). Windows may span two texts; callers cut by offsets."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_PRIME) + words[i:i + n]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted hashes. A text
    with fewer words has its whole word sequence as one shingle; one without
    words has none."""
    words, at = word_hashes(texts)
    windows = window_hashes(words, size)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            yield np.unique(windows[a:b - size + 1])
        else:
            yield window_hashes(words[a:b], b - a) if b > a else words[:0]
