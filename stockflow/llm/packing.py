"""Pack tokenised documents into fixed-length training sequences along a space-filling curve.

Each document's hashed words are projected to a few dimensions; the Hilbert
curve through that space orders the documents so that similar ones are
neighbours. The curve's documents, each ended by an end token, form one long
stream of tokens, which is cut every ``length`` tokens. Only the last sequence
needs padding, and a sequence holds documents that resemble each other.
"""

from __future__ import annotations

import os
from array import array
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.ordered import sorted_positions
from stockflow.llm.hashing import mix, slices, word_hashes
from stockflow.llm.storage import WordCache, stored, worker_cached

DIMENSIONS, BITS = 4, 8
#: A longer text is encoded piece by piece.
_PIECE = 1_000_000


def project(texts: pa.Array) -> np.ndarray:
    """Each text as ``DIMENSIONS`` coordinates of ``BITS`` bits: the sums of one
    pseudo-random weight per word and dimension, scaled by the square root of the
    number of words. A text without words lies in the middle."""
    words, at = word_hashes(texts)
    n = np.diff(at)
    weights = mix(words ^ np.uint64(0x5EED)).view(np.int8).reshape(-1, 8)[:, :DIMENSIONS]
    sums = np.zeros((len(n), DIMENSIONS), dtype=np.int64)
    if n.any():
        sums[n > 0] = np.add.reduceat(weights, at[:-1][n > 0], axis=0, dtype=np.int64)
    scaled = sums / np.sqrt(np.maximum(n, 1))[:, None] / 74  # 74: a weight's deviation
    top = 2**BITS - 1
    return np.clip((scaled / 8 + 0.5) * top, 0, top).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each integer point on the Hilbert curve of its dimension
    (Skilling's transform: undo the turns from the top bit down, then Gray-encode)."""
    x, dims = points.T.copy(), points.shape[1]
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(dims):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers write each byte as a character: printable ones
    as themselves, the others, in order, from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(WordCache):
    """Token ids (little-endian 32-bit) of words, encoded when first met.

    White space always separates tokens of this tokenizer, and so does the change
    from letters to punctuation. A word of lower-case letters passes its
    normaliser and splitter unchanged, so its vocabulary model alone, which is
    faster, encodes it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        super().__init__(self._encoded, limit=48_000_000)
        self.tokenizer, self.letters = Tokenizer.from_file(path), _byte_letters()

    def _encoded(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,")
        if word.isalpha() and word.islower():
            return self._model_ids(word.decode())
        if stem and stem != word and stem.decode().lower()[-1].isalnum():
            return self[stem] + self[word[len(stem):]]
        if (text := word.decode()).isalpha() and text == text.lower() and is_normalized("NFC", text):
            return self._model_ids(word.decode("latin-1").translate(self.letters))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _model_ids(self, letters: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """All ids of a text. The tokenizer lower-cases, except in its special tokens, which all hold "<|"."""
        text, ids = text if b"<|" in text else text.lower(), []
        while len(text) > _PIECE:
            *words, rest = text[:_PIECE].split(None) or [b""]
            if not words:
                break  # one word longer than a piece
            cut = text.rindex(rest, 0, _PIECE)
            ids.append(b"".join(map(self.__getitem__, words)))
            text = text[cut:]
        return b"".join([*ids, *map(self.__getitem__, text.split())])


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``curve`` (Hilbert key), ``doc_tokens`` and ``ids`` (binary,
    little-endian 32-bit, ended by ``end_id``) for every row."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        words = worker_cached(f"ids:{tokenizer_path}", lambda: WordIds(tokenizer_path))
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").fill_null("")
                ids = [words.encode(t) + end for t in texts.cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(hilbert_keys(project(texts))),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "curve", "doc_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, curve long, doc_tokens long, ids binary"))


def _cut(length: int):
    """Cut each document where a multiple of ``length`` falls in the stream."""
    def run(batches):
        for batch in batches:
            out = {k: [] for k in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
            for doc_id, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "doc_tokens", "ids"))):
                start = 0
                while start < n:
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, n - start)
                    for k, v in zip(out, (doc_id, start, size, n, sequence, offset, ids[4 * start:4 * (start + size)])):
                        out[k].append(v)
                    start += size
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in out.items()})
    return run


def pack_sequences(docs: DataFrame, length: int = 2048, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (its first token in
    the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its
    first token in the sequence) and ``ids`` (binary, little-endian 32-bit).

    ``tokenizer_path`` is a tokenizers file whose tokens never span white space
    and which ignores case, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    A null or empty text is a document of just its end token. Rows with a null
    or repeated ``doc_id`` are packed like any other; other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = stored(tokenized(docs, path, end_id).withColumn("row", F.monotonically_increasing_id()), "tokens")
    placed = sorted_positions(tokens.select("curve", "row", F.col("doc_tokens").alias("n")),
                              [F.col("curve"), F.col("row")], F.col("n"))
    before = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.select("row", (F.col("_amount_offset") + F.coalesce(F.sum("n").over(before), F.lit(0)))
                           .cast("long").alias("first"))
    return (tokens.join(firsts, "row").select("doc_id", "first", "doc_tokens", "ids")
            .mapInArrow(_cut(length), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
