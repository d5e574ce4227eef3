"""Tag toxic words with a linear-chain conditional random field and score documents.

Only documents are labelled, so word labels are derived first: a word is
labelled toxic where it stands in a toxic document and it, or its stem, occurs
in significantly more toxic than clean training documents. From these telling
words and stems and the tag before, the field learns how likely a word is toxic
in its place. Forward-backward marginals give every word's probability; their
sum and their largest value, put through a logistic fit to the document labels,
give the document's score.

A chain is one line of text; a line without any telling word or stem is not
tagged. Scoring is vectorised over the lines of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stockflow.llm.hashing import PUNCTUATION, find_words, mix, slices, text_bytes, window_hashes, word_hashes
from stockflow.llm.storage import free_worker_cache

_SLICE = 1_000_000
#: A word's features besides itself: its first so many bytes.
STEMS = (4, 5, 6)
SIGNIFICANT = 20


def chain_marginals(odds: np.ndarray, at: np.ndarray, to_toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 for every word, and the expected number of steps
    from each tag (row) to each tag (column).

    ``odds`` are the words' own odds of tag 1, ``at`` the chains' offsets and
    ``to_toxic`` the weight of going on to tag 1 from tags 0 and 1 (tag 0 has the
    rest); a chain starts as if after tag 0. Chains are padded to the next power
    of two and run side by side; a padded word has even odds and changes nothing.
    """
    out, steps, n = np.zeros(len(odds)), np.zeros((2, 2)), np.diff(at)
    up0, up1 = to_toxic
    width = 1
    while width < 2 * n.max(initial=0):
        rows = np.flatnonzero((n > width // 2) & (n <= width))
        if len(rows):
            index = at[rows] + np.arange(width)[:, None]
            live = np.arange(width)[:, None] < n[rows]
            e = np.where(live, odds[np.minimum(index, len(odds) - 1)], 1.0)
            p, m, last = np.empty_like(e), np.empty_like(e), np.zeros(len(rows))
            for t in range(width):
                one = (up0 + last * (up1 - up0)) * e[t]
                last = p[t] = one / (one + 1 - up0 - last * (up1 - up0))
            b0 = b1 = np.ones(len(rows))
            for t in range(width - 1, -1, -1):
                one, zero = p[t] * b1, (1 - p[t]) * b0
                m[t] = one / (one + zero)
                x1 = e[t] * b1
                if t:
                    from1, from0 = p[t - 1], 1 - p[t - 1]
                    pair = np.array([[from0 * (1 - up0) * b0, from0 * up0 * x1], [from1 * (1 - up1) * b0, from1 * up1 * x1]])
                    steps += (pair / pair.sum((0, 1)) * live[t]).sum(2)
                b0, b1 = (1 - up0) * b0 + up0 * x1, (1 - up1) * b0 + up1 * x1
                scale = b0 + b1
                b0, b1 = b0 / scale, b1 / scale
            out[index[live]] = m[live]
        width *= 2
    return out, steps


@dataclass
class Words:
    """Words of a slice of texts: per word the numbers of its telling features
    (0: none), offsets of texts and of lines in them, and their bytes."""
    features: np.ndarray
    texts: np.ndarray
    lines: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def telling_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words of lines with a telling feature, and those lines' offsets in them."""
        held = np.concatenate([[0], np.cumsum(self.features.any(0))])
        lines = np.flatnonzero(held[self.lines[1:]] > held[self.lines[:-1]])
        n = self.lines[lines + 1] - self.lines[lines]
        at = np.concatenate([[0], np.cumsum(n)])
        return np.repeat(self.lines[lines] - at[:-1], n) + np.arange(at[-1]), at


def _words(texts: pa.Array, vocabulary: np.ndarray) -> Words:
    hashes, at, start, end = find_words(texts, PUNCTUATION, STEMS)
    data, _ = text_bytes(texts)
    features = np.zeros(hashes.shape, dtype=np.int32)
    if len(vocabulary):
        for own, kind in zip(features, hashes):  # one kind at a time, for memory
            place = np.minimum(np.searchsorted(vocabulary, kind), len(vocabulary) - 1)
            own[:] = np.where(vocabulary[place] == kind, place + 1, 0)
    breaks = np.searchsorted(start, np.flatnonzero(data == 10))
    return Words(features, at, np.unique(np.concatenate([at, breaks])), start, end)


@dataclass
class ToxicityModel:
    """A fitted field: ``vocabulary`` (sorted hashes of telling words and stems)
    with a weight for each, the words' common bias, the transitions, and the
    logistic fit from marginals to document labels."""
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    turns: np.ndarray
    document: np.ndarray

    def odds(self, features: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[features].sum(0) + self.bias, -30, 30))

    def tag(self, words: Words) -> np.ndarray:
        """Every word's probability of being toxic."""
        out, (take, at) = np.zeros(len(words.start)), words.telling_lines()
        out[take] = chain_marginals(self.odds(words.features[:, take]), at, 1 / (1 + np.exp(-self.turns)))[0]
        return out

    @staticmethod
    def evidence(marginals: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Per text: a constant, the expected number of toxic words (log), the largest marginal."""
        total = np.concatenate([[0], np.cumsum(marginals)])
        some = np.flatnonzero(np.diff(at))
        top = np.zeros(len(at) - 1)
        if len(some):
            top[some] = np.maximum.reduceat(marginals, at[some])
        return np.stack([np.ones(len(top)), np.log1p(np.maximum(total[at[1:]] - total[at[:-1]], 0)), top], 1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.document, -30, 30)))


def _ascend(gradient, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Maximise by Adam steps along ``gradient``."""
    x, mean, spread = start.astype(float), 0.0, 0.0
    for k in range(1, rounds + 1):
        g = gradient(x)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        x = x + rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return x


def _telling(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Words and stems found in more toxic documents than chance allows: a
    log-likelihood ratio (G squared) of ``SIGNIFICANT`` or more against an equal
    rate in both kinds, and at least four times the clean documents' rate."""
    found, share = [], toxic.mean()
    for stem in (1 << 30, *STEMS):  # whole words, then each stem: one at a time, for memory
        hashes, at, _, _ = find_words(texts, PUNCTUATION, (stem,))
        held = [np.unique(hashes[1, a:b]) for a, b in zip(at[:-1], at[1:])]
        kinds, number, n = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        bad = np.bincount(number, weights=np.repeat(toxic, [len(h) for h in held]), minlength=len(kinds))
        good = n - bad
        g = 2 * (bad * np.log(np.maximum(bad, 1) / (n * share)) + good * np.log(np.maximum(good, 1) / (n * (1 - share))))
        found.append(kinds[(g >= SIGNIFICANT) & (bad / share > 4 * (good + 0.5) / (1 - share))])
    return np.unique(np.concatenate(found))


def _first_copies(texts: pa.Array) -> np.ndarray:
    """Rows whose text is no near copy of an earlier one, so that the words of a
    much-copied document count once: a text is left out if one of four smallest
    hashes of its five-word windows was seen before."""
    words, at = word_hashes(texts)
    windows, seen, first = window_hashes(words, 5), set(), []
    for row, (a, b) in enumerate(zip(at[:-1], at[1:])):
        own = windows[a:max(a, b - 4)]
        smallest = {(seed, int(mix(own ^ np.uint64(seed)).min())) for seed in range(1, 5)} if len(own) else set()
        if not smallest & seen:
            first.append(row)
        seen |= smallest
    return np.array(first, dtype=np.int64)


def fit_model(texts: pa.Array, toxic: np.ndarray, rounds: int = 40) -> ToxicityModel:
    """Fit to labelled texts. Without texts of both kinds, every score is the
    share of toxic ones (0.5 without any text)."""
    first = _first_copies(texts)
    texts, toxic = texts.take(pa.array(first)), np.asarray(toxic, dtype=bool)[first]
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 0.01, 0.99)
    model = ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(1), -4.0, np.array([-3.0, -2.0]),
                          np.array([np.log(share / (1 - share)), 0, 0]))
    if not toxic.any() or toxic.all():
        return model
    model.vocabulary = _telling(texts, toxic)
    words = _words(texts, model.vocabulary)
    take, chains = words.telling_lines()
    features, size = words.features[:, take], len(model.vocabulary) + 1
    owner = np.searchsorted(words.texts, take, side="right") - 1
    tags = (features.any(0) & toxic[owner]).astype(float)
    before = np.concatenate([[0.0], tags])[:-1] if len(tags) else tags
    inner = np.ones(len(tags), dtype=bool)
    inner[chains[:-1]] = False
    seen = np.array([[((before == i) & (tags == j) & inner).sum() for j in (0, 1)] for i in (0, 1)], dtype=float)

    def unpack(x):
        model.bias, model.turns, model.weights = x[0], x[1:3], np.concatenate([[0], x[3:]])

    def gradient(x):
        unpack(x)
        up = 1 / (1 + np.exp(-model.turns))
        marginals, steps = chain_marginals(model.odds(features), chains, up)
        rest = tags - marginals
        weights = sum(np.bincount(f, weights=rest, minlength=size) for f in features)[1:]
        turns = (seen[:, 1] - up * seen.sum(1)) - (steps[:, 1] - up * steps.sum(1))
        return np.concatenate([[rest.sum()], turns, weights]) - 0.5 * x

    unpack(_ascend(gradient, np.concatenate([[-4.0, -3.0, -2.0], np.zeros(size - 1)]), rounds, 0.2))
    evidence = model.evidence(model.tag(words), words.texts)
    model.document = _ascend(lambda w: evidence.T @ (toxic - 1 / (1 + np.exp(-evidence @ w))) - 0.01 * w, model.document, 600, 0.1)
    return model


def train(docs: DataFrame, labels: DataFrame, max_per_label: int = 2000) -> ToxicityModel:
    """Fit on at most ``max_per_label`` toxic and as many clean documents of
    ``labels`` (``doc_id``, ``toxic``), chosen by a hash of the id."""
    rows = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [rows.where(F.col("toxic") == t).select("doc_id", "toxic").orderBy(*order).limit(max_per_label) for t in (0, 1)]
    # At most 2 x max_per_label ids.
    picked = F.broadcast(chosen[0].unionAll(chosen[1]).toDF("labelled_id", "label"))
    sample = (docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("labelled_id"))
              .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toArrow().sort_by([("doc_id", "ascending")]))
    return fit_model(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def _spans(words: Words, marginals: np.ndarray, texts: pa.Array) -> list[str]:
    """Per text, the toxic words' code points as ``start:end``, comma-joined."""
    data, at = text_bytes(texts)
    out = [""] * len(texts)
    hits = np.flatnonzero(marginals >= 0.5)
    owner = np.searchsorted(words.texts, hits, side="right") - 1
    for i in np.unique(owner).tolist():
        chars = np.concatenate([[0], np.cumsum((data[at[i]:at[i + 1]] & 0xC0) != 0x80)])
        out[i] = ",".join(f"{chars[words.start[w] - at[i]]}:{chars[words.end[w] - at[i]]}" for w in hits[owner == i])
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``toxic_spans`` (code points of
    the words tagged toxic, ``start:end`` with the end exclusive, comma-joined)
    added or replaced.

    Only the text is read for the score. Null and empty texts get the score of a
    text without toxic words; all rows and other columns are returned as they are.
    """
    kept = docs.drop("score", "toxic_spans")
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType()), StructField("toxic_spans", StringType())])
    at, names = kept.columns.index("text"), schema.names

    def run(batches):
        free_worker_cache()
        for batch in batches:
            for part in slices(batch, batch.schema.names[at], _SLICE):
                texts = part.column(at).fill_null("")
                words = _words(texts, model.vocabulary)
                marginals = model.tag(words)
                score = model.score(model.evidence(marginals, words.texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array(_spans(words, marginals, texts), pa.string())],
                                                 names=names)

    return kept.mapInArrow(run, schema)
