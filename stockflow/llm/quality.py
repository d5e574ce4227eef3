"""Select documents that read like a trusted target corpus, by hashed n-grams.

Tokens are runs of letters and digits and runs of other signs, in lower case.
Single tokens and pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets, one from trusted documents and one from the whole
corpus, give each bucket a log-likelihood ratio; a document's score is the mean
ratio of its n-grams, so length does not matter. Every document is held against
the same threshold. Everything runs as SQL expressions.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import broadcast_if_small

N_BUCKETS = 1 << 14
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
_WHITE = "[\\x20\\x09-\\x0D]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngrams(docs: DataFrame) -> DataFrame:
    """One row per token of each text, with the other columns of ``docs``: the
    bucket of the token (``one``) and of its pair with the next token or the end
    (``two``). A text without tokens has one row with null buckets."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN), F.lit(0))
    bucket = lambda *parts: F.when(F.col("gram.token").isNotNull(), F.pmod(F.xxhash64(*parts), F.lit(N_BUCKETS)).cast("int"))
    others = [c for c in docs.columns if c != "text"]
    pairs = F.arrays_zip(F.col("tokens").alias("token"), F.slice("tokens", 2, F.size("tokens")).alias("next"))
    return (docs.select(*others, F.coalesce(tokens, F.array().cast("array<string>")).alias("tokens"))
            .select(*others, F.explode_outer(pairs).alias("gram"))
            .select(*others, bucket("gram.token").alias("one"), bucket("gram.token", "gram.next").alias("two")))


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio per bucket: trusted documents against all of ``docs``.

    ``trusted`` lists the ``doc_id`` of trusted documents, which all make up the
    target. Without any, all ratios are 0.
    """
    ids = broadcast_if_small(trusted.select(F.col("doc_id").alias("trusted_id")).where(F.col("trusted_id").isNotNull()).distinct())
    # Rows without an id match nothing; a hash in its place spreads them over the tasks of a shuffle.
    spread = F.coalesce("doc_id", F.xxhash64("text").cast(docs.schema["doc_id"].dataType))
    grams = (docs.select("doc_id", "text").join(ids, (spread == F.col("trusted_id")) & F.col("doc_id").isNotNull(), "left")
             .select(F.col("trusted_id").isNotNull().cast("long").alias("target"), "text"))
    grams = ngrams(grams).where(F.col("one").isNotNull()).select("target", F.explode(F.array("one", "two")).alias("bucket"))
    counts = {r.bucket: (r.n, r.target) for r in
              grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("target")).collect()}
    n, target = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not target:
        return [0.0] * N_BUCKETS
    smooth = 0.1 * target / N_BUCKETS
    ratio = lambda raw, good: log((good + smooth) / (target + smooth * N_BUCKETS)) - log((raw * target / n + smooth) / (target + smooth * N_BUCKETS))
    return [ratio(*counts.get(b, (0, 0))) for b in range(N_BUCKETS)]


def likelihood_ratio(weights: list[float]) -> Column:
    """Aggregate of a text's ``ngrams``: their mean log-likelihood ratio; 0 without any."""
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    return F.coalesce(F.avg(F.get(table, F.col("one")) + F.get(table, F.col("two"))) / 2, F.lit(0.0))


def _windows(words: Column) -> Column:
    """Hashes of the five words from each position on."""
    last = F.greatest(F.size(words) - 4, F.lit(0))
    return F.transform(F.arrays_zip(*(F.slice(words, i, last) for i in range(1, 6))), lambda w: F.xxhash64(w))


def _covered(placed: Column) -> Column:
    """Words under the repeated ones of ``placed`` windows (hash ``h`` and position ``i``, sorted)."""
    same = F.filter(placed, lambda x, k: F.coalesce(x["h"] == F.get(placed, k - 1)["h"], F.lit(False))
                    | F.coalesce(x["h"] == F.get(placed, k + 1)["h"], F.lit(False)))
    starts = F.sort_array(F.transform(same, lambda x: x["i"]))
    state = F.struct(F.lit(0).alias("covered"), F.lit(-5).alias("last"))
    return F.aggregate(starts, state, lambda s, i: F.struct((s["covered"] + F.least(F.lit(5), i - s["last"])).alias("covered"), i.alias("last")),
                       lambda s: s["covered"])


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and plain measures of every row: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one, blank ones aside) and ``n_repeat_words`` (words in five-word windows
    that occur more than once)."""
    text, words = F.coalesce("text", F.lit("")), F.col("words")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", "text", F.array_remove(F.split("text", _WHITE + "+"), "").alias("words"), lines.alias("lines"))
            .select("doc_id", "text", F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                    F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), _windows(words).alias("windows"))
            .withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed)))
            .select("doc_id", "text", *(F.col(c).cast("long") for c in MEASURES[:-1]),
                    F.coalesce(_covered(F.col("placed")), F.lit(0)).cast("long").alias("n_repeat_words")))


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.25) -> DataFrame:
    """The plain measures of every row, ``base_failed`` (fewer than 10 words, or
    more than a fifth of them repeated), ``likelihood_ratio`` and ``kept``: not
    failed, and a ratio of at least ``threshold``.

    Null texts count as empty and fail. Rows with a null or repeated ``doc_id``
    are judged like any other; other columns are ignored.
    """
    weights = bucket_weights(docs, trusted)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = text_measures(docs).withColumn("row", F.monotonically_increasing_id())
    return (ngrams(rows).groupBy("row", "doc_id", *MEASURES).agg(likelihood_ratio(weights).alias("likelihood_ratio")).drop("row")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= threshold)))
