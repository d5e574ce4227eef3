"""Group the spelling variants of a corpus's words around their frequent forms.

Two words are near if one inserted, deleted or replaced letter makes them equal.
Each word is a path in a trie and, read backwards, in a second one. A word cut at
a letter is a pair of nodes, one for what stands before the cut and one for what
stands after it. Words that differ in one letter have an equal pair once that
letter is skipped; a word with a letter more has, with it skipped, the pair of the
shorter word cut at that place. So near words meet in a join on pairs of node
numbers, and no two words are compared letter by letter.

A node's number is a 64-bit hash of its path, so that every task numbers alike. At
most one word per letter of the alphabet skips a letter at a given pair, which
bounds what meets there, however many words there are.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.ordered import descending_order
from stockflow.llm.hashing import mix, slices
from stockflow.llm.storage import stored

#: Words counted in a task before their counts are handed on.
_COUNTED = 300_000
_BASE = 0xD6E8FEB86659FD93
#: How a word stands at a pair of nodes: cut there, or with a letter skipped. Of a
#: letter that repeats only the last one counts as the one too many.
CUT, SKIPPED, SPARE = range(3)


def count_words(docs: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters (A-Z in lower case) with at
    least ``min_chars`` letters that occur ``min_count`` times or more."""
    run_of_letters = re.compile(f"[A-Za-z\\u00C0-\\u00FF]{{{min_chars},}}")

    def batch(counts: Counter):
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def run(batches):
        counts: Counter = Counter()
        for rows in batches:
            for part in slices(rows, "text"):
                for text in part.column("text").fill_null("").cast(pa.binary()).to_pylist():
                    counts.update(run_of_letters.findall(text.lower().decode()))  # of bytes, this changes A-Z alone
                if len(counts) > _COUNTED:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)
    return (docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word, all pairs of nodes it has, cut or with a letter skipped: the
    word's position in the list, the forward and the backward node, and the kind."""
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).astype(np.uint64)
    size = np.array([len(w) for w in words], dtype=np.int64)
    last = np.cumsum(size)
    first = last - size
    # Nodes before and after each cut, the word's own ends included, so one more than letters.
    word = np.repeat(np.arange(len(words)), size + 1)
    at = np.arange(len(word)) - word
    step = np.arange(size.max(initial=0) + 1)
    powers = np.cumprod(np.where(step == 0, 1, np.uint64(_BASE)), dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(first, size)
    sums = lambda power: np.concatenate([powers[:0], [np.uint64(0)], np.cumsum((letters + np.uint64(1)) * powers[power], dtype=np.uint64)])
    forward, backward = sums(place), sums(np.repeat(size, size) - 1 - place)
    before = mix(forward[at] - forward[first[word]])
    after = mix(~(backward[last[word]] - backward[at]))
    inner = np.flatnonzero(at < last[word])  # cuts with a letter after them
    letter = at[inner]
    repeats = (letter + 1 < last[word[inner]]) & (letters[np.minimum(letter + 1, len(letters) - 1)] == letters[letter]) if len(letters) else letter > 0
    return (np.concatenate([word, word[inner]]), np.concatenate([before, before[inner]]).view(np.int64),
            np.concatenate([after, after[inner + 1]]).view(np.int64),
            np.concatenate([np.full(len(word), CUT), np.where(repeats, SKIPPED, SPARE)]).astype(np.int8))


def near_words(words: DataFrame) -> DataFrame:
    """``rank``, ``n_near`` and ``nearest`` (the smallest rank among them) for every
    word of ``words`` (``word``, ``rank``) that has near ones."""
    def run(batches):
        for rows in batches:
            for part in slices(rows, "word"):
                word, before, after, kind = node_pairs(part.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("rank").take(pa.array(word)), pa.array(before), pa.array(after), pa.array(kind)],
                                                 names=["rank", "before", "after", "kind"])
    cuts = words.select("word", "rank").mapInArrow(run, "rank long, before long, after long, kind byte")
    # At a pair: the words with a letter skipped by rank, then the one that is cut there.
    pair = Window.partitionBy("before", "after").orderBy(F.col("kind") == CUT, "rank")
    all_there = pair.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skipped, spare, cut = F.col("kind") != CUT, F.col("kind") == SPARE, F.col("kind") == CUT
    rank_if = lambda kind: F.when(kind, F.col("rank"))
    there = cuts.select(
        "rank", "kind", F.count_if(skipped).over(all_there).alias("skips"), F.count_if(spare).over(all_there).alias("longer"),
        F.min(rank_if(spare)).over(all_there).alias("best_longer"), F.max(rank_if(cut)).over(all_there).alias("shorter"),
        F.when(F.row_number().over(pair) == 1, F.lead(rank_if(skipped)).over(pair)).otherwise(F.first("rank").over(all_there)).alias("replaced"))
    has_shorter = (F.col("kind") == SPARE) & F.col("shorter").isNotNull()
    return (there.select("rank", F.when(cut, F.col("longer")).otherwise(F.col("skips") - 1 + has_shorter.cast("int")).alias("n_near"),
                         F.when(cut, F.col("best_longer")).otherwise(F.least("replaced", F.when(has_shorter, F.col("shorter")))).alias("nearest"))
            .where(F.col("n_near") > 0).groupBy("rank").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``rank`` and ``root``, where following ``forms`` (``rank``, ``form``) ends. Each
    round doubles the steps taken, so few are needed even for long chains."""
    reached = stored(forms.select("rank", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        joined = stored(reached.join(further, "root", "left").select("rank", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        reached = joined.select("rank", "root")
        if joined.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of the texts with its ``form``, the near word that it is
    most likely a variant of, and its ``root``, where following the forms ends.

    Words are runs of Latin letters with A-Z in lower case, of ``min_chars`` letters
    or more, that occur ``min_count`` times or more (``n``). ``n_near`` counts the
    near words. The form is the most frequent of them (of equals the first in
    code-point order) if it occurs at least ``ratio`` times as often as the word
    (``form_n``), else null; a word without form is its own root. Null and empty
    texts have no words; other columns are ignored; copies of documents count.
    """
    ranked = stored(descending_order(stored(count_words(docs, min_chars, min_count), "words"), "n", "word", "rank"), "ranked-words")
    target = ranked.select(F.col("rank").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = stored(ranked.join(near_words(ranked), "rank", "left").join(target, "nearest", "left")
                  .withColumn("varies", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))), "near-words")
    roots = last_forms(near.where("varies").select("rank", F.col("nearest").alias("form")))
    root_words = ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    return (near.join(roots.join(root_words, "root").select("rank", "root_word"), "rank", "left")
            .select("word", F.when(F.col("varies"), F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("varies"), F.col("form_n")).alias("form_n")))
