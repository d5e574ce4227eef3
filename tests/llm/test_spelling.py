"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

from stockflow.llm.spelling import spelling_variants

RNG = random.Random(8)


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(texts, min_chars=6, min_count=5, ratio=5):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= min_chars and n >= min_count}
    others = {w: [x for x in words if near(w, x)] for w in words}
    best = {w: min(x, key=lambda v: (-words[v], v)) for w, x in others.items() if x}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_comparing_all_words(spark):
    # Few letters and many repeats, so that words have several neighbours, ties and chains of forms.
    words = list({"".join(RNG.choices("abÉé", k=RNG.randint(5, 8))) for _ in range(250)}) + ["letters", "leters", "lettters", "LETTERS", "aaaaaa", "aaaaaaa"]
    texts = [" ".join([w] * RNG.choice((4, 5, 30, 160, 900))) + RNG.choice((".", "\n", "1x")) for w in words] + [None, "", "z" * 5000]
    texts += [" ".join([w] * n) for w, n in (("mnopqr", 5), ("mnopqs", 30), ("mnopts", 160), ("mnouts", 900))]
    docs = spark.createDataFrame([(t, 1) for t in texts + texts[:3]], "text string, rank int")
    rows = spelling_variants(docs).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows) and found == expected(texts + texts[:3])
    assert {r.root for r in rows if r.word.startswith("mno")} == {"mnouts"}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
