"""The corpus jobs over a small made-up folder equal plain loops written from
their definitions, checksums and digests included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockflow.llm import jobs

SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = random.Random(31)
VOCABULARY = ["".join(RNG.choices("abcdeé$|", k=RNG.randint(1, 7))) for _ in range(300)]
#: Invented identifiers, some of them with a wrong checksum or number range.
IDENTIFIERS = ["bo@mail.example.org", "10.0.0.255", "10.0.0.256", "4111 1111 1111 1111", "4111 1111 1111 1112", "+44 20 7946 0958", "+12 34"]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def documents():
    lines = [prose(RNG.randint(8, 20)) for _ in range(12)]
    items = [prose(n) for n in (3, 5, 24, 40)]
    texts = []
    for _ in range(120):
        parts = [prose(RNG.randint(0, 60)) for _ in range(RNG.randint(1, 4))] + RNG.choices(lines, k=RNG.randint(0, 4))
        if RNG.random() < 0.3:
            parts.append(f"{prose(9)} {RNG.choice(items)} {RNG.choice(IDENTIFIERS)} {prose(5)}")
        RNG.shuffle(parts)
        texts.append("\n".join(RNG.choice([p, p.upper(), f"\t{p} \r"]) if p in lines else p for p in parts))
    for text in texts[:20]:  # near copies
        words = text.split(" ")
        words[RNG.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    return dict(enumerate([*texts, texts[0], None, "", " \n ", "one", "one two"])), dict(enumerate(items))


DOCS, ITEMS = documents()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*DOCS.items()], "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*ITEMS.items()], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def found(job, spark, folder):
    rows = {r.doc_id: r for r in job(spark, folder).collect()}
    assert rows.keys() == DOCS.keys()
    return rows


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text, n):
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_shards(spark, folder):
    rows, shards = found(jobs.shard_documents, spark, folder), defaultdict(list)
    for i, text in DOCS.items():
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
        shards[rows[i].shard].append(rows[i].slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values()) and set(shards) <= set(range(24))


def test_shared_lines(spark, folder):
    key = lambda line: lower(line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in DOCS.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    rows, n_dropped = found(jobs.shared_lines, spark, folder), 0
    for i, text in DOCS.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        assert tuple(rows[i]) == (i, len(lines), len(lines) - len(kept), digest("\n".join(kept)))
        n_dropped += len(lines) - len(kept)
    assert n_dropped > 50


def test_quality_measures(spark, folder):
    rows = found(jobs.document_quality, spark, folder)
    for i, text in DOCS.items():
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        copies = sum(bool(WORD.search(line)) and line in lines[:k] for k, line in enumerate(lines))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated), failed)
        assert not (failed and r.kept)


def test_benchmark_leaks(spark, folder):
    want = set()
    for item, text in ITEMS.items():
        n = min(5, len(WORD.findall(text)))
        asked = shingles(text, n)
        want |= {(i, item) for i, doc in DOCS.items() if len(asked & shingles(doc, n)) >= 0.8 * len(asked)}
    assert len(want) > 20
    rows = jobs.benchmark_leaks(spark, folder).collect()
    assert len(rows) == len(want) and {(r.doc_id, r.item_id) for r in rows} == want


def test_near_duplicates(spark, folder):
    sets = {i: shingles(text, 3) for i, text in DOCS.items()}
    group = {i: i for i in DOCS}
    for a in DOCS:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    assert len(set(group.values())) < len(DOCS) - 5
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found(jobs.near_duplicates, spark, folder).items()} == {
        i: (len(sets[i]), g, g == i) for i, g in group.items()}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_private_data(spark, folder):
    only_digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(only_digits(m)) <= 19 and luhn(only_digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m)) <= 15)}
    totals = Counter()
    for i, r in found(jobs.private_data, spark, folder).items():
        spans = [(kind, *m.span()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, DOCS[i] or "") if valid(m[0])]
        count = Counter(kind for kind, *_ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(count[k] for k in kinds)
        plain = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert r.base_sha256 == digest(",".join(plain)) and set(plain) <= set(r.spans.split(",")) | {""}
        totals += count
    assert len(totals) == 4


def test_packed_sequences(spark, folder):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for i, text in DOCS.items()}
    covered, sequences = Counter(), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.ids_crc32, r.doc_tokens, len(piece)) == (zlib.crc32(piece.tobytes()), len(ids[r.doc_id]), r.length)
        covered.update((r.doc_id, k) for k in range(r.start, r.start + r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(covered) == sum(map(len, ids.values())) and set(covered.values()) == {1}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
