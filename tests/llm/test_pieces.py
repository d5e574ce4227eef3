"""The piece codec against the library that the model belongs to."""

import os
import random
from array import array

import pytest
import sentencepiece

from stockflow.llm.pieces import PieceCodec, PrefixTable, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: signs that the model treats in special ways, in any order.
SIGNS = ["a", "b", "tion", "The", " ", "  ", "▁", "\n", "\t", "\r", "\0", "é", "日本", "🙂", "ﬁ", "<s>", "</s>", "<0x0A>", ".", ",", "​", "́", "�", "1999"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(PATH)


def ids(numbers):
    return array("I", numbers).tobytes()


def test_random_texts_get_the_librarys_ids_and_come_back_the_same(codec, library):
    rng = random.Random(3)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [" " * n + tail for n in range(40) for tail in ("", "a", "the")] + ["abcé" * 50_000]
    for text in texts:
        expected = library.encode(text)
        assert codec.encode(text) == ids(expected), text
        assert codec.decode(ids(expected)) == library.decode(expected), text


def test_any_ids_decode_as_the_library_decodes_them(codec, library):
    rng = random.Random(4)
    for _ in range(3000):
        numbers = [rng.choice((rng.randrange(300), rng.randrange(len(library)))) for _ in range(rng.randint(0, 9))]
        assert codec.decode(ids(numbers)) == library.decode(numbers), numbers


def test_each_prefix_ends_as_merging_step_by_step_ends_it():
    rng = random.Random(5)
    for _ in range(60):
        ranks: dict = {}
        while len(ranks) < 25:  # as in training, a merge joins two tokens that exist
            one, two = (rng.choice([*"abc", *ranks]) for _ in range(2))
            ranks.setdefault(one + two, len(ranks))
        table = PrefixTable(ranks)
        for _ in range(40):
            word = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
            merged = [tree if isinstance(tree, str) else tree[0] for tree in table.merged(word)]
            if all(table.edges(token) for token in merged):
                assert table.tokens(word)[::-1] == merged, (word, ranks)


def test_rows_with_nulls_repeats_and_extra_columns(spark, library):
    texts = ["one two", None, "", "one two", "x" * 30_000 + " end"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in zip([1, 2, None, 1, 5], texts)], "doc_id long, text string, ids string")
    rows = encode_pieces(docs).collect()
    assert sorted((r.doc_id or 0, bytes(r.ids), r.decoded) for r in rows) == sorted(
        (i or 0, ids(library.encode(t or "", add_bos=True, add_eos=True)), t or "") for i, t in zip([1, 2, None, 1, 5], texts))
    assert encode_pieces(docs.limit(0)).count() == 0
