"""Encode texts as a sentencepiece model of BPE type does, and decode them again.

BPE merges the best-ranked neighbours of a word until none are left. The same
tokens come from a table over the word's prefixes: each prefix has exactly one
last token, the one that an automaton finds at its end and that may follow the
last token of what stands before it. Two tokens may follow each other if no merge
across their border would have come before the merges that made them. Going back
from the end of the word, the table gives its tokens. So a word takes time in
proportion to its length, however long it is.
"""

from __future__ import annotations

import codecs
import os
import re
import sys
from array import array
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.hashing import slices
from stockflow.llm.storage import WordCache, worker_cached

SPACE = "▁"
#: Spaces with what follows them: no piece has a space after another character.
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Signs at a word's end that are encoded by themselves where no token joins them to a letter.
_ENDS = ".,"


class PrefixTable:
    """Splits words into tokens: single characters, and the longer ones in
    ``ranks``, with the place of their merge in the order of merges."""

    def __init__(self, ranks: dict[str, float]):
        import ahocorasick
        self.ranks, self.automaton = ranks, ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.edges = lru_cache(len(ranks))(self._edges)
        self.follows = lru_cache(200_000)(self._follows)

    def merged(self, text: str) -> list:
        """``text`` merged step by step, as trees: characters, or (token, left tree, right tree)."""
        trees, names = list(text), list(text)
        while True:
            ranks = [self.ranks.get(a + b, inf) for a, b in zip(names, names[1:])]
            if min(ranks, default=inf) == inf:
                return trees
            i = ranks.index(min(ranks))
            names[i:i + 2] = [names[i] + names[i + 1]]
            trees[i:i + 2] = [(names[i], trees[i], trees[i + 1])]

    def _edges(self, token: str) -> tuple[list, list] | None:
        """What stood at the token's left and at its right edge while it was merged:
        (text, rank of the merge that made it, of the one that took it in), from the
        whole token down. None if merging does not end in this token."""
        trees, out = self.merged(token), []
        if len(trees) > 1:
            return None
        for side in (1, 2):
            edge, tree, taken = [], trees[0], inf
            while not isinstance(tree, str):
                made = self.ranks[tree[0]]
                edge.append((tree[0], made, taken))
                tree, taken = tree[side], made
            out.append([*edge, (tree, -inf, taken)])
        return out[0], out[1]

    def _follows(self, one: str, two: str) -> bool:
        """Whether merging ``one + two`` ends in these two tokens."""
        left, right = self.edges(one), self.edges(two)
        if left is None or right is None:
            return False
        # Of merges with equal ranks the leftmost comes first: inside ``one``, then across, then inside ``two``.
        return not any(a_made <= b_taken and b_made < a_taken and (across := self.ranks.get(a + b, inf)) < a_taken
                       and across <= b_taken and across < inf
                       for a, a_made, a_taken in left[1] for b, b_made, b_taken in right[0])

    def tokens(self, word: str) -> list[str]:
        """The word's tokens, from the last to the first."""
        last: list = [None] * (len(word) + 1)
        done = 0  # up to here, prefixes without a longer last token end in a single character
        for at, token in self.automaton.iter(word):
            while done < at:
                done += 1
                last[done] = last[done] or word[done - 1]
            if last[at + 1] is None:
                start = at + 1 - len(token)
                if self.follows(last[start], token) if start else self.edges(token):
                    last[at + 1] = token
        out, end = [], len(word)
        while end:
            out.append(last[end] or word[end - 1])
            end -= len(out[-1])
        return out


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class PieceCodec(WordCache):
    """Encodes and decodes texts with the model file at ``path``; keeps the ids
    (little-endian 32-bit) of the words it meets, without the space before them."""

    def __init__(self, path: str):
        import sentencepiece
        super().__init__(self._encoded)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {pieces[i]: array("I", [i]).tobytes() for i in plain}
        self.table = PrefixTable({pieces[i]: -model.get_score(i) for i in plain if len(pieces[i]) > 1})
        self.joined = {a + b for token in self.table.ranks for a, b in zip(token, token[1:])}
        self.bytes = [array("I", [model.piece_to_id(f"<0x{b:02X}>")]).tobytes() for b in range(256)]
        self.ends = lru_cache(1000)(self._ids)
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.spaced = {i for i in plain if pieces[i][0] == SPACE}
        self.lines = not any("\n" in pair for pair in self.joined)
        self.written = [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i)
                        else " ⁇ ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        codecs.register_error("each-byte", _each_byte)

    def _encoded(self, word: str) -> bytes:
        stem = word.rstrip(_ENDS)
        if stem and stem != word and stem[-1] + word[len(stem)] not in self.joined:
            return self[stem] + self.ends(word[len(stem):])
        return self._ids(word if word[:1] == "\n" and self.lines else SPACE + word)

    def _ids(self, word: str) -> bytes:
        tokens = self.table.tokens(word)
        return b"".join([self.ids.get(token) or b"".join(self.bytes[b] for b in token.encode()) for token in reversed(tokens)])

    def encode(self, text: str) -> bytes:
        """All ids of a text, without begin and end."""
        if not text:
            return b""
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return b"".join(map(self._ids, _WORDS.findall(SPACE + text.replace(" ", SPACE))))
        if self.lines:  # a line break that no token holds also parts words; it starts the second one
            text = text.replace("\n", " \n")
        return b"".join(map(self.__getitem__, text.split(" ")))

    def decode(self, ids: bytes) -> str:
        """The text of the ids, without the space that encoding puts before the first word."""
        numbers = memoryview(ids).cast("I")
        text = b"".join(map(self.written.__getitem__, numbers))
        spaced = next((i in self.spaced for i in numbers if self.written[i]), False)
        return text[spaced:].decode("utf-8", "each-byte")


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian 32-bit, with begin and end ids)
    and ``decoded`` (the text that these ids give) for every row.

    ``model_path`` is a sentencepiece model of BPE type with byte fallback and
    without normalisation rules, by default ``piece_bpe_32k.model`` in the folder
    ``TOKENIZER_DIR``. Strings that look like special tokens are ordinary text.
    Null texts count as empty: just the begin and end ids. Rows with a null or
    repeated ``doc_id`` are encoded like any other; other columns are ignored.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if sys.byteorder != "little":
        raise RuntimeError("ids are written in the machine's byte order, which must be little-endian")

    def run(batches):
        codec = worker_cached(f"pieces:{path}", lambda: PieceCodec(path))
        begin, end = (array("I", [i]).tobytes() for i in (codec.begin, codec.end))
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                ids = [begin + codec.encode(text or "") + end for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                                                 names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
