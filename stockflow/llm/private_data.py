"""Find personal data in text, disguised or not, by source position.

Plain e-mail addresses, IP addresses, payment card and telephone numbers are
found by their patterns. Disguises are undone by two transducers: one replaces
characters that look like ASCII ones, one for one; the other rewrites spelled
digits, "at" and "dot", and drops invisible characters, and remembers where each
piece came from. Spelled digits in a row become one number. What the patterns find in the rewritten text is mapped back to
the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")

# Letters of other scripts that look like an ASCII letter: Cyrillic, then Greek.
_LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοντ", "ABEKMHOPCTXaeopcyxijsdqw" "ABEZHIKMNOPTYXovt", strict=True))


def _plain_forms() -> dict[int, str]:
    """Full-width and mathematical letters, digits and signs, and all decimal
    digits, to ASCII, by their Unicode properties; and the look-alikes."""
    out = {ord(k): v for k, v in _LOOKALIKES.items()}
    for code in (*range(0x0660, 0x1C5A), *range(0xA620, 0xABFA), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        digit, plain = unicodedata.decimal(chr(code), None), unicodedata.normalize("NFKC", chr(code))
        if digit is not None:
            out[code] = str(digit)
        elif code >= 0xFF00 and len(plain) == 1 and plain.isascii():
            out[code] = plain
    return out


_PLAIN = _plain_forms()
#: Digits in English, French, German and Spanish.
_NUMBERS = {word: str(digit) for digit, words in enumerate((
    "zero oh zéro null cero", "one un eins uno", "two deux zwei zwo dos", "three trois drei tres", "four quatre vier cuatro",
    "five cinq fünf fuenf cinco", "six sechs seis", "seven sept sieben siete", "eight huit acht ocho", "nine neuf neun nueve")) for word in words.split()}
# By first letter, so that most words are ruled out after few comparisons.
_NUMBER = "|".join(f"{c}(?:{'|'.join(w[1:] for w in _NUMBERS if w[0] == c)})" for c in sorted({w[0] for w in _NUMBERS}))
_POINT = "point|punkt|punto"
_AT = (r"\s{0,3}[\[({<]\s{0,3}at\s{0,3}[\])}>]\s{0,3}"
       r"|(?<=\w)\s{1,3}at\s{1,3}(?=[a-z0-9-]{1,63}(?:\s{1,3}dot\s{1,3}|\s{0,3}[\[({<]\s{0,3}dot|\.[a-z]))")
_REWRITES = re.compile(
    # invisible characters
    r"(?P<drop>[­​-‏⁠﻿]+)"
    # [at], (at), {at}, <at>, and a bare "at" before a name and a "dot"
    rf"|(?P<at>{_AT})"
    # "dot", and before a digit also the words of other languages
    r"|(?P<dot>\s{0,3}[\[({<]\s{0,3}dot\s{0,3}[\])}>]\s{0,3}|(?<=\w)\s{1,3}dot\s{1,3}(?=\w)"
    rf"|(?<=\w)\s{{1,3}}(?:{_POINT})\s{{1,3}}(?=[0-9]|(?:{_NUMBER})\b))"
    # the space between a name and the spelled digits that end it
    rf"|(?P<gap>(?<=[^\W\d_])[ ]{{1,3}}(?=(?:{_NUMBER})\b(?:[ -]{{1,3}}(?:{_NUMBER})\b)*(?:{_AT})))"
    # a spelled digit, with the space before the next one
    rf"|(?P<number>\b(?:{_NUMBER})\b)(?:[ -]{{1,3}}(?=(?:{_NUMBER})\b))?|(?P<plus>\bplus\s{{1,3}}(?=[0-9]|{_NUMBER}))",
    re.IGNORECASE)
#: Texts without any of these have no disguise that the second transducer undoes.
_CUES = re.compile(r"[­​-‏⁠﻿]|[\[({<]\s{0,3}(?:at|dot)\s{0,3}[\])}>]|\bat\s{1,3}[a-z0-9-]{1,63}\.[a-z]|\bdot\b"
                   rf"|\b(?:{_POINT})\s{{1,3}}(?:[0-9]|(?:{_NUMBER})\b)"
                   rf"|\b(?:{_NUMBER})[\s-]{{1,3}}(?:{_NUMBER}|[0-9]+)\b|[0-9][\s-]{{1,3}}(?:{_NUMBER})\b", re.IGNORECASE)

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Spans (number of the kind, start, end) of undisguised identifiers, by kind and start."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if domain and start < at:
            out.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m.group().split(".")))]
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                digits = _DIGITS.sub("", m.group())
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    out.append((kind, *m.span()))
    return out


def rewritten(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where each of its pieces starts, there and in the source."""
    pieces, here, there, length, last = [], [], [], 0, 0
    for m in _REWRITES.finditer(text):
        new = {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup, _NUMBERS.get((m["number"] or "").lower(), ""))
        for piece, start in ((text[last:m.start()], last), (new, m.start())):
            if piece:
                pieces.append(piece)
                here.append(length)
                there.append(start)
                length += len(piece)
        last = m.end()
    return "".join([*pieces, text[last:]]), [*here, length], [*there, last]


def find_disguised(text: str) -> list[Span]:
    """Spans of identifiers that show only once disguises are undone."""
    plain = text if text.isascii() else text.translate(_PLAIN)
    found = find_plain(plain) if plain != text else []
    if _CUES.search(plain):
        clear, here, there = rewritten(plain)

        def source(position: int) -> tuple[int, int]:
            piece = bisect_right(here, position) - 1
            return piece, there[piece] + position - here[piece]
        for kind, start, end in find_plain(clear):
            piece, last = source(end - 1)
            # A rewritten piece is one character made of all that it replaced.
            one = piece + 1 < len(here) and here[piece + 1] - here[piece] == 1
            found.append((kind, source(start)[1], _end_of(plain, last) if one else last + 1))
    return found


def _end_of(text: str, start: int) -> int:
    """End of what the transducer replaced at ``start``, or of the one character there."""
    m = _REWRITES.match(text, start)
    return m.end("number") if m and m.lastgroup == "number" else start + 1


def find_private(text: str) -> tuple[list[Span], list[Span]]:
    """Undisguised spans, and all spans: these and disguised ones that overlap none of the same kind."""
    base = find_plain(text)
    disguised = find_disguised(text)
    if not disguised:
        return base, base
    taken: list[list[tuple[int, int]]] = [[(s, e) for k, s, e in base if k == kind] for kind in range(len(KINDS))]
    for kind, start, end in disguised:
        # Spans of a kind never overlap, so only the last one that starts before this one's end can.
        at = bisect_left(taken[kind], (end, 0))
        if not at or taken[kind][at - 1][1] <= start:
            taken[kind].insert(at, (start, end))
    return base, [(kind, *span) for kind, own in enumerate(taken) for span in own]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def private_spans(docs: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, the number of undisguised spans of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``plain_spans`` and
    ``spans`` (all). Spans are ``kind:start:end`` in code points, end exclusive,
    by kind and start, comma-joined.

    Null and empty texts have none. Rows with a null or repeated ``doc_id`` are
    searched like any other; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            found = [find_private(t or "") for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array([_written(b) for b, _ in found], pa.string()), pa.array([_written(a) for _, a in found], pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "plain_spans", "spans"])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, plain_spans string, spans string"))
