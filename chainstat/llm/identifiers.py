"""Personal identifiers (e-mail, IP, card and phone numbers) in plain and in disguised text.

Plain identifiers follow fixed patterns. For disguised ones, transducers rewrite
look-alike letters and digits, spelled digits and "(at)"/"dot" forms; the same
patterns run over the rewritten text, and each hit is mapped back to the source
characters it came from. All scans take time linear in the text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧον", "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXov", strict=True))
DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
SPELLED = re.compile(r"(?i)\b(?:" + "|".join(DIGITS) + r")\b")
NUMBER_RUN = re.compile(r"(?i)(?:\bplus\b ?)?(?:(?:[0-9]|\b(?:" + "|".join(DIGITS) + r")\b)(?: dot |[ .()-]{0,2}))++")
PLUS = re.compile(r"(?i)\bplus\b ?")
BRACKETED = re.compile(r"(?i) ?[(\[{<] ?(at|@|dot|\.) ?[)\]}>] ?")
SPOKEN_AT = re.compile(r"(?i) at (?=[a-z0-9-]{1,63}(?:(?: dot |\.)[a-z0-9-]{1,63}){0,8} dot [a-z]{2,24}\b)")
SPOKEN_DOT = re.compile(r"(?i)(?<=[a-z0-9]) dot (?=[a-z0-9])")
INVISIBLE = re.compile("[­​-‍⁠﻿]")


class LookAlikes(dict):
    """Translation table that resolves each character once: decimal digits, full-width forms and look-alike letters."""

    def __missing__(self, code: int) -> int:
        letter = chr(code)
        if letter in LOOK_ALIKES:
            self[code] = ord(LOOK_ALIKES[letter])
        elif 0xFF01 <= code <= 0xFF5E:  # full-width ASCII
            self[code] = code - 0xFEE0
        else:
            digit = unicodedata.decimal(letter, None)
            self[code] = code if digit is None else 48 + digit
        return self[code]


PLAIN = LookAlikes()


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: list[int]) -> bool:
    return (sum(digits[-1::-2]) + sum(LUHN_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def find_identifiers(text: str) -> dict[str, list[Span]]:
    """Plain identifiers of each kind: leftmost, not overlapping within a kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for m in CARD.finditer(text):
        if m.end() - m.start() < 38:  # 19 digits and 18 separators are 37 characters
            digits = [int(c) for c in m[0] if c not in " -"]
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found["card"].append(m.span())
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found["phone"].append(m.span())
    return found


class Rewriting:
    """A text under rewriting that remembers which source characters each of its parts came from."""

    def __init__(self, text: str):
        self.text = text
        self.starts, self.sources = [0], [(0, len(text), True)]  # of parts; True: copied letter by letter

    def source(self, start: int, end: int) -> Span:
        """The source span of a span of the present text."""
        def part(at: int) -> tuple[int, int, int]:
            i = bisect_right(self.starts, at) - 1
            low, high, copied = self.sources[i]
            offset = at - self.starts[i]
            return (low + offset, low + offset + 1, 0) if copied else (low, high, 0)
        return part(start)[0], part(end - 1)[1]

    def apply(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans (from, to, new text), given in order and apart from each other."""
        if not edits:
            return
        pieces: list[str] = []
        starts: list[int] = []
        sources: list[tuple[int, int, bool]] = []
        at = length = 0

        def copy(low: int, high: int) -> None:
            nonlocal length
            i = bisect_right(self.starts, low) - 1
            while low < high:
                stop = min(high, self.starts[i + 1] if i + 1 < len(self.starts) else high)
                s, e, copied = self.sources[i]
                if stop > low:
                    starts.append(length)
                    sources.append((s + low - self.starts[i], s + stop - self.starts[i], True) if copied else (s, e, False))
                    pieces.append(self.text[low:stop])
                    length += stop - low
                low, i = stop, i + 1

        for low, high, new in edits:
            copy(at, low)
            if new:
                starts.append(length)
                sources.append((*self.source(low, high), False))
                pieces.append(new)
                length += len(new)
            at = high
        copy(at, len(self.text))
        self.text, self.starts, self.sources = "".join(pieces), starts or [0], sources or [(0, 0, True)]


def _spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Digits for number words that stand in a run of at least four digits or number words."""
    for run in NUMBER_RUN.finditer(text):
        found = list(SPELLED.finditer(text, *run.span()))
        if found and len(found) + sum(map(str.isdigit, run[0])) >= 4:
            if plus := PLUS.match(text, *run.span()):
                yield *plus.span(), "+"
            for m in found:
                yield *m.span(), str(DIGITS.index(m[0].lower()))


def undisguised(text: str) -> Rewriting | None:
    """The text with disguises undone, or None if it has none."""
    plain = text if text.isascii() else text.translate(PLAIN)
    low = plain.lower()
    spelled = sum(low.count(word) for word in DIGITS) > 0
    dots = "dot" in low or BRACKETED.search(plain)
    hidden = not text.isascii() and INVISIBLE.search(plain)
    if plain == text and not (spelled or dots or hidden):
        return None
    out = Rewriting(plain)
    if hidden:
        out.apply([(*m.span(), "") for m in INVISIBLE.finditer(out.text)])
    if spelled:
        out.apply(list(_spelled_digits(out.text)))
    if dots:
        out.apply([(*m.span(), "@" if m[1].lower() in ("at", "@") else ".") for m in BRACKETED.finditer(out.text)])
        out.apply([(*m.span(), "@") for m in SPOKEN_AT.finditer(out.text)])
        out.apply([(*m.span(), ".") for m in SPOKEN_DOT.finditer(out.text)])
    return out if out.text != text else None


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that show only after rewriting, as source spans that overlap no plain one of their kind."""
    out = undisguised(text)
    if out is None:
        return {}
    added: dict[str, list[Span]] = {}
    for kind, spans in find_identifiers(out.text).items():
        known = plain[kind]
        for start, end in (out.source(*s) for s in spans):
            i = bisect_right(known, (start, len(text) + 1))
            if not (i and known[i - 1][1] > start or i < len(known) and known[i][0] < end):
                added.setdefault(kind, []).append((start, end))
    return added


def written(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{s}:{e}" for kind in KINDS for s, e in sorted(spans.get(kind, ())))


def scan_identifiers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each input row, repeated and null ids included; a null text counts as empty.

    n_email, n_ip, n_card and n_phone count the plain identifiers, base_sha256 is the digest
    of their spans; spans lists plain and disguised ones as kind:start:end in code points;
    n_disguised counts what the rewriting added.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for value in batch.column(1):
                text = value.as_py() or ""
                plain = find_identifiers(text)
                added = find_disguised(text, plain)
                every = {k: plain[k] + added.get(k, []) for k in KINDS} if added else plain
                row = (*(len(plain[k]) for k in KINDS), hashlib.sha256(written(plain).encode()).hexdigest(), written(every),
                       sum(map(len, added.values())))
                for column, cell in zip(columns, row):
                    column.append(cell)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                             names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_disguised"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        scanned, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")
