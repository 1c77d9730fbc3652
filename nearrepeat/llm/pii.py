"""Personal identifiers in text, plain or disguised, as character spans of the source.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
as written. A chain of rewriting rules then undoes disguises: look-alike letters
and digits, digits spelled as words, and "at" and "dot" for @ and full stop. Each
rewritten character keeps the span it came from, so an identifier that shows only
after rewriting is reported where it stands in the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.llm.textarrays import slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Letters and digits of other scripts that look like ASCII ones.
LOOK_ALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo",
) | {0xFF01 + i: 0x21 + i for i in range(94)}
LOOK_ALIKE = re.compile("[" + "".join(map(chr, LOOK_ALIKES)) + "]")
SPELLED = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
_digit = "(?:" + "|".join(SPELLED) + ")"
_open, _close = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_dot = rf"(?:{_open}dot{_close}|\s+dot\s+)"
#: In order: what to replace, and by what (a digit word by its digit). A bare "at" needs a spelled "dot" after it.
RULES = (
    (re.compile(rf"(?<![a-z]){_digit}(?![a-z])", re.I), None),
    (re.compile(r"(?<=[0-9])(?:[^\S\n-\r]|-)+(?=[0-9])"), ""),
    (re.compile(r"(?<![a-z])plus\s+(?=[0-9])", re.I), "+"),
    (re.compile(rf"{_open}at{_close}|\s+at\s+(?=[a-z0-9-]+{_dot}[a-z])", re.I), "@"),
    (re.compile(_dot, re.I), "."),
)

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def is_card(digits: str) -> bool:
    """12 to 19 digits with a right check digit (Luhn)."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers as written."""
    found = [(s, 0, e) for s, e in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if is_card(re.sub("[ -]", "", m[0]))]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def rewritten(text: str) -> str:
    """The text after all rules."""
    for pattern, by in RULES:
        text = pattern.sub((lambda m: SPELLED[m[0].lower()]) if by is None else by, text)
    return text


class Rewritten:
    """A text after some rules, with the source span of each character."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def apply(self, pattern: re.Pattern, by: str | None) -> None:
        text, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = SPELLED[m[0].lower()] if by is None else by
            text += self.text[done:m.start()], new
            starts += [*self.starts[done:m.start()], *[self.starts[m.start()]] * len(new)]
            ends += [*self.ends[done:m.start()], *[self.ends[m.end() - 1]] * len(new)]
            done = m.end()
        if done:
            self.text = "".join(text) + self.text[done:]
            self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only after rewriting.

    One that overlaps plain identifiers counts only if they are of its kind and lie
    within it, as a part of a disguised address can be an address.
    """
    look_alike = not text.isascii() and LOOK_ALIKE.search(text)
    new = Rewritten(text.translate(LOOK_ALIKES) if look_alike else text)
    forms = plain_spans(new.text) if look_alike else []
    short = rewritten(new.text)
    if not forms and (short == text or not plain_spans(short)):  # so the characters' places are not needed
        return []
    for pattern, by in RULES:
        new.apply(pattern, by)
    found = forms + [(new.starts[s], kind, new.ends[e - 1]) for s, kind, e in plain_spans(new.text)]
    taken, out = [], []
    clear = lambda s, kind, e: all(e <= a or b <= s or (k == kind and s <= a and b <= e and b - a < e - s) for a, k, b in plain)
    for s, kind, e in sorted(set(found), key=lambda x: (x[0], x[0] - x[2], x[1])):
        if clear(s, kind, e) and all(e <= a or b <= s for a, b in taken):
            out.append((s, kind, e))
            taken.append((s, e))
    return out


def identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All identifiers of each document, one row per document.

    Returns ``id_col`` and ``spans``: an array of (kind, first, last, disguised) in
    order of position, in code points with an exclusive end. Only the two named
    columns are read; a null text has no spans.
    """
    span = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("disguised", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                plain = plain_spans(text) if text else []
                spans = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text or "", plain)]
                rows.append([{"kind": KINDS[k], "first": s, "last": e, "disguised": d} for s, k, e, d in sorted(spans)])
            yield pa.record_batch({"id": batch.column("id"), "spans": pa.array(rows, pa.list_(span))})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        find, f"id {kind}, spans array<struct<kind:string,first:long,last:long,disguised:boolean>>").withColumnRenamed("id", id_col)
