"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also in disguise."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.operators.shipping import ship_by_value

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin letter below them.
LOOKALIKES = str.maketrans("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧαο",
                           "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXao")
DIGIT_WORDS = "zero one two three four five six seven eight nine".split()
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
SPELLED = re.compile(rf"(?<![a-z])(?:plus )?{_DIGIT}(?:(?: dot |[ -]){_DIGIT}){{3,}}(?![a-z])", re.IGNORECASE)
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
ADDRESS = re.compile(
    rf"(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?P<at>{_OPEN}at{_CLOSE}|\s+at\s+|@)"
    rf"[a-z0-9-]+(?:(?:{_OPEN}dot{_CLOSE}|\s+dot\s+|\.)[a-z0-9-]+)+", re.IGNORECASE)
AT = re.compile(rf"{_OPEN}at{_CLOSE}|\s+at\s+", re.IGNORECASE)
DOT = re.compile(rf"{_OPEN}dot{_CLOSE}|\s+dot\s+", re.IGNORECASE)
HINT = re.compile(r"dot|at\s?[\])}>]", re.IGNORECASE)


def _emails(text: str) -> Iterator[Span]:
    done = 0
    for domain in DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


def _ips(text: str) -> Iterator[Span]:
    for run in DOTTED.finditer(text):
        parts, at = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in four):
                yield at, end
            at = end + 1


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _numbers(text: str, pattern: re.Pattern, least: int, most: int) -> Iterator[tuple[Span, str]]:
    for match in pattern.finditer(text):
        digits = re.sub(r"[^0-9]", "", match.group())
        if least <= len(digits) <= most:
            yield match.span(), digits


def identifiers(text: str) -> dict[str, list[Span]]:
    """Leftmost non-overlapping spans of each kind, by code points."""
    return {
        "email": list(_emails(text)),
        "ip": list(_ips(text)),
        "card": [span for span, digits in _numbers(text, SPACED, 13, 19) if _passes_luhn(digits)],
        "phone": [span for span, _ in _numbers(text, INTERNATIONAL, 9, 15)] if "+" in text else [],
    }


def plain_characters() -> dict[int, str]:
    """One ASCII character for each lookalike letter, full-width form and decimal digit beyond ASCII."""
    table = {code: chr(plain) for code, plain in LOOKALIKES.items()}
    table |= {code: chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}
    return table | {code: str(unicodedata.decimal(chr(code))) for code in range(128, sys.maxunicode + 1)
                    if chr(code).isdecimal()}


class Rewriter:
    """A text under rewriting that knows which source characters each of its characters stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply ordered, disjoint (start, end, new text) edits."""
        if not edits:
            return
        parts, starts, ends, done = [], [], [], 0
        for start, end, new in edits:
            parts += [self.text[done:start], new]
            starts += [*self.starts[done:start], *[self.starts[start]] * len(new)]
            ends += [*self.ends[done:start], *[self.ends[end - 1]] * len(new)]
            done = end
        self.text = "".join([*parts, self.text[done:]])
        self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]

    def source(self, span: Span) -> Span:
        return self.starts[span[0]], self.ends[span[1] - 1]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for run in SPELLED.finditer(text):
        for word in re.finditer(r"[a-z]+|[ -]+", run.group(), re.IGNORECASE):
            name = word.group().lower()
            new = str(DIGIT_WORDS.index(name)) if name in DIGIT_WORDS else {"dot": ".", "plus": "+"}.get(name, "")
            edits.append((run.start() + word.start(), run.start() + word.end(), new))
    return edits


def _spelled_addresses(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for address in ADDRESS.finditer(text):
        at, rest = address.span("at"), address.end("at")
        dots = [(m.start(), m.end(), ".") for m in DOT.finditer(text, rest, address.end())]
        # "Meet me at example.com" is no address: a bare "at" needs a spelled "dot" too.
        if dots or re.search(r"[^\sat]", text[slice(*at)], re.IGNORECASE):
            edits += [(*at, "@"), *dots]
    return edits


def disguised_identifiers(text: str, plain: dict[int, str]) -> dict[str, list[Span]]:
    """Spans, in the text as given, of identifiers that show only after undoing disguises."""
    rewriter = Rewriter(text if text.isascii() else text.translate(plain))
    changed = rewriter.text != text
    for rule, hint in ((_spelled_digits, SPELLED), (_spelled_addresses, HINT)):
        if hint.search(rewriter.text):
            edits = rule(rewriter.text)
            rewriter.replace(edits)
            changed |= bool(edits)
    if not changed:
        return {}
    return {kind: [rewriter.source(span) for span in spans] for kind, spans in identifiers(rewriter.text).items()}


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plain = plain_characters()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
    for batch in batches:
        found = []
        for value in batch["text"]:
            text, own = value.as_py() or "", []
            shown, hidden = identifiers(text), disguised_identifiers(text, plain)
            for name in KINDS:
                spans = [(*span, False) for span in shown[name]]
                for start, end in hidden.get(name, []):
                    if not any(a <= start and end <= b for a, b in shown[name]):
                        spans.append((start, end, True))
                own += [{"kind": name, "start": a, "end": b, "disguised": d} for a, b, d in sorted(spans)]
            found.append(own)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(kind))], names=["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every whole text; spans are ordered by kind, then by start.

    Offsets are code points, end exclusive.  Plain spans come from the text as it is.  Then
    look-alike letters, digits of other scripts, spelled digits and "at"/"dot" disguises are
    undone while every character keeps its source positions; what shows up only then is
    marked ``disguised`` and covers the disguised characters.  Where only a part of an
    identifier is disguised, the rest may also match as plain text; then both spans are listed,
    and they overlap.  A NULL text has no spans; one row comes back per input row, and other
    columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _find, "doc_id long, spans array<struct<kind: string, start: long, end: long, disguised: boolean>>")
