"""Finding personal data in texts: e-mail and IP addresses, card and phone numbers, plain or
disguised, as spans of the original text.

Plain forms are found on the text as it is. Disguised ones are found on a rewritten text:
look-alike and full-width characters become the ASCII ones they imitate, "(at)" and "[dot]"
become "@" and ".", and digits spelled as words become digits. Every character of the
rewritten text remembers which characters of the original it came from, so what is found
there is mapped back. A plain find shows up there again and is listed once; a disguised one
that reaches beyond it is listed too, as the plain one may be only a fragment of it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A find can only begin where a run of digits does, which the look-behind says outright.
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like the ASCII letter below them.
_LOOKALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТХУавеѕіјкмнорстхуԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοιν＠．＋－",
    "ABESIJKMHOPCTXYabesijkmhopctxydqwABEZHIKMNOPTYXoiv@.+-",
)
_LOOKALIKES |= {0xFF10 + i: str(i) for i in range(10)}
_LOOKALIKES |= {0xFF21 + i: chr(65 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}

_NUMBERS = "zero one two three four five six seven eight nine".split()
_NUMBER = "|".join(_NUMBERS)
_BRACKETED = re.compile(r"(?<!\s)\s*+[\[({<]\s*+(at|dot|@|\.)\s*+[\])}>]\s*+", re.I)
_SPOKEN = re.compile(r"(?<=[A-Za-z0-9_-])\s+(at)\s+(?=[A-Za-z0-9-]+(?:\s+dot\s+[A-Za-z0-9-]+)+)|(?<=[A-Za-z0-9-])\s+(dot)\s+(?=[A-Za-z0-9-])", re.I)
_SPELLED = re.compile(rf"\b(?:plus\s+)?(?:{_NUMBER}|oh)(?:[\s,-]+(?:{_NUMBER}|oh|[0-9]+))+\b", re.I)
_SPELLED_PART = re.compile(rf"\b(plus|{_NUMBER}|oh)\b[\s,-]*", re.I)
_DISGUISED = re.compile(rf"[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]|\sdot\s|(?:{_NUMBER})[\s,-]+(?:{_NUMBER})\b", re.I)


def _luhn(digits: str) -> bool:
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else free
        if found:
            yield start, free
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised personal data, by start, then kind."""
    spans = [("email", *x) for x in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(x.isdigit() for x in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


class Rewritten:
    """A text being rewritten, with the original start and end of each of its characters."""

    def __init__(self, text: str):
        self.text, self.start = text, list(range(len(text)))
        self.end = list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern, by) -> None:
        """Put ``by(match)``, of one character or none, in place of every match."""
        text, start, end, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b, new = *m.span(), by(m)
            text += [self.text[last:a], new]
            start += self.start[last:a] + [self.start[a]] * len(new)
            end += self.end[last:a] + [self.end[a + len(m[0].rstrip()) - 1]] * len(new)
            last = b
        if last:
            self.text = "".join([*text, self.text[last:]])
            self.start, self.end = start + self.start[last:], end + self.end[last:]


def _digit(m: re.Match) -> str:
    word = m[1].lower()
    return "+" if word == "plus" else "0" if word == "oh" else str(_NUMBERS.index(word))


def _sign(m: re.Match) -> str:
    word = m[m.lastindex].lower()
    return {"at": "@", "dot": "."}.get(word, word)


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data that shows only on the rewritten text."""
    folded = text if text.isascii() else text.translate(_LOOKALIKES)
    if folded == text and not _DISGUISED.search(text):
        return []
    new = Rewritten(folded)
    new.replace(_BRACKETED, _sign)
    new.replace(_SPOKEN, _sign)
    spelled = [m.span() for m in _SPELLED.finditer(new.text)]
    if spelled:
        inside = iter([*spelled, (len(new.text) + 1, 0)])
        current = next(inside)

        def digit(m: re.Match) -> str:
            nonlocal current
            while current[1] and m.start() >= current[1]:
                current = next(inside)
            return _digit(m) if current[0] <= m.start() < current[1] else m[0]

        new.replace(_SPELLED_PART, digit)
    return [(kind, new.start[a], new.end[b - 1]) for kind, a, b in plain_spans(new.text)]


def _inside(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the spans, which are in order and apart, holds all from start to end."""
    at = bisect_right(spans, start, key=lambda x: x[0])
    return at > 0 and end <= spans[at - 1][1]


def personal_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(plain spans, all spans) of a text, in characters, ends exclusive."""
    plain = plain_spans(text)
    known = {kind: [(a, b) for k, a, b in plain if k == kind] for kind in KINDS}
    more = [x for x in disguised_spans(text) if not _inside(known[x[0]], *x[1:])]
    return plain, sorted(plain + more, key=lambda x: (x[1], KINDS.index(x[0])))


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the number of plain finds of each kind, ``base_sha256`` (digest
    of their list) and ``spans``, the list of all finds as kind:start:end, with commas.

    A null text counts as empty and has none; repeated rows get a row each.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [[] for _ in KINDS], [], []
            for text in batch.column(1):
                plain, every = personal_spans(text.as_py() or "")
                for k, count in zip(KINDS, counts, strict=True):
                    count.append(sum(x[0] == k for x in plain))
                digests.append(hashlib.sha256(_listed(plain).encode()).hexdigest())
                spans.append(_listed(every))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in counts)]
            columns += [pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string"
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(find, schema)
    return found.withColumnRenamed("id", id_col)


def masked(text: str) -> str:
    """The text with each find replaced by its kind in angle brackets; of finds that
    overlap, the first, and of those the longest, gives the name, and all are covered."""
    out, last = [], 0
    for kind, a, b in sorted(personal_spans(text)[1], key=lambda x: (x[1], -x[2])):
        if a >= last:
            out += [text[last:a], f"<{kind}>"]
        last = max(last, b)
    return "".join([*out, text[last:]]) if out else text


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, and with personal data in their texts replaced
    by ``<email>``, ``<ip>``, ``<card>`` or ``<phone>``. Null texts stay null."""
    at = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else masked(x) for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
