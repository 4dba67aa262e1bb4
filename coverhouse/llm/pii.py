"""Personal data in texts: patterns propose spans, checksums confirm them, and
the words around a span raise or lower its score.

Base kinds are ``email``, ``ip``, ``card`` and ``phone``. A base match that
passes its check (each part of an address at most 255, the Luhn sum of a card,
the digit count of a phone number) is always reported. The further kinds
``iban`` (mod-97 checksum) and ``ssn`` (digit groups with no checksum of their
own) are reported when their score reaches a threshold, which for ``ssn`` needs
a telling word nearby.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban", "ssn")

_EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never ends inside a run of digits, so one can only begin where a run does.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Words that speak for a kind when they stand near a span, and those against any.
CONTEXT = {
    "email": ("mail", "email", "e-mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
}
AGAINST = ("example", "sample", "version", "isbn", "order", "invoice")
#: What a confirmed pattern is worth before its context is read.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
CONTEXT_CHARS = 40
THRESHOLD = 0.6


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without spaces passes the mod-97 check."""
    turned = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches found from each ``@``, so long runs are read only once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match the pattern of a kind and pass its check."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(digits := part.lstrip("0")) <= 3 and int(digits or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() <= 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        if 15 <= len(packed := m[0].replace(" ", "")) <= 34 and mod97(packed):
            yield "iban", m.start(), m.end()
    for m in _SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def score(text: str, kind: str, start: int, end: int) -> float:
    """Confidence from 0 to 1 in a confirmed span, given the words around it."""
    around = re.findall(r"[a-z-]+", (text[max(0, start - CONTEXT_CHARS):start] + " "
                                     + text[end:end + CONTEXT_CHARS]).lower())
    value = PRIOR[kind] + 0.3 * any(w in CONTEXT[kind] for w in around) - 0.2 * any(w in AGAINST for w in around)
    return round(min(1.0, max(0.0, value)), 3)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in one text, by kind and
    start. Positions are code points and ends are exclusive."""
    found = [(k, s, e, score(text, k, s, e)) for k, s, e in _proposals(text)]
    return [x for x in found if x[0] in BASE_KINDS or x[3] >= THRESHOLD]


def personal_data(documents: DataFrame) -> DataFrame:
    """The spans of every document: ``doc_id`` and an array ``found`` of
    (kind, start, end, score).

    A null or empty text has an empty array. Rows stand for themselves, so
    repeated rows and keys give repeated results. Other columns are ignored.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # few texts as Python objects at a time
                part = batch.slice(at, 500)
                found = [[dict(zip(("kind", "start", "end", "score"), x)) for x in find_spans(t.as_py() or "")]
                         for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(item))], ["doc_id", "found"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, found array<struct<kind:string,start:bigint,end:bigint,score:double>>")


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def of(kind):
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[of(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
        F.transform("found", lambda x: x["score"]).alias("scores"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return span_digest(personal_data(spark.read.parquet(f"{folder}/documents.parquet")))
