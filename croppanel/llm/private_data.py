"""Personal data in texts: patterns propose, validators confirm, context scores.

Regular expressions propose spans.  A validator confirms each of them: address
parts up to 255, the Luhn checksum of card numbers, the digit count of phone
numbers, and the mod-97 checksum of bank accounts.  Words near a span then
raise or lower its score, which decides about kinds that look like any other
number.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Characters before and after a span in which context words count.
CONTEXT = 40
MIN_SCORE = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b([A-Z]{2})[0-9]{2}")
#: Characters of an account number by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: What follows the first four characters, by country; None for one without a prescribed length.
_IBAN_REST = {None: re.compile(r"(?: ?[A-Z0-9]){11,30}\b")} | {
    country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}\b") for country, length in _IBAN_LENGTHS.items()
}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number passes the mod-97 checksum."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``local@domain``, read outwards from each @ so that long words cost nothing."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of account numbers as long as their country prescribes, so that a word in capitals after one is not part of it."""
    at = 0
    while start := _IBAN.search(text, at):
        at = start.end()
        rest = _IBAN_REST[start[1] if start[1] in _IBAN_LENGTHS else None].match(text, at)
        if rest and mod97(text[start.start() : rest.end()].replace(" ", "")):
            at = rest.end()
            yield start.start(), at


def _matches(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text))


#: Kind: proposals, validator, score without context, words that raise it, words that lower it.
KINDS = {
    "email": (_emails, lambda s: True, 0.9, "mail contact write", "example noreply"),
    "ip": (lambda t: _matches(_IP, t), lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in s.split(".")), 0.7, "ip address host server", "version release"),
    "card": (lambda t: _matches(_CARD, t), lambda s: 12 <= len(d := _digits(s)) <= 19 and luhn(d), 0.7, "card visa credit payment", "order isbn tracking"),
    "phone": (lambda t: _matches(_PHONE, t), lambda s: 9 <= len(_digits(s)) <= 15, 0.8, "phone call tel mobile fax", "sum total"),
    "iban": (_accounts, lambda s: True, 0.8, "iban account bank konto", ""),
    "ssn": (lambda t: _matches(_SSN, t), lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000", 0.3, "ssn social security", "part order"),
}
#: Kinds that are always reported once confirmed; the others need MIN_SCORE.
ALWAYS = ("email", "ip", "card", "phone")


def find_spans(text: str | None) -> list[Span]:
    """Confirmed spans by start, then by kind in the order of ``KINDS``; code point offsets, end exclusive."""
    text = text or ""
    found = []
    for rank, (kind, (propose, confirm, score, likely, unlikely)) in enumerate(KINDS.items()):
        for start, end in propose(text):
            if not confirm(text[start:end]):
                continue
            near = set(re.findall(r"\w+", (text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]).lower()))
            adjusted = score + 0.3 * bool(near & set(likely.split())) - 0.3 * bool(near & set(unlikely.split()))
            adjusted = round(min(1.0, max(0.0, adjusted)), 2)
            if kind in ALWAYS or adjusted >= MIN_SCORE:
                found.append((start, rank, Span(kind, start, end, adjusted)))
    return [span for _, _, span in sorted(found)]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame.doc_id, frame.text, strict=True):
            spans = find_spans(text)
            base = [s for s in spans if s.kind in ALWAYS]
            counts = [sum(s.kind == kind for s in base) for kind in ALWAYS]
            digest = hashlib.sha256(_joined(base).encode()).hexdigest()
            rows.append((doc_id, *counts, digest, _joined(spans), ",".join(str(s.score) for s in spans)))
        yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in ALWAYS), "base_sha256", "spans", "scores"])


def private_data(docs: DataFrame) -> DataFrame:
    """The personal data found in every text.

    Returns ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, ``base_sha256`` (digest of the spans of these four kinds),
    ``spans`` (all spans as ``kind:start:end``, joined by commas) and
    ``scores`` in the same order.  A null or empty text has no spans.  An empty
    table gives an empty result, and further columns of ``docs`` are ignored.
    """
    return docs.select("doc_id", "text").mapInPandas(
        _report,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, scores string",
    )


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return private_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
