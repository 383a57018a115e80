"""Personal data in texts, by anchors and local parsers.

An Aho-Corasick automaton walks each text once and finds the anchors: at-signs, plus
signs, digits, schemes and words that announce an account number. From each anchor a
deterministic parser expands to the boundaries of the e-mail address, network address,
card, phone or account number and validates it. Every parser looks at each character a
bounded number of times, so long texts cost in proportion to their length.

Base kinds, each leftmost first and without overlaps within its kind:

- ``email``: local part, at-sign, and a domain of two or more labels
- ``ip``: four numbers of at most 255, with dots
- ``card``: 12 to 19 digits that pass the Luhn check, single blanks or hyphens between them
- ``phone``: a plus sign and 9 to 15 digits with blanks, brackets, dots and hyphens

A match that fails its check is dropped whole. Further kinds: ``address`` (scheme and what
follows up to white space or a quote) and ``account`` (a value with digits after an
announcing word). A NULL text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")
#: Words that announce an identifier; found in lower case, capitalised and in capitals.
CUES = ("account", "acct", "iban", "passport", "customer id", "member id", "tax id", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TARGET = re.compile(r"[^\s\"'<>]+")
_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|#))?[ :=#]{1,3}([A-Za-z0-9-]{6,34})(?![A-Za-z0-9-])", re.I)

Span = tuple[int, int, str]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for sign, kind in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(sign, (kind, len(sign)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _addresses_in(text: str, start: int, end: int) -> Iterator[Span]:
    """Every four numbers in a row of a run of digits and dots."""
    at, row = start, []
    for part in text[start:end].split("."):
        row = [*row, (at, part)] if part else []
        at += len(part) + 1
        if len(row) == 4:
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for _, p in row):
                yield row[0][0], at - 1, "ip"
            row = []


def spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of all personal data in ``text``, by start and then kind."""
    found: list[Span] = []
    after = dict.fromkeys(("email", "dotted", "digits", "address", "account"), 0)
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= after["dotted"]:
                after["dotted"] = _DOTTED.match(text, at).end()
                found.extend(_addresses_in(text, at, after["dotted"]))
            if at >= after["digits"] and (run := _DIGITS.match(text, at)):
                after["digits"] = run.end()
                digits = run.group().replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append((at, run.end(), "card"))
        elif anchor == "at":
            start = at
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                after["email"] = domain.end()
                found.append((start, domain.end(), "email"))
        elif anchor == "plus":
            if (run := _PHONE.match(text, at)) and 9 <= sum(c.isdigit() for c in run.group()) <= 15:
                found.append((at, run.end(), "phone"))
        elif anchor == "scheme":
            start = at
            while start > after["address"] and text[start - 1] in _LETTERS:
                start -= 1
            if start < at and (target := _TARGET.match(text, last + 1)):
                after["address"] = target.end()
                found.append((start, target.end(), "address"))
        elif at >= after["account"] and (value := _ACCOUNT.match(text, last + 1)):
            if any(c.isdigit() for c in value[1]):
                after["account"] = value.end()
                found.append((*value.span(1), "account"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    for batch in batches:
        rows = [
            [dict(zip(("start", "end", "kind"), s)) for s in spans(text.as_py() or "")] for text in batch.column("text")
        ]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(rows, pa.list_(span))})


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end exclusive, kind; in code points) of every row of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _search, f"doc_id {id_type}, spans array<struct<start: long, end: long, kind: string>>"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count per base kind, and the places of all personal data, for every document."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
