"""Secret scanning: candidates from texts, and a random forest that removes false positives.

Candidates are long runs of characters that keys and tokens are made of, with a digit in
them, and all values assigned to a name like a password's, token's, key's or secret's, whatever
they are made of. Most are harmless: numbers, identifiers, hashes. The forest learns from
labelled findings which are secrets, by

- the candidate's length and shares of digits and capitals,
- how usual its character transitions are in the corpus,
- how much of it dictionary words cover (frequent words of the corpus),
- the parts of the path and the words next to it, hashed to indicators.

Transitions and word counts come from all texts. A NULL text has no candidates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
_SECRET_NAME = re.compile(r"passw(?:or)?d|passphrase|pwd|token|key|secret", re.IGNORECASE)
#: What stands before a sign, read backwards: blanks, quotes, a name.
_BEFORE = re.compile(r"[ \t]*[\"'\]]*([\w-]*)")
_INNER = re.compile(r"([\w-]+)[\"'\]]*[ \t]*[:=]")
_SIGN = re.compile(r"[:=][=>]?[ \t]*")
#: A quoted value, or one up to white space or the next assignment.
_VALUE = re.compile(r""" "((?:[^"\\\n]|\\.)*)" | '((?:[^'\\\n]|\\.)*)' | ((?:(?![&;,][\w.-]+=)\S)+) """, re.VERBOSE)
_CLOSING = "\"'`,;)]}"
_WORD = re.compile(r"[A-Za-z]{4,}")
#: Words in the dictionary: the most frequent ones of the corpus.
DICTIONARY_WORDS = 20_000
#: Indicators for path parts, and for the words before and after.
HASHED = 32
NEIGHBOURS = 3

# Character classes for transitions: 26 letters in either case, digits, everything else.
_CLASS = np.full(256, 27, np.int64)
_CLASS[65:91] = _CLASS[97:123] = np.arange(26)
_CLASS[48:58] = 26
CLASSES = 28


@dataclass(frozen=True)
class Language:
    """What is usual in the corpus: log probabilities of character transitions, and its words."""

    transitions: np.ndarray
    dictionary: frozenset[str]


def _usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, words = np.zeros(CLASSES * CLASSES, np.int64), Counter()
    for batch in batches:
        for text in batch.column(0):
            text = text.as_py() or ""
            classes = _CLASS[np.frombuffer(text.encode(), np.uint8)]
            pairs += np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=len(pairs))
            words.update(_WORD.findall(text.lower()))
    keys = [f"{i}" for i in range(len(pairs))] + list(words)
    counts = [*pairs.tolist(), *words.values()]
    yield pa.record_batch({"key": pa.array(keys, pa.string()), "seen": pa.array(counts, pa.int64())})


def language_of(texts: DataFrame) -> Language:
    """Transitions and dictionary of all rows of ``texts`` (one column of text)."""
    usage = texts.mapInArrow(_usage, "key string, seen long").groupBy("key").agg(F.sum("seen").alias("seen"))
    # All pairs of classes, whose keys are numbers, come first; then the most frequent words.
    first = usage.orderBy(F.col("key").rlike("^[0-9]").desc(), F.desc("seen"), "key").limit(CLASSES**2 + DICTIONARY_WORDS)
    pairs, words = np.ones(CLASSES**2), set()
    for key, seen in first.collect():
        if key.isdigit():
            pairs[int(key)] += seen
        else:
            words.add(key)
    pairs = pairs.reshape(CLASSES, CLASSES)
    return Language(np.log(pairs / pairs.sum(axis=1, keepdims=True)), frozenset(words))


def _covered(candidate: str, dictionary: frozenset[str]) -> float:
    """Share of the candidate's characters inside dictionary words, longest first."""
    covered = 0
    for run in _WORD.findall(candidate.lower()):
        at = 0
        while at <= len(run) - 4:
            size = next((n for n in range(min(12, len(run) - at), 3, -1) if run[at : at + n] in dictionary), 0)
            covered += size
            at += size or 1
    return covered / len(candidate)


def _indicators(parts: list[str]) -> np.ndarray:
    flags = np.zeros(HASHED)
    for part in parts:
        flags[xxhash.xxh32_intdigest(part.lower()) % HASHED] = 1
    return flags


def _spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, one for each start."""
    ends = dict(match.span() for match in _CANDIDATE.finditer(text))
    last = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < last:
            continue  # inside a value
        # Only what lies between two signs on a line is searched for a name, and a value is
        # passed over once taken, so each character is looked at a few times at most.
        line = max(last, text.rfind("\n", last, sign.start()) + 1)
        name = _BEFORE.match(text[line : sign.start()][::-1])[1][::-1]
        last = sign.end()
        if not _SECRET_NAME.search(name):
            continue
        inner = _INNER.match(text, last)
        if inner and _SECRET_NAME.search(inner[1]):
            continue  # the value belongs to the inner name
        if value := _VALUE.match(text, last):
            start, end = value.span(value.lastindex)
            last = max(last, value.end())
            if value.lastindex == 3:
                end = start + (len(value[3].rstrip(_CLOSING)) or len(value[3]))
            if end > start:
                ends[start] = max(end, ends.get(start, end))
    return sorted(ends.items())


def findings_in(text: str, path: str, language: Language) -> list[dict]:
    """Candidates of one text with their places (code points) and features."""
    found = []
    from_path = _indicators(re.findall(r"[A-Za-z0-9]+", path))
    for start, end in _spans(text):
        value = text[start:end]
        classes = _CLASS[np.frombuffer(value.encode(), np.uint8)]
        before = re.findall(r"\w+", text[max(0, start - 60) : start])[-NEIGHBOURS:]
        after = re.findall(r"\w+", text[end : end + 60])[:NEIGHBOURS]
        features = [
            np.log(len(value)),
            sum(c.isdigit() for c in value) / len(value),
            sum(c.isupper() for c in value) / len(value),
            language.transitions[classes[:-1], classes[1:]].mean() if len(classes) > 1 else 0.0,
            _covered(value, language.dictionary),
            *from_path,
            *_indicators(before),
            *_indicators(after),
        ]
        found.append({"start": start, "end": end, "features": features})
    return found


def _find(batches: Iterator[pa.RecordBatch], language: Language) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("features", pa.list_(pa.float64()))])
    for batch in batches:
        rows = [
            findings_in(text.as_py() or "", path.as_py() or "", language)
            for text, path in zip(batch.column("text"), batch.column("path"))
        ]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "found": pa.array(rows, pa.list_(kind))})


def candidates(docs: DataFrame, language: Language) -> DataFrame:
    """``doc_id``, ``start``, ``end`` and ``features`` of every candidate in ``docs`` (``doc_id``, ``text``, ``path``)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", "path").mapInArrow(
        partial(_find, language=language), f"doc_id {id_type}, found array<struct<start: int, end: int, features: array<double>>>"
    )
    return found.select("doc_id", F.inline("found"))


def fit(findings: DataFrame, labels: DataFrame, seed: int = 1) -> RandomForestClassificationModel | None:
    """A forest from the findings that ``labels`` (``doc_id``, ``start``, ``is_secret``) covers; None without both kinds."""
    labelled = findings.join(labels, ["doc_id", "start"]).select(
        array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label")
    )
    if labelled.select("label").where("label is not null").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed).fit(labelled.where("label is not null"))
    # A copy has no training summary. The summary holds the session, which cannot be sent to tasks
    # once any query has observed metrics.
    return forest.copy()


def judged(findings: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``score`` and ``is_secret`` of each finding; without a forest all count as secrets."""
    if forest is None:
        scored = findings.withColumn("score", F.lit(1.0))
    else:
        scored = forest.transform(findings.withColumn("features", array_to_vector("features"))).withColumn(
            "score", F.get(vector_to_array("probability"), F.lit(1))
        )
    return scored.select("doc_id", "start", "end", "score", (F.col("score") >= 0.5).alias("is_secret"))
