"""Document quality by regularised quadratic discriminant analysis.

Every text is described by statistics of its characters, words and lines, transformed to
roughly normal shapes. Each class is a normal distribution over them, with a covariance
shrunk toward the pooled one and toward the pooled variances alone. A score is the
posterior probability of the good class: the difference of the classes' log densities,
from Mahalanobis distances by cached Cholesky factors, plus the log ratio of class sizes.

Fitting needs only counts, sums and sums of products per class. They are added up on the
cluster over all labelled rows, so its cost on the driver does not depend on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import frozen

#: Names of the statistics, in order.
STATISTICS = (
    "log_bytes", "log_words", "mean_word", "upper", "digits", "marks", "odd_marks",
    "bars", "non_ascii", "distinct_words", "most_common_word", "repeats", "distinct_lines", "words_per_line",
)
#: Weight of the pooled covariance in each class's own, and of the pooled variances in the result.
TO_POOLED, TO_VARIANCES = 0.3, 0.02

_KINDS = np.zeros((256, 6), np.int64)  # capital, digit, mark, unusual mark, bar, non-ASCII
_KINDS[65:91, 0] = 1
_KINDS[48:58, 1] = 1
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()], 2] = 1
_KINDS[[*b"!#$%&*@^_~=+<>{}[]\\"], 3] = 1
_KINDS[[*b"|"], 4] = 1
_KINDS[128:, 5] = 1


def statistics(text: bytes | None) -> list[float]:
    """The text's statistics; an empty or NULL one has zeros but for its constant shares."""
    text = text or b""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS
    upper, digits, marks, odd_marks, bars, beyond = counts / size
    words = text.split()
    n = max(1, len(words))
    lines = [x for x in text.split(b"\n") if x]
    ids: dict[bytes, int] = {}
    places = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    most = np.bincount(places).max() if words else 0
    root = np.sqrt
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        np.log1p(len(text) / n),
        root(upper),
        root(digits),
        root(marks),
        root(odd_marks),
        root(bars),
        root(beyond),
        len(ids) / n,
        root(most / n),
        root(np.count_nonzero(places[1:] == places[:-1]) / n),
        len(set(lines)) / max(1, len(lines)),
        np.log1p(len(words) / max(1, len(lines))),
    ]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [statistics(text.as_py()) for text in batch.column("text")]
        yield pa.record_batch(
            {"doc_id": batch.column("doc_id"), "x": pa.array(values, pa.list_(pa.float64()))}
        )


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics ``x`` of every row of ``docs`` (``doc_id``, ``text``)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _describe, f"doc_id {id_type}, x array<double>"
    )


@dataclass
class Normal:
    """One class: log share of rows, mean, and the inverse Cholesky factor of its covariance."""

    log_share: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distances = ((x - self.mean) @ self.whiten.T) ** 2
        return self.log_share + np.log(np.diag(self.whiten)).sum() - distances.sum(axis=1) / 2


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    d = len(STATISTICS) + 1
    sums = np.zeros((2, d, d))
    for batch in batches:
        if batch.num_rows:
            x = np.column_stack([np.ones(batch.num_rows), np.array(batch.column("x").to_pylist())])
            good = batch.column("label").to_numpy() == 1
            for label in (0, 1):
                own = x[good == bool(label)]
                sums[label] += own.T @ own
    yield pa.record_batch(
        {
            "cell": pa.array(np.arange(sums.size), pa.int32()),
            "value": pa.array(sums.ravel(), pa.float64()),
        }
    )


def fit(labelled: DataFrame) -> tuple[Normal, Normal] | None:
    """The two classes from rows of ``x`` and ``label`` (0 or 1); None unless both occur."""
    d = len(STATISTICS) + 1
    sums = np.zeros(2 * d * d)
    # Rows of one cell each: their number is that of the statistics, squared and doubled.
    for cell, value in labelled.mapInArrow(_moments, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    sums = sums.reshape(2, d, d)
    counts = sums[:, 0, 0]
    if not counts.all():
        return None
    means = sums[:, 0, 1:] / counts[:, None]
    own = [sums[k, 1:, 1:] / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = (own[0] * counts[0] + own[1] * counts[1]) / counts.sum()
    scale = np.diag(np.maximum(np.diag(pooled), 1e-6))
    classes = []
    for k in (0, 1):
        covariance = (1 - TO_POOLED) * own[k] + TO_POOLED * pooled
        covariance = (1 - TO_VARIANCES) * covariance + TO_VARIANCES * scale
        factor = np.linalg.cholesky(covariance)
        classes.append(Normal(float(np.log(counts[k] / counts.sum())), means[k], np.linalg.inv(factor)))
    return classes[0], classes[1]


def _score(batches: Iterator[pa.RecordBatch], classes: tuple[Normal, Normal] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = np.full(batch.num_rows, 0.5)
        if classes and batch.num_rows:
            x = np.array(batch.column("x").to_pylist())
            better = classes[1].log_density(x) - classes[0].log_density(x)
            score = 1 / (1 + np.exp(-np.clip(better, -500, 500)))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score)})


def scored(texts: DataFrame, classes: tuple[Normal, Normal] | None) -> DataFrame:
    """``doc_id`` and ``score`` of every described row; 0.5 without fitted classes."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(partial(_score, classes=classes), f"doc_id {id_type}, score double")


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by checksum, that no fit sees."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every row of ``docs``.

    ``labels``: ``doc_id`` and ``quality``. Only labelled documents that are not held out
    are learned from. Rows without an id or a label of 0 or 1 are scored, not learned from.
    """
    texts = frozen(described(docs))
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    labelled = texts.join(known.select("doc_id", F.col("quality").alias("label")), "doc_id").select("x", "label")
    return scored(texts, fit(labelled)).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return quality_scores(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
