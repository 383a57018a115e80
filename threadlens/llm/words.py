"""Texts and their words, shared by the operators on word counts, shingles and phrases."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: White space of ASCII: what separates words in most operators.
BLANKS = r"[\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    """The text, with NULL read as an empty one."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column, separator: str = BLANKS) -> Column:
    """The words of a text: its maximal runs without separator characters."""
    return F.array_remove(F.split(text, separator), "")


def word_count(text: Column, separator: str = BLANKS) -> Column:
    """Number of words; only the first and last piece of a split can be empty."""
    pieces = F.split(text, separator)
    return F.size(F.array_remove(pieces, "")).cast("long")


def text_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices of at most about ``size`` bytes of their binary column ``text``.

    A longer text is a slice of its own, so what a task holds does not grow with the number
    of long texts that arrive together."""
    for batch in batches:
        begin = total = 0
        for k, own in enumerate(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
            if total and total + own > size:
                yield batch.slice(begin, k - begin)
                begin, total = k, 0
            total += own
        yield batch.slice(begin)
