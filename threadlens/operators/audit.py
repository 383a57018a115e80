"""Comparing an old store with the tables that replace it, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.numbers import decimal_text, whole_number_text
from threadlens.functions.times import parse_utc_datetime

# Numbers closer than this agree: the old store holds four decimals.
TOLERANCE = 0.00006
FIELDS = {
    "question": (
        "text", "votes", "sentiment_score", "datetime", "avg_answer_sentiment", "sentiment_stddev", "total_answers",
    ),
    "answer": ("text", "votes", "sentiment_score"),
}


def _values(rows: DataFrame, record: str, key: str, side: str) -> DataFrame:
    """One row per key and field with a value, as text."""
    pairs = [F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias(side)) for f in FIELDS[record]]
    return rows.select(F.lit(record).alias("record"), F.col(key).alias("key"), F.inline(F.array(*pairs))).where(
        F.col(side).isNotNull()
    )


def _agree(field: Column, old: Column, new: Column) -> Column:
    number = F.abs(decimal_text(old) - decimal_text(new)) < TOLERANCE
    same = (
        F.when(field == "text", old == new)
        .when(field.isin("votes", "total_answers"), whole_number_text(old) == whole_number_text(new))
        .when(field == "datetime", parse_utc_datetime(old) == parse_utc_datetime(new))
        .otherwise(number)
    )
    return F.coalesce(same, F.lit(False))  # unreadable values differ


def compared(old: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``record``, ``key``, ``field``, both values and the ``outcome`` for every value on either side.

    ``old``: one record per key, answers' keys holding a colon; ``questions`` by ``id`` and
    ``answers`` by ``answer_key``.
    """
    is_answer = F.col("key").contains(":")
    before = _values(old.where(~is_answer), "question", "key", "old").union(
        _values(old.where(is_answer), "answer", "key", "old")
    )
    after = _values(questions, "question", "id", "new").union(_values(answers, "answer", "answer_key", "new"))
    outcome = (
        F.when(F.col("new").isNull(), "only_old")
        .when(F.col("old").isNull(), "only_new")
        .when(_agree(F.col("field"), F.col("old"), F.col("new")), "same")
        .otherwise("different")
    )
    return before.join(after, ["record", "key", "field"], "full").withColumn("outcome", outcome)


def summary(outcomes: DataFrame) -> DataFrame:
    """Counts of each outcome per record and field; fields without any value have zeros."""
    names = [(record, field) for record, fields in FIELDS.items() for field in fields]
    every = outcomes.sparkSession.createDataFrame(names, "record string, field string")
    counts = outcomes.groupBy("record", "field").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("same", "different", "only_old", "only_new")]
    )
    return every.join(counts, ["record", "field"], "left").na.fill(0)
