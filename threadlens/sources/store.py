"""Dumps of the wide-column serving store.

A dump is long: one row per cell ``(key, column 'family:qualifier', value, written_at)``
with several versions per cell. Rows are reassembled per key with one conditional
aggregate per qualifier; the aggregate is partial (map-side) so a key with very many
cells never gathers its raw cells in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.keys import key_answer_id, key_question_id

# Qualifiers of the serving tables, in output order.
QUALIFIERS = (
    "text",
    "votes",
    "datetime",
    "sentiment_score",
    "avg_answer_sentiment",
    "sentiment_stddev",
    "total_answers",
)


def qualifier(column):
    """The part of a 'family:qualifier' column name after the first ':'."""
    return F.expr(f"substr({column}, instr({column}, ':') + 1)")


def cells_to_rows(cells: DataFrame, qualifiers: tuple[str, ...] = QUALIFIERS) -> DataFrame:
    """One row per key with a kept cell; per qualifier the newest non-empty value
    (ties on written_at: the largest value). Families are ignored."""
    kept = cells.where(
        F.col("column").isNotNull() & F.col("value").isNotNull() & (F.col("value") != F.lit(""))
    ).select("key", qualifier("`column`").alias("q"), "value", "written_at")
    newest = [
        F.max(F.when(F.col("q") == F.lit(name), F.struct("written_at", "value"))).alias(name)
        for name in qualifiers
    ]
    return kept.groupBy("key").agg(*newest).select(
        "key", *[F.col(name)["value"].alias(name) for name in qualifiers]
    )


def split_answer_keys(cells: DataFrame) -> DataFrame:
    """Distinct answer row keys ('q_id:answer_id') split back into their parts."""
    keys = cells.select("key").where(F.instr(F.col("key"), ":") > 0).distinct()
    return keys.select(
        "key",
        key_question_id(F.col("key")).alias("q_id"),
        key_answer_id(F.col("key")).alias("answer_id"),
    )
