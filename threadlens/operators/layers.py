"""Uniting the latest (speed) layer with the history (batch) layer.

The latest layer holds at most one row per key, folded from the message topics; the
history layer holds every loaded row, repeats included. The current state of a key is
its latest-layer row when there is one, else its representative history row (largest
votes, NULL lowest, then largest text, then largest datetime text). All of it is one
``max(struct)`` aggregate keyed by id. Spark sorts each task's rows for it, but reduces
them to one per key before the shuffle, and no window gathers a key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.keys import answer_key
from threadlens.functions.times import iso_utc
from threadlens.operators.latest import latest_per_key

LATEST, HISTORY = "latest", "history"
QUESTION_COLUMNS = ("id", "text", "votes", "datetime", "sentiment_score")
ANSWER_COLUMNS = ("answer_id", "q_id", "text", "votes", "sentiment_score")


def unite_questions(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Every row of both layers with a ``layer`` column; datetime as text in both
    (the latest layer's TIMESTAMP written as ISO-8601 UTC with milliseconds)."""
    fresh = latest.select(
        "id", "text", "votes", iso_utc(F.col("datetime")).alias("datetime"), "sentiment_score",
        F.lit(LATEST).alias("layer"),
    )
    old = history.select(*QUESTION_COLUMNS, F.lit(HISTORY).alias("layer"))
    return fresh.unionByName(old)


def unite_answers(latest: DataFrame, history: DataFrame) -> DataFrame:
    fresh = latest.select(*ANSWER_COLUMNS, F.lit(LATEST).alias("layer"))
    old = history.select(*ANSWER_COLUMNS, F.lit(HISTORY).alias("layer"))
    return fresh.unionByName(old)


def _layer_rank():
    return F.when(F.col("layer") == F.lit(LATEST), F.lit(1)).otherwise(F.lit(0))


def current_questions(united: DataFrame) -> DataFrame:
    """One row per id: the latest-layer row, else the representative history row."""
    best = latest_per_key(
        united,
        ["id"],
        [_layer_rank(), "votes", "text", "datetime", "sentiment_score"],
        ["text", "votes", "datetime", "sentiment_score", "layer"],
    )
    return best.select(*QUESTION_COLUMNS, "layer")


def current_answers(united: DataFrame) -> DataFrame:
    """One row per (q_id, answer_id) with non-null answer_id, latest layer winning,
    else the history row with the largest votes then text; with its answer_key."""
    best = latest_per_key(
        united.where(F.col("answer_id").isNotNull()),
        ["q_id", "answer_id"],
        [_layer_rank(), "votes", "text", "sentiment_score"],
        ["text", "votes", "sentiment_score", "layer"],
    )
    return best.select(
        answer_key(F.col("q_id"), F.col("answer_id")).alias("answer_key"),
        "q_id", "answer_id", "text", "votes", "sentiment_score", "layer",
    )


def current_questions_non_null(united: DataFrame) -> DataFrame:
    """Current questions as a keyed store leaves them: latest-layer values overwrite
    history values column by column, but NULL values are never written."""
    hist = F.struct("votes", "text", "datetime", "sentiment_score")
    lat = F.struct("text", "votes", "datetime", "sentiment_score")
    agg = united.groupBy("id").agg(
        F.max(F.when(F.col("layer") == F.lit(HISTORY), hist)).alias("h"),
        F.max(F.when(F.col("layer") == F.lit(LATEST), lat)).alias("l"),
    )
    has_latest = F.col("l").isNotNull()
    return agg.select(
        "id",
        *[
            F.coalesce(F.col("l")[c], F.col("h")[c]).alias(c)
            for c in ("text", "votes", "datetime", "sentiment_score")
        ],
        F.when(has_latest, F.lit(LATEST)).otherwise(F.lit(HISTORY)).alias("layer"),
    )
