"""Serving tables and the reads the dashboard makes against them.

Questions serving table: one row per question id, its scored fields from the
representative row and its answer statistics. Answers serving table: one row per
(q_id, answer_id) keyed by 'q_id:answer_id'. Reads are key filters, so Parquet min/max
statistics and pushed filters prune what a point read scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.keys import answer_key, answer_key_prefix
from threadlens.functions.times import parse_utc_datetime, utc_date_text
from threadlens.operators.latest import latest_per_key
from threadlens.operators.stats import zero_fill_counts
from threadlens.schemas import STAT_MEASURES

QUESTION_FIELDS = ("text", "votes", "datetime", "sentiment_score")
QUESTION_SERVING_COLUMNS = ("id",) + QUESTION_FIELDS + STAT_MEASURES


def representative_questions(scored: DataFrame) -> DataFrame:
    """One row per id: largest votes (NULL lowest), then largest text, then datetime."""
    return latest_per_key(scored, ["id"], ["votes", "text", "datetime"], list(QUESTION_FIELDS))


def with_stats(questions: DataFrame, stats: DataFrame) -> DataFrame:
    """Questions (one row per id) joined to their stats; no stats row gives NULL mean
    and stddev and zero counts."""
    joined = questions.join(
        stats.withColumnRenamed("question_id", "id"), "id", "left"
    ).select(*QUESTION_SERVING_COLUMNS)
    return zero_fill_counts(joined)


def build_questions_serving(scored: DataFrame, stats: DataFrame) -> DataFrame:
    return with_stats(representative_questions(scored), stats)


def build_answers_serving(scored: DataFrame) -> DataFrame:
    """One row per (q_id, answer_id) with non-null answer_id: largest votes then text."""
    best = latest_per_key(
        scored.where(F.col("answer_id").isNotNull()),
        ["q_id", "answer_id"],
        ["votes", "text"],
        ["text", "votes", "sentiment_score"],
    )
    return best.select(
        answer_key(F.col("q_id"), F.col("answer_id")).alias("answer_key"),
        "q_id", "answer_id", "text", "votes", "sentiment_score",
    )


def lookup(serving: DataFrame, question_id: str) -> DataFrame:
    """Point read of one question's serving row (exact id match)."""
    return serving.where(F.col("id") == F.lit(question_id))


def question_answers(answers_serving: DataFrame, question_id: str) -> DataFrame:
    """All answers of one question, read by composite-key prefix."""
    prefix = answer_key_prefix(question_id)
    return answers_serving.where(F.col("answer_key").startswith(prefix)).select(
        "answer_key", "answer_id", "text", "votes", "sentiment_score"
    )


def question_distribution(stats: DataFrame, question_id: str | None) -> DataFrame:
    """One question's distribution, spread and count as the stats view reads them
    (``question_id`` None: every row of ``stats``, already narrowed by the caller)."""
    if question_id is not None:
        stats = stats.where(F.col("question_id") == F.lit(question_id))
    return stats.select(
        "question_id",
        F.col("highly_positive_count").alias("highly_positive"),
        F.col("positive_count").alias("positive"),
        F.col("neutral_count").alias("neutral"),
        F.col("negative_count").alias("negative"),
        F.col("highly_negative_count").alias("highly_negative"),
        F.col("sentiment_stddev").alias("std_dev"),
        "total_answers",
    )


def trending_details(trending: DataFrame, serving: DataFrame) -> DataFrame:
    """The trending list with each question's details; missing ones keep NULL details.

    The list has at most a handful of rows, so it is broadcast to cut the serving table
    down with a semi join before the (list-preserving) left join.
    """
    ids = F.broadcast(trending.select("id"))
    listed = serving.join(ids, "id", "left_semi").select(
        "id", "text", "datetime", "sentiment_score", "avg_answer_sentiment"
    )
    return trending.join(listed, "id", "left").select(
        "id", "rank", "votes", "text", "datetime", "sentiment_score", "avg_answer_sentiment"
    )


def fixed_decimals(x, digits: int) -> F.Column:
    """Round half away from zero to ``digits`` decimals and write exactly that many
    decimals with a leading zero; 'N/A' only for NULL (zero is shown as zero)."""
    rounded = F.round(x, digits) + F.lit(0.0)  # + 0.0 turns -0.0 into 0.0
    return F.when(x.isNull(), F.lit("N/A")).otherwise(F.format_string(f"%.{digits}f", rounded))


def two_decimals(x) -> F.Column:
    return fixed_decimals(x, 2)


def display_format(details: DataFrame) -> DataFrame:
    return details.select(
        "id",
        "rank",
        "votes",
        two_decimals(F.col("sentiment_score")).alias("score_text"),
        two_decimals(F.col("avg_answer_sentiment")).alias("answer_sentiment_text"),
        utc_date_text(parse_utc_datetime(F.col("datetime"))).alias("date"),
    )


def answer_list_display(answers: DataFrame) -> DataFrame:
    """Answers as the answer list shows them: votes and a two-decimal score."""
    return answers.select(
        "answer_key", "answer_id", "text", "votes",
        fixed_decimals(F.col("sentiment_score"), 2).alias("score_text"),
    )


def distribution_display(distribution: DataFrame) -> DataFrame:
    """The per-question stats view: bucket counts, total and a three-decimal spread."""
    return distribution.select(
        "question_id", "highly_positive", "positive", "neutral", "negative", "highly_negative",
        "total_answers", fixed_decimals(F.col("std_dev"), 3).alias("std_dev_text"),
    )


def correlation_display(summary: DataFrame) -> DataFrame:
    """The three coefficients written with three decimals, and the number of points."""
    return summary.select(
        *[fixed_decimals(F.col(c), 3).alias(f"{c}_text") for c in ("qs_votes", "qs_answer_count", "as_votes")],
        "n",
    )
