"""Per-question answer statistics.

Measures over the sentiment scores ``s`` of a question's answers:

* ``avg_answer_sentiment`` mean, ``sentiment_stddev`` population standard deviation
  (0.0 for one answer);
* five overlapping buckets: highly positive s > 0.5, positive 0.05 <= s <= 0.5,
  neutral -0.05 <= s <= 0.05, negative -0.5 <= s <= -0.05, highly negative s < -0.5.
  Edges count in both neighbouring buckets, so the counts can sum to more than
* ``total_answers``, the number of non-null scores.

Answers are aggregated by question id *before* the join with the questions, so the
aggregate runs partially on the map side (a hot question collapses to one row per task)
and the join sees one row per question. A question without answers gets NULL mean and
stddev and zero counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.schemas import STAT_MEASURES

STRONG = 0.5  # edge of the "highly" buckets
MILD = 0.05  # edge of the neutral bucket

# Display names of the buckets, in chart order, with their count columns.
BUCKET_NAMES = (
    ("Highly Positive", "highly_positive_count"),
    ("Positive", "positive_count"),
    ("Neutral", "neutral_count"),
    ("Negative", "negative_count"),
    ("Highly Negative", "highly_negative_count"),
)
COUNT_COLUMNS = tuple(c for _, c in BUCKET_NAMES) + ("total_answers",)


def bucket_conditions(s: Column) -> list[tuple[str, Column]]:
    return [
        ("highly_positive_count", s > F.lit(STRONG)),
        ("positive_count", s.between(F.lit(MILD), F.lit(STRONG))),
        ("neutral_count", s.between(F.lit(-MILD), F.lit(MILD))),
        ("negative_count", s.between(F.lit(-STRONG), F.lit(-MILD))),
        ("highly_negative_count", s < F.lit(-STRONG)),
    ]


def measure_columns(score: str = "sentiment_score") -> list[Column]:
    s = F.col(score)
    return [
        F.avg(s).alias("avg_answer_sentiment"),
        F.stddev_pop(s).alias("sentiment_stddev"),
        *[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in bucket_conditions(s)],
        F.count(s).alias("total_answers"),
    ]


def answer_measures(answers: DataFrame, key: str = "q_id", score: str = "sentiment_score") -> DataFrame:
    """The eight measures per value of ``key`` (renamed ``question_id``)."""
    return answers.groupBy(F.col(key).alias("question_id")).agg(*measure_columns(score))


def zero_fill_counts(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in COUNT_COLUMNS else F.col(c)
            for c in df.columns
        ]
    )


def question_stats(question_ids: DataFrame, answers: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per distinct question id with the measures of its answers.

    Answers whose q_id matches no question are ignored.
    """
    ids = question_ids.select(F.col(id_col).alias("question_id")).distinct()
    measures = answer_measures(answers)
    joined = ids.join(measures, "question_id", "left")
    return zero_fill_counts(joined.select("question_id", *STAT_MEASURES))


def merge_stats_replace(base: DataFrame, source: DataFrame) -> DataFrame:
    """Stats merge: source rows replace all measures of matching base rows or are added;
    base rows without a source row stay as they are."""
    kept = base.join(source.select("question_id"), "question_id", "left_anti")
    return kept.unionByName(source.select("question_id", *STAT_MEASURES))


def distribution_long(stats: DataFrame) -> DataFrame:
    """Five rows per question: (question_id, name, value) for charting."""
    pairs = ", ".join(f"'{name}', {col}" for name, col in BUCKET_NAMES)
    return stats.select(
        "question_id", F.expr(f"stack({len(BUCKET_NAMES)}, {pairs}) as (name, value)")
    )


def global_bucket_totals(answers: DataFrame, score: str = "sentiment_score") -> DataFrame:
    """Overall bucket counts and the total of non-null scores, as (name, value) rows."""
    s = F.col(score)
    counts = answers.agg(
        *[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in bucket_conditions(s)],
        F.count(s).alias("total_answers"),
    )
    pairs = ", ".join(f"'{name}', {col}" for name, col in BUCKET_NAMES + (("Total", "total_answers"),))
    return counts.select(F.expr(f"stack({len(BUCKET_NAMES) + 1}, {pairs}) as (name, value)"))


def merged_question_stats(
    history_ids: DataFrame, history_answers: DataFrame, latest_ids: DataFrame, latest_answers: DataFrame
) -> DataFrame:
    """``merge_stats_replace`` of the history stats with the latest-layer stats, in one pass.

    Questions of the latest layer get measures over latest-layer answers only; the other
    history questions keep measures over history answers. Both layers' answers are
    aggregated in one shuffle with per-layer conditional aggregates, and the ids in one
    more; the join between them needs no further exchange.
    """
    answers = history_answers.select("q_id", "sentiment_score", F.lit(0).alias("_latest")).unionByName(
        latest_answers.select("q_id", "sentiment_score", F.lit(1).alias("_latest"))
    )
    per_layer = []
    for flag in (0, 1):
        s = F.when(F.col("_latest") == flag, F.col("sentiment_score"))
        per_layer += [
            F.avg(s).alias(f"avg_answer_sentiment_{flag}"),
            F.stddev_pop(s).alias(f"sentiment_stddev_{flag}"),
            *[F.count(F.when(cond, F.lit(1))).alias(f"{name}_{flag}") for name, cond in bucket_conditions(s)],
            F.count(s).alias(f"total_answers_{flag}"),
        ]
    measures = answers.groupBy(F.col("q_id").alias("question_id")).agg(*per_layer)
    ids = (
        history_ids.select(F.col("id").alias("question_id"), F.lit(0).alias("_latest"))
        .unionByName(latest_ids.select(F.col("id").alias("question_id"), F.lit(1).alias("_latest")))
        .groupBy("question_id")
        .agg(F.max("_latest").alias("_latest"))
    )
    joined = ids.join(measures, "question_id", "left")
    latest = F.col("_latest") == 1
    picked = joined.select(
        "question_id",
        *[F.when(latest, F.col(f"{m}_1")).otherwise(F.col(f"{m}_0")).alias(m) for m in STAT_MEASURES],
    )
    return zero_fill_counts(picked)
