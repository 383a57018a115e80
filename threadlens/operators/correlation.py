"""Correlation of sentiment with engagement.

Points are per question: its own sentiment, the mean sentiment of its answers, its votes
and its answer count, each zero-filled when NULL or NaN; points with all four measures
zero are dropped. Pearson's r uses population moments and is 0.0 when there are no
points or a standard deviation is zero (``corr`` would raise under ANSI or give NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Target number of points in the served sample.
SAMPLE_TARGET = 1_000
MEASURES = ("question_sentiment", "answer_sentiment", "votes", "answer_count")


def _zero_filled(c: Column) -> Column:
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def points(serving: DataFrame) -> DataFrame:
    """Engagement points from serving rows (id, sentiment_score, avg_answer_sentiment,
    votes, total_answers)."""
    pts = serving.select(
        "id",
        _zero_filled(F.col("sentiment_score")).alias("question_sentiment"),
        _zero_filled(F.col("avg_answer_sentiment")).alias("answer_sentiment"),
        _zero_filled(F.col("votes")).alias("votes"),
        _zero_filled(F.col("total_answers")).alias("answer_count"),
    )
    any_nonzero = F.lit(False)
    for m in MEASURES:
        any_nonzero = any_nonzero | (F.col(m) != F.lit(0.0))
    return pts.where(any_nonzero)


def pearson(x: str, y: str) -> Column:
    """Pearson r with population moments; 0.0 for no rows or zero variance, in [-1, 1]."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    r = F.when(F.stddev_pop(x) * F.stddev_pop(y) > F.lit(0.0), r)
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(r, F.lit(0.0))))


def pearson_summary(pts: DataFrame) -> DataFrame:
    """One row: qs_votes, qs_answer_count, as_votes and n."""
    return pts.agg(
        pearson("question_sentiment", "votes").alias("qs_votes"),
        pearson("question_sentiment", "answer_count").alias("qs_answer_count"),
        pearson("answer_sentiment", "votes").alias("as_votes"),
        F.count(F.lit(1)).alias("n"),
    )


def sample_fraction(population: DataFrame, target: int = SAMPLE_TARGET) -> Column:
    """min(1, target / N) with N counted over ``population``, as a scalar subquery."""
    n = population.agg(F.count(F.lit(1)).alias("n")).scalar()
    return F.least(F.lit(1.0), F.try_divide(F.lit(float(target)), n.cast("double")))


def sample_rows(
    pts: DataFrame, fraction: Column, seed: int | None = None, observation: Observation | None = None
) -> DataFrame:
    """Each point kept independently with probability ``fraction`` (Bernoulli).

    With ``observation``, the sample's row count is recorded as metric ``rows`` when the
    sample is computed, without a separate count job.
    """
    draw = F.rand(seed) if seed is not None else F.rand()
    sample = pts.where(draw < F.coalesce(fraction, F.lit(1.0)))
    if observation is not None:
        sample = sample.observe(observation, F.count(F.lit(1)).alias("rows"))
    return sample
