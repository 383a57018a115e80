"""Answer statistics that follow changes: an edited answer's old share is taken back.

The measures of ``operators.stats`` can't be taken back themselves, but they follow from
sums that can: counts, and the sum of the scores and of their squares. Scores are added as
whole multiples of ``2**-44``, so adding and taking back cancels exactly, whatever the order.
A change then costs the changed answers and one row of sums for each of their questions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.stats import BUCKET_NAMES, bucket_conditions
from threadlens.schemas import STAT_MEASURES

ONE = 2.0**44
BUCKETS = tuple(name for _, name in BUCKET_NAMES)
#: The sums kept for each question.
SUMS = ("total_answers", "score_sum", "square_sum", *BUCKETS)


def _shares(score: str) -> dict[str, Column]:
    """What one answer adds to each of ``SUMS``; nothing without a score."""
    s = F.col(score)
    whole = F.round(s * F.lit(ONE)).cast("decimal(18, 0)")
    flag = lambda condition: F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    none = F.lit(0).cast("decimal(38, 0)")
    return {
        "total_answers": flag(s.isNotNull()),
        "score_sum": F.coalesce(whole.cast("decimal(38, 0)"), none),
        "square_sum": F.coalesce((whole * whole).cast("decimal(38, 0)"), none),
        **{name: flag(condition) for name, condition in bucket_conditions(s)},
    }


def sums(answers: DataFrame, *more_keys: str) -> DataFrame:
    """``SUMS`` of each ``q_id`` (and ``more_keys``) over the answers' ``sentiment_score``.

    With a column ``previous_score``, the share of each answer's earlier version is taken back."""
    now = _shares("sentiment_score")
    before = _shares("previous_score") if "previous_score" in answers.columns else {}
    change = {name: now[name] - before[name] if before else now[name] for name in SUMS}
    return answers.groupBy("q_id", *more_keys).agg(*[F.sum(change[name]).alias(name) for name in SUMS])


def added(*parts: DataFrame) -> DataFrame:
    """The sums of several tables of sums, per question."""
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy("q_id").agg(*[F.sum(name).alias(name) for name in SUMS])


def with_measures(df: DataFrame) -> DataFrame:
    """The eight measures beside the other columns of a table with ``SUMS``.

    A spread beyond the exact range (half a million answers) is computed in floating point."""
    count, total, squares = F.col("total_answers"), F.col("score_sum"), F.col("square_sum")
    exact = F.try_subtract(F.try_multiply(count.cast("decimal(19, 0)"), squares), F.try_multiply(total, total))
    double = lambda c: c.cast("double")
    spread = F.coalesce(double(exact), double(count) * double(squares) - double(total) * double(total))
    some = lambda c: F.when(count > 0, c)
    measures = {
        "avg_answer_sentiment": some(double(total) / count / F.lit(ONE)),
        "sentiment_stddev": some(F.sqrt(F.greatest(spread, F.lit(0.0))) / count / F.lit(ONE)),
        **{name: F.col(name) for name in (*BUCKETS, "total_answers")},
    }
    others = [c for c in df.columns if c not in SUMS]
    return df.select(*others, *[measures[name].alias(name) for name in STAT_MEASURES])


def changes_by_day(before: DataFrame, versions: DataFrame) -> DataFrame:
    """What each day's messages change in the sums of each question they name.

    ``versions``: the last message of each answer and ``day`` (``q_id``, ``answer_id``,
    ``sentiment_score``). ``before``: the answers current before those days; of these, only
    answers with a message are looked at."""
    keys = ["q_id", "answer_id"]
    touched = before.select(*keys, "sentiment_score").join(versions.select(*keys).distinct(), keys, "left_semi")
    order = Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_first())
    both = versions.select(*keys, "day", "sentiment_score").unionByName(touched.withColumn("day", F.lit(None).cast("date")))
    changed = both.withColumn("previous_score", F.lag("sentiment_score").over(order)).where(F.col("day").isNotNull())
    return sums(changed, "day")


def stats_by_day(start: DataFrame, changes: DataFrame) -> DataFrame:
    """The measures of each question at the end of each day with a change.

    ``start``: each question's sums before the first of these days; ``changes``: of
    ``changes_by_day``. A question has one row of changes for each of its days at most."""
    named = start.join(changes.select("q_id").distinct(), "q_id", "left_semi").withColumn("day", F.lit(None).cast("date"))
    so_far = Window.partitionBy("q_id").orderBy(F.col("day").asc_nulls_first())
    running = changes.unionByName(named).select("q_id", "day", *[F.sum(name).over(so_far).alias(name) for name in SUMS])
    return with_measures(running.where(F.col("day").isNotNull()))
