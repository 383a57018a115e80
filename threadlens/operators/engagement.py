"""What goes with engagement: posting times, vote growth, words and a joint regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import letter_tokens
from threadlens.functions.times import parse_utc_datetime, utc_day_number
from threadlens.sources.polls import TOMBSTONES


def by_posting_time(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Questions, votes, answers and answer sentiment per UTC weekday (1 Monday) and hour.

    Answers are summed per question first, so a long thread is one row in the join. Each
    answer counts once in ``answer_sentiment``. Questions without a readable time are out.
    """
    per_question = answers.groupBy("q_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum("sentiment_score").alias("sentiment"),
        F.count("sentiment_score").alias("scored"),
    )
    posted = parse_utc_datetime(F.col("datetime"))
    return (
        questions.withColumn("posted", posted)
        .where(F.col("posted").isNotNull())
        .join(per_question, F.col("id") == F.col("q_id"), "left")
        .groupBy(
            (F.pmod(utc_day_number(F.col("posted")) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
            F.pmod(F.floor(F.unix_seconds("posted") / 3600), F.lit(24)).cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.avg("votes").alias("avg_votes"),
            F.avg(F.coalesce("answers", F.lit(0))).alias("avg_answers"),
            F.try_divide(F.sum("sentiment"), F.sum("scored")).alias("answer_sentiment"),
        )
    )


def vote_growth(posts: DataFrame) -> DataFrame:
    """How each listed post's votes grew from sighting to sighting.

    ``posts``: flattened listing polls. A post's sightings are as many as the polls that
    list it, so a window holds one post's stay on the listing.
    """
    seen = posts.where("id is not null and votes is not null")
    order = ["polled_at", "poll_id", "position"]
    gain = F.col("votes") - F.lag("votes").over(Window.partitionBy("id").orderBy(*order))
    at = F.struct(*order, "votes")
    best = F.max(F.when(F.col("gain").isNotNull(), F.struct("gain", (-F.unix_micros("polled_at")).alias("earlier"))))
    return (
        seen.withColumn("gain", gain)
        .groupBy("id")
        .agg(
            F.min(at).alias("first"),
            F.max(at).alias("last"),
            F.count(F.lit(1)).alias("sightings"),
            F.max("votes").alias("peak_votes"),
            best.alias("best"),
        )
        .select(
            "id",
            F.col("first.polled_at").alias("first_seen"),
            F.col("last.polled_at").alias("last_seen"),
            "sightings",
            F.col("first.votes").alias("first_votes"),
            F.col("last.votes").alias("last_votes"),
            "peak_votes",
            F.col("best.gain").alias("best_gain"),
            F.timestamp_micros(-F.col("best.earlier")).alias("best_gain_at"),
        )
    )


def words_of_upvoted_answers(answers: DataFrame) -> DataFrame:
    """For every word, how many answers hold it and how many of these beat their thread's median votes."""
    live = answers.where(F.col("votes").isNotNull() & ~F.coalesce(F.col("text").isin(*TOMBSTONES), F.lit(False)))
    medians = live.groupBy("q_id").agg(F.median("votes").alias("median"))
    words = F.array_distinct(F.transform(letter_tokens(F.col("text")), F.lower))
    return (
        live.join(medians, "q_id")
        .select((F.col("votes") > F.col("median")).cast("long").alias("beats"), F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("answers"), F.sum("beats").alias("upvoted"))
        .withColumn("upvoted_share", F.col("upvoted") / F.col("answers"))
    )


FEATURES = ("question_sentiment", "answer_sentiment", "answer_count")


def votes_regression(points: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Ridge regression of log votes on both sentiments and log answer count.

    One pass sums the products of all columns and a second one the squared residuals; the
    driver solves for four numbers. The intercept isn't penalised.
    """
    y = F.log1p(F.greatest(F.col("votes"), F.lit(0.0)))
    x = [F.lit(1.0), F.col("question_sentiment"), F.col("answer_sentiment"), F.log1p(F.col("answer_count"))]
    columns = [*x, y]
    pairs = [(i, j) for i in range(5) for j in range(i, 5)]
    sums = points.agg(*[F.sum(columns[i] * columns[j]).alias(f"s{i}{j}") for i, j in pairs]).first()
    products = np.zeros((5, 5))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    n = int(products[0, 0])
    weights, fit = np.zeros(4), 0.0
    if n:
        weights = np.linalg.solve(products[:4, :4] + penalty * np.diag([0, 1, 1, 1]), products[:4, 4])
        predicted = sum(float(w) * c for w, c in zip(weights, x))
        mean = products[0, 4] / n
        missed, spread = points.agg(F.sum((y - predicted) ** 2), F.sum((y - float(mean)) ** 2)).first()
        fit = 1 - missed / spread if spread > 1e-12 * n else 0.0
    rows = [(term, float(w), float(fit), n) for term, w in zip(("intercept", *FEATURES), weights)]
    return points.sparkSession.createDataFrame(rows, "term string, coefficient double, r_squared double, n bigint")
