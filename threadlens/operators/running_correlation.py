"""Pearson coefficients that follow changes: a changed point's old share is taken back.

The coefficients of ``operators.correlation`` follow from sums over all points: their number,
each measure, its square, and the products of the correlated pairs. These sums merge and can
be reduced by a point's earlier values, so a day costs its changed points and one row of
sums. Sentiments are added as whole multiples of ``2**-36``: what is added and taken back
cancels exactly, and equal values have a spread of exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.correlation import MEASURES

ONE = 2.0**36
PAIRS = {
    "qs_votes": ("question_sentiment", "votes"),
    "qs_answer_count": ("question_sentiment", "answer_count"),
    "as_votes": ("answer_sentiment", "votes"),
}


def _whole(point: Column, measure: str) -> Column:
    value = F.coalesce(F.nanvl(point[measure].cast("double"), F.lit(0.0)), F.lit(0.0))
    return (F.round(value * F.lit(ONE)) if "sentiment" in measure else value).cast("decimal(19, 0)")


def _shares(point: Column) -> dict[str, Column]:
    """What one point adds to each sum; a NULL or all-zero point adds nothing."""
    whole = {m: _whole(point, m) for m in MEASURES}
    some = whole["votes"] != 0
    for m in MEASURES:
        some = some | (F.coalesce(point[m].cast("double"), F.lit(0.0)) != 0)
    return {
        "n": F.when(some, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        **whole,
        **{f"{m}_square": (whole[m] * whole[m]) for m in MEASURES},
        **{name: whole[x] * whole[y] for name, (x, y) in PAIRS.items()},
    }


def point_changes(versions: DataFrame) -> DataFrame:
    """What changes in the sums on each ``day``; NULL for what holds before the first one.

    ``versions``: ``id``, ``day`` and what was news then: ``question`` (``votes``,
    ``question_sentiment``) or ``answers`` (``answer_sentiment``, ``answer_count``), else NULL.
    A question has a row for each of its days at most, and counts from its first ``question`` on."""
    so_far = Window.partitionBy("id").orderBy(F.col("day").asc_nulls_first())
    known = versions.select(
        "id", "day", F.last("question", True).over(so_far).alias("q"), F.last("answers", True).over(so_far).alias("a")
    ).where(F.col("q").isNotNull())
    points = known.select("id", "day", F.struct("q.*", "a.*").alias("now")).withColumn("before", F.lag("now").over(so_far))
    now, before = _shares(F.col("now")), _shares(F.col("before"))
    return points.groupBy("day").agg(*[F.sum(now[name] - before[name]).alias(name) for name in now])


def _spread(x: str, y: str, product: str) -> Column:
    """``n * sum(xy) - sum(x) * sum(y)``, exact as far as 38 digits go."""
    exact = F.try_subtract(
        F.try_multiply(F.col("n").cast("decimal(19, 0)"), F.col(product)), F.try_multiply(F.col(x), F.col(y))
    )
    double = lambda name: F.col(name).cast("double")
    return F.coalesce(exact.cast("double"), double("n") * double(product) - double(x) * double(y))


def coefficients_by_day(changes: DataFrame, days: DataFrame) -> DataFrame:
    """``day``, the three coefficients and ``n`` at the end of each of ``days``."""
    names = [c for c in changes.columns if c != "day"]
    together = changes.unionByName(days.select("day", F.lit(True).alias("listed")), allowMissingColumns=True)
    by_day = together.groupBy("day").agg(F.max("listed").alias("listed"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    so_far = Window.orderBy(F.col("day").asc_nulls_first())  # over one row for each day
    sums = by_day.select("day", "listed", *[F.sum(c).over(so_far).alias(c) for c in names]).where("listed")

    def r(name: str) -> Column:
        x, y = PAIRS[name]
        spreads = F.sqrt(_spread(x, x, f"{x}_square")) * F.sqrt(_spread(y, y, f"{y}_square"))
        value = F.when(spreads > 0, _spread(x, y, name) / F.when(spreads > 0, spreads))
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(value, F.lit(0.0)))).alias(name)

    return sums.select("day", *[r(name) for name in PAIRS], "n")
