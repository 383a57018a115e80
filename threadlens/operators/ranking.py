"""Top-k lists: trending questions by votes and the newest questions.

Every list is a sort-limit plan (``orderBy().limit(k)``, planned as TakeOrderedAndProject):
each task keeps its own k best rows and only k rows per task reach the final merge. The
rank column is numbered on the k-row result only.
"""

from __future__ import annotations

from collections.abc import Sequence

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRENDING_SIZE = 5
NEWEST_SIZE = 25
BATCH_SECONDS = 300


def _by_votes() -> list[Column]:
    return [F.col("votes").desc_nulls_last(), F.col("id").asc()]


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def trending(questions: DataFrame, k: int = TRENDING_SIZE) -> DataFrame:
    """Top ``k`` ids by their largest non-null votes, ties by id: (id, votes, rank)."""
    best = (
        questions.where(F.col("votes").isNotNull())
        .groupBy("id")
        .agg(F.max("votes").alias("votes"))
    )
    return top_k(best, k, _by_votes()).select("id", "votes", "rank")


def newest(questions: DataFrame, k: int = NEWEST_SIZE) -> DataFrame:
    """Top ``k`` ids by their largest non-null creation timestamp: (id, timestamp, rank)."""
    best = (
        questions.where(F.col("timestamp").isNotNull())
        .groupBy("id")
        .agg(F.max("timestamp").alias("timestamp"))
    )
    order = [F.col("timestamp").desc(), F.col("id").asc()]
    return top_k(best, k, order).select("id", "timestamp", "rank")


def refresh_trending(previous: DataFrame, latest: DataFrame, k: int = TRENDING_SIZE) -> DataFrame:
    """Refresh a trending list with the latest layer, each id once with its newest votes.

    An id of the latest layer takes its latest-layer votes (NULL makes it ineligible);
    other listed ids keep their listed votes.
    """
    pool = previous.select("id", "votes", F.lit(0).alias("_p")).unionByName(
        latest.select("id", "votes", F.lit(1).alias("_p"))
    )
    newest_votes = (
        pool.groupBy("id")
        .agg(F.max(F.struct("_p", "votes")).alias("_w"))
        .select("id", F.col("_w.votes").alias("votes"))
        .where(F.col("votes").isNotNull())
    )
    return top_k(newest_votes, k, _by_votes()).select("id", "votes", "rank")


def refresh_trending_raw(previous: DataFrame, latest: DataFrame, k: int = TRENDING_SIZE) -> DataFrame:
    """The literal refresh: first ``k`` rows of list + latest layer by votes (NULL last,
    then id); an id can appear twice with old and new votes."""
    pool = previous.select("id", "votes").unionByName(latest.select("id", "votes"))
    return top_k(pool, k, _by_votes(), rank_col=None)


def _latest_tops(versions: DataFrame, batches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best (id, votes) of the latest layer after each batch, as (n, id, votes).

    A version of an id is current over a range of batches. The range is cut into at most
    two pieces per power of two, each piece keeps its ``k`` best versions, and a batch
    takes the best of the pieces around it. So no version is repeated per batch.
    """
    # One row per 300-second interval with traffic: this table grows with time, not with data.
    numbered = batches.select("batch").distinct().withColumn("n", F.row_number().over(Window.orderBy("batch")) - 1)
    count = numbered.count()
    levels = F.explode(F.sequence(F.lit(0), F.lit(max(1, count).bit_length()))).alias("level")
    following = Window.partitionBy("id").orderBy("n")
    spans = (
        versions.join(numbered, "batch")
        .withColumn("end", F.coalesce(F.lead("n").over(following), F.lit(count)))
        .select("id", "votes", "n", "end", levels)
        .withColumn("left", F.expr("(n + (1 << level) - 1) >> level"))
        .withColumn("right", F.expr("end >> level"))
        .where("left < right")
    )
    ends = F.array(F.when(F.expr("left % 2 = 1"), F.col("left")), F.when(F.expr("right % 2 = 1"), F.col("right") - 1))
    pieces = spans.select("level", F.explode(F.array_compact(ends)).alias("piece"), "id", "votes")

    def best(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(*_by_votes())
        return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")

    around = numbered.select("n", levels).withColumn("piece", F.expr("n >> level"))
    return best(around.join(best(pieces, "level", "piece"), ["level", "piece"]).select("n", "id", "votes"), "n")


def trending_after_rounds(
    previous: DataFrame, versions: DataFrame, batches: DataFrame, k: int = TRENDING_SIZE
) -> DataFrame:
    """The stored trending list after one refresh per arrival batch, each feeding the next.

    ``previous``: the list to start from. ``versions``: (id, batch, votes) with the id's
    latest votes inside each batch where it received messages. ``batches``: (batch) of every
    batch that holds messages.

    A refresh pools the stored rows with the latest layer and writes the first ``k``. The
    list is keyed by id: a written row replaces that id's row and the others stay, so it can
    outgrow ``k``. Of the latest layer only its ``k`` best rows can be written; they are
    found for all batches at once, and the small list then takes them in turn.
    """
    def place(row: tuple[str, int | None]) -> tuple:
        return row[1] is None, -(row[1] or 0), row[0]

    stored = {row["id"]: row["votes"] for row in previous.select("id", "votes").collect()}
    tops = _latest_tops(versions, batches, k).orderBy("n").toLocalIterator()
    for _, rows in groupby(tops, key=lambda row: row["n"]):
        latest = {row["id"]: row["votes"] for row in rows}
        first = sorted([*stored.items(), *latest.items()], key=place)[:k]
        stored |= {key: latest[key] for key, votes in first if (key, votes) in latest.items()}
    ranked = [(*row, rank) for rank, row in enumerate(sorted(stored.items(), key=place), 1)]
    return previous.sparkSession.createDataFrame(ranked, "id string, votes bigint, rank int")
