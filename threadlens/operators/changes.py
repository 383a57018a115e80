"""Change feeds: emit a record when its key is first seen or its values changed.

Records of a key are visited in a total order. A record is emitted when the key has no
earlier emission, or when its compared values differ (NULL equals NULL) from the last
emitted record of the key; ``is_update`` is false for a key's first emission and true
after. An unchanged record emits nothing and leaves the last emitted values as they
were, so "differs from the last emission" is the same as "differs from the previous
record": the feed is a ``lag`` comparison.

Scale: a window over the key alone would put all records of a hot key into one task.
The lag is instead taken inside (key, time chunk) partitions, a UTC day by default. The
first record of a key in a chunk takes its predecessor from a per-(key, chunk) summary:
the last record of each chunk, found with a partial aggregate and carried forward with a
lag over the key's chunks; that summary has one row per key per active chunk. The
daily-reset variant, which forgets state each UTC day, carries only within a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.latest import winner

SECONDS_PER_DAY = 86_400


def change_feed(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compare: Sequence[str],
    time_col: str,
    daily_reset: bool = False,
    chunk_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Emitted records with an ``is_update`` column (all input columns kept).

    ``order`` columns give the total visiting order within a key (the first of them is
    usually ``time_col``); ``compare`` columns decide whether a record changed;
    ``time_col`` is the TIMESTAMP that cuts a key's records into chunks of
    ``chunk_seconds`` (a divisor of a day). A window holds one key's records of one
    chunk, so a smaller chunk bounds the work per task for a hot key; the result does
    not depend on it.
    """
    if SECONDS_PER_DAY % chunk_seconds:
        raise ValueError("chunk_seconds must divide a day")
    keys, order, compare = list(keys), list(order), list(compare)
    seconds = F.floor(F.unix_micros(F.col(time_col)) / F.lit(1_000_000))
    dated = (
        records.withColumn("_chunk", F.floor(seconds / F.lit(chunk_seconds)))
        .withColumn("_day", F.floor(seconds / F.lit(SECONDS_PER_DAY)))
        .withColumn("_values", F.struct(*[F.col(c) for c in compare]))
    )
    within_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    lagged = dated.withColumn("_prev", F.lag("_values").over(within_chunk))

    # The last record of every (key, chunk), carried to the key's next chunk with records.
    last_of_chunk = (
        dated.groupBy(*keys, "_chunk", "_day")
        .agg(F.max(winner(order, ["_values"])).alias("_w"))
        .select(*keys, "_chunk", "_day", F.col("_w._values").alias("_last"))
    )
    across_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last_of_chunk.select(
        *keys,
        "_chunk",
        F.lag("_last").over(across_chunks).alias("_carry"),
        F.lag("_day").over(across_chunks).alias("_carry_day"),
        "_day",
    )
    carry = carry.where(F.col("_carry_day").isNotNull())
    if daily_reset:
        carry = carry.where(F.col("_carry_day") == F.col("_day"))
    carry = carry.select(*keys, "_chunk", "_carry")
    firsts = lagged.where(F.col("_prev").isNull()).join(carry, [*keys, "_chunk"], "left")
    rest = lagged.where(F.col("_prev").isNotNull()).withColumn(
        "_carry", F.lit(None).cast(carry.schema["_carry"].dataType)
    )
    carried = (
        firsts.unionByName(rest)
        .withColumn("_known", F.col("_prev").isNotNull() | F.col("_carry").isNotNull())
        .withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_carry")))
        .drop("_carry")
    )
    changed = ~F.col("_known") | ~F.col("_values").eqNullSafe(F.col("_prev"))
    return (
        carried.where(changed)
        .withColumn("is_update", F.col("_known"))
        .drop("_chunk", "_day", "_values", "_prev", "_known")
    )


def post_change_feed(posts: DataFrame, daily_reset: bool = False, chunk_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Question change records from flattened post polls (children without id skipped).

    Visiting order: polled_at, then poll_id (then position, for determinism).
    """
    records = posts.where(F.col("id").isNotNull())
    feed = change_feed(
        records,
        keys=["id"],
        order=["polled_at", "poll_id", "position"],
        compare=["votes", "text"],
        time_col="polled_at",
        daily_reset=daily_reset,
        chunk_seconds=chunk_seconds,
    )
    return feed.select("poll_id", "id", "text", "votes", "timestamp", "datetime", "is_update")


def comment_change_feed(
    comments: DataFrame, daily_reset: bool = False, chunk_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Answer change records from flattened thread polls, keyed by (q_id, answer_id).

    Visiting order: fetched_at, then poll_id, then q_id.
    """
    feed = change_feed(
        comments,
        keys=["q_id", "answer_id"],
        order=["fetched_at", "poll_id", "q_id"],
        compare=["votes", "text"],
        time_col="fetched_at",
        daily_reset=daily_reset,
        chunk_seconds=chunk_seconds,
    )
    return feed.select("poll_id", "q_id", "answer_id", "text", "votes", "is_update")
