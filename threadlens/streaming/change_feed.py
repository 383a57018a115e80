"""Change feeds computed incrementally over a stream of polls.

Each micro-batch is compared with the last record of its keys, which a batch log keeps, by
the same ``lag`` comparison as the batch feed. Changed records are written under the
micro-batch's id before its last records are logged, so a batch that is replayed after a
crash writes the same records again in the same place, and one that was finished is skipped.

Polls must arrive in visiting order (a later micro-batch never holds an earlier poll),
which is how the collector lands them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas, tables
from threadlens.operators.changes import change_feed
from threadlens.operators.latest import latest_per_key

COMPARED = ("votes", "text")
# Fold the log of last records into a snapshot after this many micro-batches.
COMPACT_EVERY = 100


@dataclass(frozen=True)
class Feed:
    """What distinguishes the feeds of posts and of comments."""

    keys: tuple[str, ...]
    order: tuple[str, ...]  # visiting order of a key's records; the first is their time
    columns: tuple[str, ...]  # of a change record, besides is_update
    state: T.StructType  # what is kept of a key's last record


POSTS = Feed(
    ("id",),
    ("polled_at", "poll_id", "position"),
    ("poll_id", "id", "text", "votes", "timestamp", "datetime"),
    schemas.struct(
        ("id", schemas.S), ("polled_at", schemas.TS), ("poll_id", schemas.L), ("position", schemas.I),
        ("votes", schemas.L), ("text", schemas.S),
    ),
)
COMMENTS = Feed(
    ("q_id", "answer_id"),
    ("fetched_at", "poll_id"),
    ("poll_id", "q_id", "answer_id", "text", "votes"),
    schemas.struct(
        ("q_id", schemas.S), ("answer_id", schemas.S), ("fetched_at", schemas.TS), ("poll_id", schemas.L),
        ("votes", schemas.L), ("text", schemas.S),
    ),
)


def _last(records: DataFrame, feed: Feed) -> DataFrame:
    names = feed.state.fieldNames()
    rest = [c for c in names if c not in feed.keys]
    return latest_per_key(records, list(feed.keys), list(feed.order), rest).select(*names)


def follow_batch(
    batch: DataFrame,
    batch_id: int,
    feed: Feed,
    state: str,
    write: Callable[[DataFrame, int], None],
    daily_reset: bool = False,
) -> None:
    """Write the change records of one micro-batch and remember its last record per key.

    ``write`` gets the feed's columns, ``is_update``, and what else orders the records."""
    spark = batch.sparkSession
    if tables.batch_committed(spark, state, batch_id) or batch.isEmpty():
        return
    records = batch.where(F.col(feed.keys[0]).isNotNull()).persist()
    try:
        before = _last(tables.read_log(spark, state, feed.state), feed)
        before = before.join(records.select(*feed.keys).distinct(), list(feed.keys), "left_semi")
        both = records.withColumn("_before", F.lit(False)).unionByName(
            before.withColumn("_before", F.lit(True)), allowMissingColumns=True
        )
        found = change_feed(both, feed.keys, feed.order, COMPARED, feed.order[0], daily_reset)
        arrival = [c for c in feed.order if c not in feed.columns]
        write(found.where(~F.col("_before")).select(*feed.columns, "is_update", *arrival), batch_id)
        tables.append_batch(_last(records, feed), state, batch_id)
    finally:
        records.unpersist()
    if (batch_id + 1) % COMPACT_EVERY == 0:
        tables.write_snapshot(_last(tables.read_log(spark, state, feed.state), feed), state, batch_id)


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """All records written in a folder per micro-batch."""
    return spark.read.parquet(location).drop("batch_id")


def follow(
    records: DataFrame,
    feed: Feed,
    output: str,
    write: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    daily_reset: bool = False,
):
    """Start the streaming query; its state and checkpoint live under ``output``.

    ``trigger`` defaults to processing what has landed and stopping."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        follow_batch(batch, batch_id, feed, f"{output}/last_records", write, daily_reset)

    return (
        records.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
