"""The speed layer: fold message topics into keyed latest tables.

Per micro-batch (``foreachBatch``):

1. decode every message with the declared schema;
2. quarantine messages without a key or text (and undecodable ones) with their reason;
3. keep the last message per key inside the batch and score it;
4. append those rows, with their arrival order (arrived_at, partition, offset), to the
   table's batch log under the micro-batch id.

The table's current state is the last row per key over the whole log by arrival order,
so it is the same for any split of the stream into micro-batches, a replayed batch
changes nothing (its log partition is already committed and is skipped), and a restart
from the checkpoint resumes where the last committed batch ended. ``compact`` folds the
log into a snapshot so reads stay proportional to the number of keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas, tables
from threadlens.functions.sentiment import base_score
from threadlens.operators.latest import latest_per_key
from threadlens.sources.topics import classify

ARRIVAL = ("arrived_at", "partition", "offset")


@dataclass(frozen=True)
class Layer:
    """What distinguishes the question and answer speed layers."""

    kind: str
    keys: tuple[str, ...]
    schema: T.StructType


QUESTIONS = Layer("question", ("id",), schemas.LATEST_QUESTIONS)
ANSWERS = Layer("answer", ("q_id", "answer_id"), schemas.LATEST_ANSWERS)

def log_schema(layer: Layer) -> T.StructType:
    fields = list(layer.schema.fields) + [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
    return T.StructType(fields)


def _scored(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    return rows.withColumn("sentiment_score", base_score(F.col("text"), lexicon))


def _quarantined(classified: DataFrame, layer: Layer) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(layer.kind).alias("topic"), "partition", "offset", "arrived_at", "reason", "value"
    )


def kept_messages(messages: DataFrame, layer: Layer, lexicon: dict[str, float]) -> DataFrame:
    """Decoded, filtered and scored messages with their arrival order columns."""
    return _scored(classify(messages, layer.kind).where(F.col("reason").isNull()), lexicon)


def quarantined(messages: DataFrame, layer: Layer) -> DataFrame:
    """Messages the layer drops, with the reason and the raw value."""
    return _quarantined(classify(messages, layer.kind), layer)


def latest_of(rows: DataFrame, layer: Layer, with_order: bool = False, scored: bool = True) -> DataFrame:
    """Last row per key by arrival order; ``scored``: whether the rows have their score yet."""
    fields = [c for c in layer.schema.fieldNames() if scored or c != "sentiment_score"]
    cols = [c for c in fields if c not in layer.keys]
    if with_order:
        cols += list(ARRIVAL)
    best = latest_per_key(rows, list(layer.keys), list(ARRIVAL), cols)
    return best.select(*fields, *(ARRIVAL if with_order else ()))


def _last_scored(classified: DataFrame, layer: Layer, lexicon: dict[str, float]) -> DataFrame:
    """The last usable message per key with its arrival order. Only these are scored."""
    last = latest_of(classified.where(F.col("reason").isNull()), layer, with_order=True, scored=False)
    return _scored(last, lexicon).select(*log_schema(layer).fieldNames())


def latest_messages(messages: DataFrame, layer: Layer, lexicon: dict[str, float]) -> DataFrame:
    """The latest table over all ``messages`` at once."""
    return _last_scored(classify(messages, layer.kind), layer, lexicon).select(*layer.schema.fieldNames())


# Fold the log into a snapshot after this many micro-batches (500 minutes at 300 s).
COMPACT_EVERY = 100


def fold_batch(
    batch: DataFrame,
    batch_id: int,
    layer: Layer,
    lexicon: dict[str, float],
    table: str,
    quarantine: str,
    compact_every: int | None = COMPACT_EVERY,
) -> None:
    """Apply one micro-batch to the table's log and the quarantine log.

    Every ``compact_every`` batches the log is folded into a snapshot, so reading the
    table costs one row per key plus the batches since the last snapshot.
    """
    spark = batch.sparkSession
    if tables.batch_committed(spark, table, batch_id):
        return
    if batch.isEmpty():
        return
    classified = classify(batch, layer.kind).persist()  # decoded once, used twice
    try:
        tables.append_batch(_quarantined(classified, layer), quarantine, batch_id)
        folded = _last_scored(classified, layer, lexicon)
        tables.append_batch(folded, table, batch_id)
    finally:
        classified.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, table, layer)


def read_latest(spark: SparkSession, table: str, layer: Layer) -> DataFrame:
    """Current state of a latest table: one row per key."""
    log = tables.read_log(spark, table, log_schema(layer))
    return latest_of(log, layer)


def compact(spark: SparkSession, table: str, layer: Layer) -> int | None:
    """Fold the log up to its last committed batch into a snapshot; returns that batch."""
    upto = tables.last_log_batch(spark, table)
    if upto is None:
        return None
    snap = tables.latest_snapshot(spark, table)
    if snap is not None and snap[1] >= upto:
        return snap[1]
    log = tables.read_log(spark, table, log_schema(layer))
    tables.write_snapshot(latest_of(log, layer, with_order=True), table, upto)
    return upto


def start(
    messages: DataFrame,
    layer: Layer,
    lexicon: dict[str, float],
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = COMPACT_EVERY,
):
    """Start the streaming query folding ``messages`` into ``table``.

    ``trigger`` defaults to a 300-second micro-batch; pass ``{'availableNow': True}``
    to process what is there and stop.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        fold_batch(batch, batch_id, layer, lexicon, table, quarantine, compact_every)

    return (
        messages.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{layer.kind}_speed_layer_{abs(hash(table)) % 10**8}")
        .trigger(**(trigger or {"processingTime": "300 seconds"}))
        .start()
    )
