"""The mood of every thread per day, kept current while the answer topic arrives.

Each answer counts once, at its first usable message. A micro-batch logs its first message
per answer under its id, so replays change nothing; the first over the whole log decides.
After each micro-batch the daily table is written anew from that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens import schemas, tables
from threadlens.functions.sentiment import base_score
from threadlens.functions.times import utc_day_number
from threadlens.sources.topics import classify
from threadlens.streaming.speed_layer import ARRIVAL

FIRST = schemas.struct(
    ("q_id", schemas.S), ("answer_id", schemas.S), ("arrived_at", schemas.TS), ("partition", schemas.I),
    ("offset", schemas.L), ("sentiment_score", schemas.D),
)
KEYS = ("q_id", "answer_id")


def _first(rows: DataFrame, value: str) -> DataFrame:
    """The first row per answer by arrival, with ``value``."""
    return rows.groupBy(*KEYS).agg(F.min(F.struct(*ARRIVAL, value)).alias("f")).select(*KEYS, "f.*")


def daily_mood(firsts: DataFrame) -> DataFrame:
    """New answers, their mean sentiment, and all answers so far, per thread and UTC day."""
    so_far = Window.partitionBy("q_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        firsts.groupBy("q_id", F.date_from_unix_date(utc_day_number(F.col("arrived_at"))).alias("day"))
        .agg(F.count(F.lit(1)).alias("new_answers"), F.avg("sentiment_score").alias("avg_sentiment"))
        .withColumn("answers_so_far", F.sum("new_answers").over(so_far))
    )


def read_mood(spark: SparkSession, output: str) -> DataFrame:
    return daily_mood(_first(tables.read_log(spark, f"{output}/first_messages", FIRST), "sentiment_score"))


def follow(messages: DataFrame, lexicon: dict[str, float], output: str, trigger: dict | None = None):
    """Start the streaming query; ``<output>/thread_mood`` holds the daily table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        kept = _first(classify(batch, "answer").where("reason is null"), "text")
        scored = kept.withColumn("sentiment_score", base_score(F.col("text"), lexicon)).select(*FIRST.fieldNames())
        tables.append_batch(scored, f"{output}/first_messages", batch_id)
        tables.write_table(read_mood(batch.sparkSession, output), f"{output}/thread_mood")

    return (
        messages.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
