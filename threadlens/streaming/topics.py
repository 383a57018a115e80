"""Topic sources and sinks for Structured Streaming.

In production the topics are Kafka topics (``fmt='kafka'``, needs the Kafka connector
on the classpath); landed files (Parquet/JSON) serve the same role for replays and
tests. Either way a topic reads as ``(partition, offset, arrived_at, value)``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas, tables


def read_topic(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    schema=schemas.TOPIC_MESSAGE,
) -> DataFrame:
    """A streaming DataFrame of topic messages.

    ``fmt='kafka'``: ``location`` is the topic name (options carry the brokers); the
    broker timestamp becomes ``arrived_at``. File formats: ``location`` is a folder of
    landed files, or a single file.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", location)
            .option("startingOffsets", opts.pop("startingOffsets", "latest"))
            .options(**opts)
            .load()
        )
        return raw.select(
            F.col("partition").cast("int"),
            F.col("offset").cast("bigint"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string"),
        )
    return read_files_stream(spark, location, schema, fmt, opts)


def read_files_stream(
    spark: SparkSession, location: str, schema, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Stream the files of a folder; a single file streams as its folder filtered to it."""
    opts = dict(options or {})
    path = location
    if not tables.is_dir(spark, location):
        path, name = posixpath.split(location.rstrip("/"))
        opts["pathGlobFilter"] = name
    return spark.readStream.schema(schema).format(fmt).options(**opts).load(path)


def topic_writer(
    location: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch of a stream to a topic, as ``foreachBatch`` hands it over.

    Landed files go to a folder per micro-batch, so a replay replaces them. A broker gets
    a replayed batch's messages again; readers tell them by their payload."""

    def write(messages: DataFrame, batch_id: int) -> None:
        if fmt == "kafka":
            messages.write.format("kafka").option("topic", location).options(**(options or {})).save()
        else:
            writer = messages.write.mode("overwrite").format(fmt).options(**(options or {}))
            writer.save(f"{location}/batch_id={batch_id}")

    return write
