"""Decoding message topics of question and answer records.

Messages are ``(partition, offset, arrived_at, value)`` with a JSON ``value``. Decoding
uses a declared schema and never drops a message: a value that is not one complete JSON
object decodes to all-NULL fields, and a member of the wrong JSON type (votes "x")
becomes NULL on its own while the other members keep their values. Timestamps without a
zone are read as UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas
from threadlens.functions.strict_json import complete_json, member
from threadlens.functions.times import iso_instant

# JSON types that each declared type is read from.
JSON_KINDS = {
    T.StringType(): "STRING",
    T.TimestampType(): "STRING",
    T.LongType(): "BIGINT",
    T.DoubleType(): "BIGINT|DECIMAL|DOUBLE|FLOAT",
    T.BooleanType(): "BOOLEAN",
}


def _field(document: Column, field: T.StructField) -> Column:
    kinds = JSON_KINDS[field.dataType]
    if field.dataType == T.TimestampType():
        return iso_instant(member(document, field.name, kinds, "string"))
    return member(document, field.name, kinds, field.dataType.simpleString())


def _decode(messages: DataFrame, schema, keep_value: bool = False) -> DataFrame:
    """One parse per message. It runs in a one-element generator, so filters on decoded
    fields (for example "keep messages with a key") stay above it, where a plain projection
    would let them be pushed below and parse again for every field they read."""
    keep = [c for c in messages.columns if keep_value or c != "value"]
    parsed = messages.select(*keep, F.explode(F.array(complete_json(F.col("value")))).alias("_document"))
    document = F.col("_document")
    is_object = F.coalesce(F.schema_of_variant(document).startswith("OBJECT"), F.lit(False))
    return parsed.select(
        *keep,
        *[F.when(is_object, _field(document, f)).alias(f.name) for f in schema.fields],
        is_object.alias("_is_object"),
    )


def decode_question_events(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Messages with the question fields id, text, votes, timestamp, datetime, is_update."""
    return _decode(messages, schemas.QUESTION_EVENT, keep_value).drop("_is_object")


def decode_answer_events(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Messages with the answer fields answer_id, q_id, text, votes, is_update."""
    return _decode(messages, schemas.ANSWER_EVENT, keep_value).drop("_is_object")


def decode(messages: DataFrame, kind: str, keep_value: bool = False) -> DataFrame:
    """Decode messages of the 'question' or 'answer' topic."""
    schema = schemas.QUESTION_EVENT if kind == "question" else schemas.ANSWER_EVENT
    return _decode(messages, schema, keep_value).drop("_is_object")


QUESTION_KEYS = ("id",)
ANSWER_KEYS = ("q_id", "answer_id")


def drop_reason(kind: str) -> Column:
    """Why a decoded message is dropped by its speed layer, or NULL when it is kept.

    'undecodable' when the value is not a JSON object, 'missing_key' when a key field
    is NULL, 'missing_text' when text is NULL; the first that applies.
    """
    keys = QUESTION_KEYS if kind == "question" else ANSWER_KEYS
    missing_key = F.lit(False)
    for k in keys:
        missing_key = missing_key | F.col(k).isNull()
    return (
        F.when(~F.col("_is_object"), F.lit("undecodable"))
        .when(missing_key, F.lit("missing_key"))
        .when(F.col("text").isNull(), F.lit("missing_text"))
    )


def classify(messages: DataFrame, kind: str) -> DataFrame:
    """Decoded messages of one topic, raw ``value`` kept, with a ``reason`` column
    that is NULL for the messages the speed layer keeps."""
    schema = schemas.QUESTION_EVENT if kind == "question" else schemas.ANSWER_EVENT
    decoded = _decode(messages, schema, keep_value=True)
    return decoded.withColumn("reason", drop_reason(kind)).drop("_is_object")
