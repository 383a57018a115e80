"""Column expressions. Every function takes and returns ``pyspark.sql.Column`` objects
built only from Spark built-ins, so they stay inside the JVM and whole-stage codegen."""

from threadlens.functions.numbers import decimal_text, whole_number_text
from threadlens.functions.times import (
    epoch_seconds_to_iso,
    iso_utc,
    parse_utc_datetime,
    utc_date_text,
    utc_day_number,
)
from threadlens.functions.text import compose_text, letter_tokens
from threadlens.functions.keys import answer_key, key_answer_id, key_question_id

__all__ = [
    "decimal_text",
    "whole_number_text",
    "epoch_seconds_to_iso",
    "iso_utc",
    "parse_utc_datetime",
    "utc_date_text",
    "utc_day_number",
    "compose_text",
    "letter_tokens",
    "answer_key",
    "key_answer_id",
    "key_question_id",
]
