"""Composite row keys of the answer serving table: '<question id>:<answer id>'.

Question and answer ids hold no ':', so the key splits back unambiguously.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = ":"


def answer_key(q_id: Column, answer_id: Column) -> Column:
    return F.concat(q_id, F.lit(KEY_SEPARATOR), answer_id)


def key_question_id(key: Column) -> Column:
    """Text before the first ':' (NULL when the key has no ':')."""
    return F.when(F.instr(key, KEY_SEPARATOR) > 0, F.substring_index(key, KEY_SEPARATOR, 1))


def key_answer_id(key: Column) -> Column:
    """Text between the first ':' and the next ':' or the end (NULL without ':')."""
    return F.when(F.instr(key, KEY_SEPARATOR) > 0, F.split(key, KEY_SEPARATOR, -1).getItem(1))


def answer_key_prefix(q_id: str) -> str:
    """Prefix that every answer key of question ``q_id`` starts with."""
    return q_id + KEY_SEPARATOR
