"""Readers and decoders: delimited exports, message topics, landed polls, store dumps."""

from threadlens.sources.exports import (
    read_answers_export,
    read_export,
    read_gateway_table,
    read_questions_export,
    strip_prefix,
    typed_answers,
    typed_questions,
)
from threadlens.sources.polls import flatten_comments, flatten_posts
from threadlens.sources.store import cells_to_rows, split_answer_keys
from threadlens.sources.topics import (
    classify,
    decode,
    decode_answer_events,
    decode_question_events,
    drop_reason,
)

__all__ = [
    "read_answers_export",
    "read_export",
    "read_gateway_table",
    "read_questions_export",
    "strip_prefix",
    "typed_answers",
    "typed_questions",
    "flatten_comments",
    "flatten_posts",
    "cells_to_rows",
    "split_answer_keys",
    "classify",
    "decode",
    "decode_answer_events",
    "decode_question_events",
    "drop_reason",
]
