"""Declared schemas of inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Delimited exports: every field arrives as text and is typed after reading.
QUESTIONS_EXPORT = struct(("id", S), ("text", S), ("votes", S), ("timestamp", S), ("datetime", S))
ANSWERS_EXPORT = struct(("answer_id", S), ("q_id", S), ("text", S), ("votes", S))

QUESTIONS = struct(("id", S), ("text", S), ("votes", L), ("timestamp", D), ("datetime", S))
ANSWERS = struct(("answer_id", S), ("q_id", S), ("text", S), ("votes", L))
SCORED_QUESTIONS = struct(("id", S), ("text", S), ("votes", L), ("datetime", S), ("sentiment_score", D))
SCORED_ANSWERS = struct(("answer_id", S), ("q_id", S), ("text", S), ("votes", L), ("sentiment_score", D))

# Message topics: one row per message, the payload is JSON text.
TOPIC_MESSAGE = struct(("partition", I), ("offset", L), ("arrived_at", TS), ("value", S))
QUESTION_EVENT = struct(
    ("id", S), ("text", S), ("votes", L), ("timestamp", D), ("datetime", TS), ("is_update", B)
)
ANSWER_EVENT = struct(("answer_id", S), ("q_id", S), ("text", S), ("votes", L), ("is_update", B))

# Latest-layer tables folded from the topics.
LATEST_QUESTIONS = struct(("id", S), ("text", S), ("votes", L), ("datetime", TS), ("sentiment_score", D))
LATEST_ANSWERS = SCORED_ANSWERS

STAT_MEASURES = (
    "avg_answer_sentiment",
    "sentiment_stddev",
    "highly_positive_count",
    "positive_count",
    "neutral_count",
    "negative_count",
    "highly_negative_count",
    "total_answers",
)
QUESTION_STATS = struct(
    ("question_id", S),
    ("avg_answer_sentiment", D),
    ("sentiment_stddev", D),
    ("highly_positive_count", L),
    ("positive_count", L),
    ("neutral_count", L),
    ("negative_count", L),
    ("highly_negative_count", L),
    ("total_answers", L),
)

# Landed polls of the forum API.
POST_POLL = struct(("poll_id", L), ("polled_at", TS), ("body", S))
COMMENT_POLL = struct(("poll_id", L), ("post_id", S), ("fetched_at", TS), ("body", S))

POST_DATA = struct(
    ("id", S), ("title", S), ("selftext", S), ("score", L), ("created_utc", D), ("num_comments", L)
)
POST_LISTING = struct(
    ("kind", S),
    (
        "data",
        struct(
            ("after", S),
            ("dist", L),
            ("children", T.ArrayType(struct(("kind", S), ("data", POST_DATA)))),
        ),
    ),
)
COMMENT_DATA = struct(("id", S), ("body", S), ("score", L))
COMMENT_LISTING = struct(
    ("kind", S),
    ("data", struct(("children", T.ArrayType(struct(("kind", S), ("data", COMMENT_DATA)))))),
)
# A thread poll is an array: [post listing, comment listing].
THREAD = T.ArrayType(COMMENT_LISTING)

STORE_CELL = struct(("key", S), ("column", S), ("value", S), ("written_at", TS))
LEXICON = struct(("term", S), ("valence", D))
MODIFIERS = struct(("term", S), ("kind", S), ("weight", D))
