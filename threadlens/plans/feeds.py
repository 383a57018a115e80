"""Collector jobs: landed polls to records, change feeds and topic messages.

The collector polls the forum's newest-posts listing and each listed thread, and sends a
record to the question or answer topic when it is new or changed. Here the landed poll
files are the input; change detection runs in batch (``lag`` per key) or incrementally
as a stream with state kept across micro-batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas, tables
from threadlens.operators import changes
from threadlens.plans.job import Job
from threadlens.plans.refresh import refresh, served_tables
from threadlens.plans.speed import run_speed_layer, topics_of
from threadlens.sources import polls
from threadlens.streaming import change_feed
from threadlens.streaming.topics import read_files_stream, topic_writer

QUESTION_MESSAGE_FIELDS = ("id", "text", "votes", "timestamp", "datetime", "is_update")
ANSWER_MESSAGE_FIELDS = ("answer_id", "q_id", "text", "votes", "is_update")
JSON_OUT = {"ignoreNullFields": "false"}


def encode(records: DataFrame, fields) -> DataFrame:
    """One JSON message per record, every field present (NULL as null)."""
    return records.select(F.to_json(F.struct(*fields), JSON_OUT).alias("value"))


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One question record per listed post of every landed listing poll."""
    return Job(spark, folder).posts()


def flatten_comments(spark: SparkSession, folder: str) -> DataFrame:
    """One answer record per live top-level comment of every landed thread poll."""
    return Job(spark, folder).comments()


def post_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Question change records: first sight or changed votes/text of a post."""
    return changes.post_change_feed(Job(spark, folder).posts())


def comment_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Answer change records: first sight or changed votes/text of a top-level comment."""
    return changes.comment_change_feed(Job(spark, folder).comments())


def change_feed_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Question change feed whose memory is reset every UTC day."""
    return changes.post_change_feed(Job(spark, folder).posts(), daily_reset=True)


def publish_question_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Question change records as JSON messages, written to the question topic."""
    job = Job(spark, folder)
    messages = encode(changes.post_change_feed(job.posts()), QUESTION_MESSAGE_FIELDS)
    return tables.replace_table(messages, job.table_path("question_topic"))


def publish_answer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Answer change records as JSON messages, written to the answer topic."""
    job = Job(spark, folder)
    messages = encode(changes.comment_change_feed(job.comments()), ANSWER_MESSAGE_FIELDS)
    return tables.replace_table(messages, job.table_path("answer_topic"))


def stream_changes(
    spark: SparkSession,
    post_polls: str,
    comment_polls: str,
    output: str,
    trigger: dict | None = None,
    options: dict | None = None,
    kinds: tuple[str, ...] = ("question", "answer"),
    as_messages: bool = True,
    topic_format: str = "parquet",
    topics: dict[str, str] | None = None,
) -> list:
    """Start the streaming collector: landed polls in, change records or JSON messages out.

    Messages go to the topic named in ``topics[kind]`` with ``topic_format`` ('kafka'
    needs the connector), by default to Parquet files in ``<output>/<kind>_changes``.
    Change state and checkpoints live under ``<output>``. ``trigger`` defaults to
    processing what has landed and stopping (``availableNow``); pass
    ``{'processingTime': '300 seconds'}`` for a collector that keeps running."""
    started = []
    for kind in kinds:
        if kind == "question":
            source = read_files_stream(spark, post_polls, schemas.POST_POLL, "parquet", options)
            records, feed, fields = polls.flatten_posts(source), change_feed.POSTS, QUESTION_MESSAGE_FIELDS
        else:
            source = read_files_stream(spark, comment_polls, schemas.COMMENT_POLL, "parquet", options)
            records, feed, fields = polls.flatten_comments(source), change_feed.COMMENTS, ANSWER_MESSAGE_FIELDS
        target = (topics or {}).get(kind, f"{output}/{kind}_changes")
        shape = _messages(fields, topic_format) if as_messages else _records(feed)
        write = _shaped(topic_writer(target, topic_format), shape)
        started.append(change_feed.follow(records, feed, f"{output}/state/{kind}", write, trigger))
    return started


def _shaped(write, shape):
    return lambda records, batch_id: write(shape(records), batch_id)


def _records(feed: change_feed.Feed):
    return lambda records: records.select(*feed.columns, "is_update")


def _messages(fields: tuple[str, ...], topic_format: str):
    """Change records as topic messages. A broker numbers and dates them as they arrive;
    landed ones carry the visiting order of their polls instead."""

    def shape(records: DataFrame) -> DataFrame:
        value = F.to_json(F.struct(*fields), JSON_OUT).alias("value")
        if topic_format == "kafka":
            return records.select(value)
        at = "polled_at" if "polled_at" in records.columns else "fetched_at"
        position = F.col("position") if "position" in records.columns else F.lit(0)
        offset = F.shiftleft("poll_id", 16) + position  # a listing has far fewer posts
        return records.select(F.lit(0).alias("partition"), offset.alias("offset"), F.col(at).alias("arrived_at"), value)

    return shape


def _stream_feed(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    job = Job(spark, folder)
    out = f"{job.output}/collector_records"
    for q in stream_changes(
        spark, job.input_path("post_polls"), job.input_path("comment_polls"), out,
        kinds=(kind,), as_messages=False,
    ):
        q.awaitTermination()
    return change_feed.read_files(spark, f"{out}/{kind}_changes")


def post_change_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Question change feed computed incrementally over the polls as a stream."""
    return _stream_feed(spark, folder, "question")


def comment_change_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Answer change feed computed incrementally over the thread polls as a stream."""
    return _stream_feed(spark, folder, "answer")


def poll_changes_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming collector: polls to change messages on both topics, with change
    state kept across runs. Returns the question topic's messages."""
    job = Job(spark, folder)
    out = f"{job.output}/collector"
    for q in stream_changes(spark, job.input_path("post_polls"), job.input_path("comment_polls"), out):
        q.awaitTermination()
    return change_feed.read_files(spark, f"{out}/question_changes").select("value")


def run_live_system(spark: SparkSession, inputs: str, output: str) -> DataFrame:
    """One run of the whole live system over what has landed; returns the questions serving table.

    Landed polls become change messages on both topics, the speed layer folds these into the
    latest tables and quarantines what it can't use, and a refresh brings statistics, serving
    tables and trending list up to date. Every stage resumes where its last run ended, so
    polls can arrive in any number of runs and a run without new polls changes nothing."""
    job = Job(spark, inputs, output)
    topics = f"{output}/topics"
    for query in stream_changes(spark, job.input_path("post_polls"), job.input_path("comment_polls"), topics):
        query.awaitTermination()
    landed = topics_of(f"{topics}/question_changes", f"{topics}/answer_changes")
    for topic in landed:
        tables.make_dir(spark, topic.location)  # there may have been no change yet
    for query in run_speed_layer(spark, *landed, job.lexicon_table(), f"{output}/speed", {"availableNow": True}):
        query.awaitTermination()
    return refresh(spark, inputs, output, speed_output=f"{output}/speed")


def collector_to_serving(spark: SparkSession, folder: str) -> DataFrame:
    """``run_live_system`` over ``folder``: from landed polls to refreshed serving tables."""
    return run_live_system(spark, folder, served_tables(spark, folder).replace("/served-", "/live-"))



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the queries above.

_ISO_MILLIS = "'%Y-%m-%dT%H:%M:%S.%gZ'"

POLLS_SQL = f"""
WITH
listed AS (
  SELECT poll_id, polled_at AT TIME ZONE 'UTC' AS polled_at,
    CAST(json_extract(body, '$.data.children') AS JSON[]) AS children
  FROM post_polls WHERE json_valid(body)),
posts AS (
  SELECT poll_id, CAST(pos - 1 AS INTEGER) AS position, polled_at,
    json_extract_string(c, '$.data.id') AS id,
    CASE WHEN json_extract_string(c, '$.data.selftext') IS NULL OR json_extract_string(c, '$.data.selftext') = ''
      THEN json_extract_string(c, '$.data.title')
      ELSE json_extract_string(c, '$.data.title') || chr(10) || json_extract_string(c, '$.data.selftext') END AS text,
    TRY_CAST(json_extract_string(c, '$.data.score') AS BIGINT) AS votes,
    TRY_CAST(json_extract_string(c, '$.data.created_utc') AS DOUBLE) AS "timestamp",
    strftime(make_timestamp(CAST(floor(TRY_CAST(json_extract_string(c, '$.data.created_utc') AS DOUBLE) * 1000) AS BIGINT) * 1000),
      {_ISO_MILLIS}) AS datetime
  FROM (SELECT poll_id, polled_at, unnest(children) AS c, generate_subscripts(children, 1) AS pos FROM listed)),
threads AS (
  SELECT poll_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, post_id,
    CAST(json_extract(body, '$[1].data.children') AS JSON[]) AS children
  FROM comment_polls WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
comments AS (
  SELECT poll_id, fetched_at, post_id AS q_id,
    json_extract_string(c, '$.data.id') AS answer_id,
    json_extract_string(c, '$.data.body') AS text,
    TRY_CAST(json_extract_string(c, '$.data.score') AS BIGINT) AS votes
  FROM (SELECT poll_id, fetched_at, post_id, unnest(children) AS c FROM threads)
  WHERE json_extract_string(c, '$.data.id') IS NOT NULL AND json_extract_string(c, '$.data.id') <> ''
    AND json_extract_string(c, '$.data.body') IS NOT NULL
    AND json_extract_string(c, '$.data.body') NOT IN ('[deleted]', '[removed]')),
post_steps AS (
  SELECT *, row_number() OVER w AS seq, lag(votes) OVER w AS prev_votes, lag(text) OVER w AS prev_text
  FROM posts WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY polled_at, poll_id, position)),
post_day_steps AS (
  SELECT *, row_number() OVER w AS seq, lag(votes) OVER w AS prev_votes, lag(text) OVER w AS prev_text
  FROM posts WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id, floor(epoch(polled_at) / 86400) ORDER BY polled_at, poll_id, position)),
comment_steps AS (
  SELECT *, row_number() OVER w AS seq, lag(votes) OVER w AS prev_votes, lag(text) OVER w AS prev_text
  FROM comments
  WINDOW w AS (PARTITION BY q_id, answer_id ORDER BY fetched_at, poll_id, q_id))
"""
FLATTEN_POSTS_SQL = POLLS_SQL + "SELECT * FROM posts"
FLATTEN_COMMENTS_SQL = POLLS_SQL + "SELECT * FROM comments"
POST_CHANGE_FEED_SQL = POLLS_SQL + """
SELECT poll_id, id, text, votes, "timestamp", datetime, seq > 1 AS is_update FROM post_steps
WHERE seq = 1 OR prev_votes IS DISTINCT FROM votes OR prev_text IS DISTINCT FROM text
"""
CHANGE_FEED_DAILY_SQL = POLLS_SQL + """
SELECT poll_id, id, text, votes, "timestamp", datetime, seq > 1 AS is_update FROM post_day_steps
WHERE seq = 1 OR prev_votes IS DISTINCT FROM votes OR prev_text IS DISTINCT FROM text
"""
COMMENT_CHANGE_FEED_SQL = POLLS_SQL + """
SELECT poll_id, q_id, answer_id, text, votes, seq > 1 AS is_update FROM comment_steps
WHERE seq = 1 OR prev_votes IS DISTINCT FROM votes OR prev_text IS DISTINCT FROM text
"""
