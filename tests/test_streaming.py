"""Streaming layers: any split into micro-batches, stop and restart, and replay give
the batch result."""

import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from tests.compare import normalized
from threadlens import schemas, tables
from threadlens.operators import changes
from threadlens.plans.job import Job
from threadlens.plans.speed import Topic, latest_table, run_speed_layer
from threadlens.sources import polls
from threadlens.streaming import change_feed, speed_layer
from threadlens.streaming.speed_layer import ANSWERS, QUESTIONS
from threadlens.streaming.topics import topic_writer


def land_in_chunks(df, order_col, chunks, folder):
    """Write ``df`` as ``chunks`` single-file parts in ``order_col`` order, one file per
    chunk, named so that the file source picks them up in that order."""
    bounds = df.approxQuantile(order_col, [i / chunks for i in range(1, chunks)], 0.0) if chunks > 1 else []
    ordered = df.withColumn("_o", F.col(order_col).cast("double"))
    edges = [None] + bounds + [None]
    parts = []
    for i in range(chunks):
        part = ordered
        if edges[i] is not None:
            part = part.where(F.col("_o") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_o") <= edges[i + 1])
        tmp = os.path.join(folder, f"_tmp{i}")
        part.drop("_o").coalesce(1).write.parquet(tmp)
        (src,) = glob.glob(os.path.join(tmp, "part-*.parquet"))
        parts.append((src, f"chunk-{i:03d}.parquet"))
    return parts


def copy_parts(parts, target):
    """Land files in order. The file source orders new files by modification time, so
    each landed file gets a later time than the one before."""
    os.makedirs(target, exist_ok=True)
    stamp = max([os.path.getmtime(os.path.join(target, f)) for f in os.listdir(target)] or [0])
    stamp = max(stamp, time.time() - 3600)
    for src, name in parts:
        dst = os.path.join(target, name)
        shutil.copy(src, dst)
        stamp += 10
        os.utime(dst, (stamp, stamp))


def as_rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_speed_layer_any_split_restart_and_replay(spark, sf001, scratch):
    job = Job(spark, sf001)
    messages = job.question_events()
    # Land the topic as 6 files in arrival order; the stream starts with half of them.
    parts = land_in_chunks(messages.withColumn("_t", F.unix_micros("arrived_at")), "_t", 6, scratch)
    topic_dir = os.path.join(scratch, "topic")
    copy_parts(parts[:3], topic_dir)
    # The extra column from chunking is dropped by the declared topic schema.
    out = os.path.join(scratch, "speed")
    topic = Topic(topic_dir, options={"maxFilesPerTrigger": "1"})
    for q in run_speed_layer(spark, topic, topic, job.lexicon_table(), out, {"availableNow": True}, (QUESTIONS,)):
        q.awaitTermination()
    table = latest_table(out, QUESTIONS)
    assert tables.last_log_batch(spark, table) == 2  # three micro-batches so far
    # Fold the log so far into a snapshot; later batches are read on top of it.
    assert speed_layer.compact(spark, table, QUESTIONS) == 2

    # Stop, land the rest, restart from the checkpoint.
    copy_parts(parts[3:], topic_dir)
    for q in run_speed_layer(spark, topic, topic, job.lexicon_table(), out, {"availableNow": True}, (QUESTIONS,)):
        q.awaitTermination()
    assert tables.last_log_batch(spark, table) == 5

    expected = as_rows(job.latest_questions())
    assert as_rows(speed_layer.read_latest(spark, table, QUESTIONS)) == expected

    # A replayed batch is not applied again, and compaction keeps the state.
    replay = spark.read.schema(schemas.TOPIC_MESSAGE).parquet(os.path.join(topic_dir, "chunk-000.parquet"))
    speed_layer.fold_batch(replay, 0, QUESTIONS, job.lexicon, table, os.path.join(out, "quarantine_question"))
    assert speed_layer.compact(spark, table, QUESTIONS) == 5
    assert as_rows(speed_layer.read_latest(spark, table, QUESTIONS)) == expected

    # Every dropped message is quarantined once.
    quarantined = spark.read.parquet(os.path.join(out, "quarantine_question", "log"))
    assert quarantined.count() == speed_layer.quarantined(messages, QUESTIONS).count()


def test_answer_speed_layer_matches_batch(spark, sf001, scratch):
    job = Job(spark, sf001)
    out = os.path.join(scratch, "speed")
    topic = Topic(job.input_path("answer_events"))
    for q in run_speed_layer(spark, topic, topic, job.lexicon_table(), out, {"availableNow": True}, (ANSWERS,)):
        q.awaitTermination()
    got = speed_layer.read_latest(spark, latest_table(out, ANSWERS), ANSWERS)
    assert as_rows(got) == as_rows(job.latest_answers())


def test_post_change_feed_stream_split_and_restart(spark, sf001, scratch):
    job = Job(spark, sf001)
    polls_df = job.post_polls()
    parts = land_in_chunks(polls_df.withColumn("_t", F.unix_micros("polled_at")), "_t", 4, scratch)
    src = os.path.join(scratch, "polls")
    out = os.path.join(scratch, "feed")

    def run():
        stream = spark.readStream.schema(schemas.POST_POLL).option("maxFilesPerTrigger", "1").parquet(src)
        change_feed.follow(polls.flatten_posts(stream), change_feed.POSTS, scratch, topic_writer(out)).awaitTermination()

    copy_parts(parts[:2], src)
    run()
    copy_parts(parts[2:], src)
    run()
    want = as_rows(changes.post_change_feed(job.posts()))
    assert as_rows(change_feed.read_files(spark, out).drop("polled_at", "position")) == want

    # A finished batch that is replayed, and one that crashed before its state was logged, change nothing.
    last = tables.last_log_batch(spark, os.path.join(scratch, "last_records"))
    replay = polls.flatten_posts(spark.read.schema(schemas.POST_POLL).parquet(os.path.join(src, parts[-1][1])))
    change_feed.follow_batch(replay, last, change_feed.POSTS, os.path.join(scratch, "last_records"), topic_writer(out))
    os.remove(os.path.join(scratch, "last_records", "log", f"batch_id={last}", "_SUCCESS"))
    change_feed.follow_batch(replay, last, change_feed.POSTS, os.path.join(scratch, "last_records"), topic_writer(out))
    assert as_rows(change_feed.read_files(spark, out).drop("polled_at", "position")) == want


def test_daily_change_feed_stream_equals_batch(spark, sf001, scratch):
    job = Job(spark, sf001)
    src = os.path.join(scratch, "polls")
    parts = land_in_chunks(job.post_polls().withColumn("_t", F.unix_micros("polled_at")), "_t", 3, scratch)
    copy_parts(parts, src)
    stream = spark.readStream.schema(schemas.POST_POLL).option("maxFilesPerTrigger", "1").parquet(src)
    out = os.path.join(scratch, "feed")
    change_feed.follow(
        polls.flatten_posts(stream), change_feed.POSTS, scratch, topic_writer(out), daily_reset=True
    ).awaitTermination()
    got = as_rows(change_feed.read_files(spark, out).drop("polled_at", "position"))
    assert got == as_rows(changes.post_change_feed(job.posts(), daily_reset=True))


def test_scoring_only_the_last_messages_gives_the_same_table(spark, sf001):
    job = Job(spark, sf001)
    all_scored = speed_layer.kept_messages(job.question_events(), QUESTIONS, job.lexicon)
    assert as_rows(job.latest_questions()) == as_rows(speed_layer.latest_of(all_scored, QUESTIONS))


def test_a_half_written_batch_is_not_read_and_not_doubled(spark, scratch):
    """A crash between writing a batch's files and committing them."""
    table, schema = os.path.join(scratch, "table"), "id string"
    rows = spark.createDataFrame([("a",), ("b",)], schema)
    tables.append_batch(rows, table, 0)
    tables.append_batch(rows, table, 1)
    os.remove(os.path.join(table, "log", "batch_id=1", "_SUCCESS"))
    assert tables.read_log(spark, table, rows.schema).count() == 2
    tables.append_batch(rows, table, 1)
    assert tables.read_log(spark, table, rows.schema).count() == 4
