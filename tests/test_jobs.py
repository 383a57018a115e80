"""End-to-end jobs: reruns, state across runs, message round trips, sample size."""

import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.test_streaming import copy_parts, land_in_chunks
from threadlens import schemas, tables
from threadlens.operators import changes, correlation
from threadlens.plans import batch, feeds
from threadlens.plans.job import Job
from threadlens.streaming.change_feed import read_files


def as_rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_batch_layer_rerun_leaves_the_same_tables(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    first = as_rows(batch.run_batch_layer(spark, sf001, out))
    names = ["questions", "answers", "questions_scored", "answers_scored", "question_stats",
             "answers_serving", "trending", "questions_serving"]
    before = {n: as_rows(tables.read_table(spark, os.path.join(out, n))) for n in names}
    second = as_rows(batch.run_batch_layer(spark, sf001, out))
    after = {n: as_rows(tables.read_table(spark, os.path.join(out, n))) for n in names}
    assert first == second
    assert before == after
    assert len(before["trending"]) == 5


def test_published_messages_decode_to_the_change_rows(spark, sf001):
    job = Job(spark, sf001)
    feed = changes.post_change_feed(job.posts())
    messages = feeds.encode(feed, feeds.QUESTION_MESSAGE_FIELDS)
    schema = "id string, text string, votes bigint, timestamp double, datetime string, is_update boolean"
    decoded = messages.select(F.from_json("value", schema).alias("m")).select("m.*")
    assert as_rows(decoded) == as_rows(feed.drop("poll_id"))
    keys = messages.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert [sorted(r["k"]) for r in keys] == [sorted(feeds.QUESTION_MESSAGE_FIELDS)]


def test_collector_state_carries_across_runs(spark, sf001, scratch):
    job = Job(spark, sf001)
    posts_src = os.path.join(scratch, "post_polls")
    comments_src = os.path.join(scratch, "comment_polls")
    post_parts = land_in_chunks(job.post_polls().withColumn("_t", F.unix_micros("polled_at")), "_t", 2, scratch + "/p")
    comment_parts = land_in_chunks(job.comment_polls().withColumn("_t", F.unix_micros("fetched_at")), "_t", 2, scratch + "/c")
    out = os.path.join(scratch, "collector")
    for half in (slice(0, 1), slice(1, 2)):
        copy_parts(post_parts[half], posts_src)
        copy_parts(comment_parts[half], comments_src)
        for q in feeds.stream_changes(spark, posts_src, comments_src, out):
            q.awaitTermination()
    want_q = feeds.encode(changes.post_change_feed(job.posts()), feeds.QUESTION_MESSAGE_FIELDS)
    want_a = feeds.encode(changes.comment_change_feed(job.comments()), feeds.ANSWER_MESSAGE_FIELDS)
    q_schema = "id string, text string, votes bigint, timestamp double, datetime string, is_update boolean"
    a_schema = "answer_id string, q_id string, text string, votes bigint, is_update boolean"

    def decoded(df, schema):
        return as_rows(df.select(F.from_json("value", schema).alias("m")).select("m.*"))

    assert decoded(read_files(spark, os.path.join(out, "question_changes")), q_schema) == decoded(want_q, q_schema)
    assert decoded(read_files(spark, os.path.join(out, "answer_changes")), a_schema) == decoded(want_a, a_schema)


def test_sample_size_within_bound(spark, data_dir):
    job = Job(spark, os.path.join(data_dir, "sf0.1"))
    rows = job.refresh_rows().cache()
    pts = correlation.points(rows).cache()
    m = pts.count()
    n = rows.count()
    f = min(1.0, 1000 / n)
    seen = Observation("sample")
    sample = correlation.sample_rows(pts, correlation.sample_fraction(rows), observation=seen)
    got = sample.collect()
    bound = 4 * (m * f * (1 - f)) ** 0.5
    assert abs(len(got) - m * f) <= bound
    assert seen.get["rows"] == len(got)
    assert len({r["id"] for r in got}) == len(got)
    rows.unpersist()
    pts.unpersist()


def test_speed_layer_tables_exist_empty_before_any_message(spark, scratch):
    from threadlens.plans.speed import Topic, latest_table, run_speed_layer
    from threadlens.streaming import speed_layer
    from threadlens.streaming.speed_layer import QUESTIONS

    topic_dir = os.path.join(scratch, "empty_topic")
    os.makedirs(topic_dir)
    lexicon = spark.createDataFrame([("good", 1.0)], schemas.LEXICON)
    out = os.path.join(scratch, "speed")
    for q in run_speed_layer(spark, Topic(topic_dir), Topic(topic_dir), lexicon, out, {"availableNow": True}, (QUESTIONS,)):
        q.awaitTermination()
    table = speed_layer.read_latest(spark, latest_table(out, QUESTIONS), QUESTIONS)
    assert table.count() == 0 and table.columns == schemas.LATEST_QUESTIONS.fieldNames()


def test_trending_rounds_equal_a_literal_loop_over_the_topic(spark, sf001):
    from threadlens.plans import refresh
    from threadlens.streaming import speed_layer
    from threadlens.streaming.speed_layer import QUESTIONS

    job = Job(spark, sf001)
    events = job.question_events()
    kept = speed_layer.kept_messages(events, QUESTIONS, job.lexicon)
    msgs = sorted(
        (r["arrived_at"], r["partition"], r["offset"], r["id"], r["votes"])
        for r in kept.select("arrived_at", "partition", "offset", "id", "votes").collect()
    )
    batches = sorted({int(r[0].timestamp() // 300) for r in events.select("arrived_at").collect()})
    stored = {r["id"]: r["votes"] for r in job.trending().collect()}
    state, i = {}, 0
    for b in batches:
        while i < len(msgs) and int(msgs[i][0].timestamp() // 300) <= b:
            state[msgs[i][3]] = msgs[i][4]
            i += 1
        pool = [(k, v, False) for k, v in stored.items()] + [(k, v, True) for k, v in state.items()]
        pool.sort(key=lambda p: (p[1] is None, -(p[1] or 0), p[0]))
        for key, _, latest in pool[:5]:
            if latest:
                stored[key] = state[key]
    listing = sorted(stored.items(), key=lambda p: (p[1] is None, -(p[1] or 0), p[0]))
    got = [(r["id"], r["votes"]) for r in refresh.trending_refresh_rounds(spark, sf001).orderBy("rank").collect()]
    assert got == listing


def test_point_reads_use_the_stored_serving_tables(spark, sf001):
    from threadlens.plans import refresh

    rows = refresh.refresh_serving(spark, sf001)
    current = Job(spark, sf001).answers_current().groupBy("q_id").count()
    hot = current.orderBy(F.desc("count"), "q_id").first()["q_id"]
    got = refresh.question_lookup(spark, sf001)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [IsNotNull(id), EqualTo(id," in plan
    assert as_rows(got) == as_rows(rows.where(F.col("id") == hot))
    answers = refresh.question_answers(spark, sf001)
    assert answers.count() == current.where(F.col("q_id") == hot).first()["count"] > 0
    assert refresh.question_lookup(spark, sf001, "no-such-id").count() == 0


def test_refresh_reads_no_export_after_a_batch_run(spark, sf001, scratch):
    """A refresh takes history from the batch run's tables; a later batch run keeps what it added."""
    from threadlens.plans import refresh

    out = os.path.join(scratch, "out")
    batch.run_batch_layer(spark, sf001, out)
    job = Job(spark, sf001, out).use_stored_history()
    assert not any("_raw.parquet" in f for f in job.merged_stats().inputFiles() + job.questions_current().inputFiles())
    refreshed = as_rows(refresh.refresh(spark, sf001, out))
    ids = {r[0] for r in refreshed}
    served = batch.run_batch_layer(spark, sf001, out)
    stored = tables.read_table(spark, f"{out}/questions_serving")
    assert {r["id"] for r in stored.select("id").collect()} == ids
    assert served.count() < len(ids)
    assert as_rows(refresh.refresh(spark, sf001, out)) == refreshed


def test_speed_layer_counts_dropped_messages(spark, sf001, scratch):
    from threadlens.plans.speed import Topic, dropped_counts, run_speed_layer

    job = Job(spark, sf001)
    out = os.path.join(scratch, "speed")
    q, a = Topic(job.input_path("question_events")), Topic(job.input_path("answer_events"))
    for stream in run_speed_layer(spark, q, a, job.lexicon_table(), out, {"availableNow": True}):
        stream.awaitTermination()
    got = {(r["topic"], r["reason"]): r["messages"] for r in dropped_counts(spark, out).collect()}
    want = {}
    for r in batch_bad_messages(spark, sf001):
        want[(r["topic"], r["reason"])] = want.get((r["topic"], r["reason"]), 0) + 1
    assert got == want and sum(got.values()) > 0


def batch_bad_messages(spark, folder):
    from threadlens.plans.speed import bad_messages

    return bad_messages(spark, folder).collect()


def test_batch_layer_reads_delimited_exports(spark, sf001, scratch):
    import glob
    import shutil

    from threadlens.plans.job import Job as PlainJob

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    parquet_job = PlainJob(spark, sf001)
    for name, df in (("questions_raw", parquet_job.questions_raw()), ("answers_raw", parquet_job.answers_raw())):
        tmp = os.path.join(scratch, name)
        (
            df.coalesce(1).write.option("sep", ";").option("quote", '"').option("escape", '"')
            .option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(tmp)
        )
        (part,) = glob.glob(os.path.join(tmp, "part-*.csv"))
        shutil.copy(part, os.path.join(folder, f"{name}.csv"))
    csv_job = PlainJob(spark, folder, os.path.join(scratch, "out"), "csv", {"multi_line": True})
    assert as_rows(csv_job.questions()) == as_rows(parquet_job.questions())
    assert as_rows(csv_job.answers()) == as_rows(parquet_job.answers())


def test_refresh_reads_a_running_speed_layers_tables(spark, sf001, scratch):
    from threadlens.plans import refresh
    from threadlens.plans.speed import Topic, run_speed_layer

    job = Job(spark, sf001)
    speed_out = os.path.join(scratch, "speed")
    q, a = Topic(job.input_path("question_events")), Topic(job.input_path("answer_events"))
    for stream in run_speed_layer(spark, q, a, job.lexicon_table(), speed_out, {"availableNow": True}):
        stream.awaitTermination()
    from_tables = refresh.refresh(spark, sf001, os.path.join(scratch, "a"), speed_output=speed_out)
    from_topics = refresh.refresh(spark, sf001, os.path.join(scratch, "b"))
    assert as_rows(from_tables) == as_rows(from_topics)


def test_command_line_jobs(spark, data_dir, scratch):
    from threadlens.__main__ import main

    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "cli")
    main(["batch", "--inputs", folder, "--output", out])
    main(["speed", "--inputs", folder, "--output", out, "--once", "--per-batch", "1"])
    main(["refresh", "--inputs", folder, "--output", out])
    serving_rows = tables.read_table(spark, os.path.join(out, "questions_serving"))
    latest_ids = tables.read_table(spark, os.path.join(out, "latest_questions")).select("id")
    assert serving_rows.count() == serving_rows.select("id").distinct().count() > 0
    assert latest_ids.join(serving_rows, "id", "left_anti").count() == 0


def test_topics_take_their_limits(spark):
    from threadlens.plans.speed import Topic, topics_of

    assert topics_of("q", "a", per_batch=2) == (Topic("q", options={"maxFilesPerTrigger": "2"}), Topic("a", options={"maxFilesPerTrigger": "2"}))
    question, _ = topics_of("q", "a", "host:9092", 500)
    assert question.fmt == "kafka" and question.options["maxOffsetsPerTrigger"] == "500"


def test_live_system_equals_a_refresh_over_the_change_feeds(spark, data_dir, scratch):
    """Polls that land in two runs; the latest layers then hold the last change of each key."""
    folder = os.path.join(data_dir, "sf0.001")
    job, live = Job(spark, folder), os.path.join(scratch, "live")
    for name in ("questions_raw", "answers_raw", "lexicon"):
        job.read(name).write.parquet(os.path.join(live, f"{name}.parquet"))
    posts = land_in_chunks(job.post_polls().withColumn("_t", F.unix_micros("polled_at")), "_t", 2, scratch + "/p")
    comments = land_in_chunks(job.comment_polls().withColumn("_t", F.unix_micros("fetched_at")), "_t", 2, scratch + "/c")
    for half in (slice(0, 1), slice(1, 2), slice(0, 0)):
        copy_parts(posts[half], os.path.join(live, "post_polls.parquet"))
        copy_parts(comments[half], os.path.join(live, "comment_polls.parquet"))
        got = feeds.run_live_system(spark, live, os.path.join(scratch, "out"))

    last = {}
    for r in changes.post_change_feed(job.posts()).orderBy("poll_id").collect():
        last[r["id"]] = (r["text"], r["votes"], r["datetime"])
    rows = {r["id"]: r for r in got.collect()}
    history = {r["id"] for r in job.questions().select("id").collect()}
    assert rows.keys() == history | last.keys() and last
    assert all((rows[i]["text"], rows[i]["votes"], rows[i]["datetime"]) == v for i, v in last.items())
    answers = {(r["q_id"], r["answer_id"]) for r in changes.comment_change_feed(job.comments()).collect()}
    counted = sum(r["total_answers"] for i, r in rows.items() if i in last)
    assert counted == sum(q in last for q, _ in answers) > 0
