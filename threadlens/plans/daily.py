"""The system over time: daily refreshes with a log, and the history of answer statistics.

``refresh_days`` folds the topics' messages of some days into stored latest tables, logs
what each day changed, and brings the serving tables up to date. Its state is the last
message of every question and answer with the day on which the key first came. What a day
changed follows from these days alone. So a run over many days leaves the same log and
tables as one run for each, and repeating a day changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens import tables
from threadlens.operators import running_correlation, running_stats, serving
from threadlens.operators.latest import winner
from threadlens.plans.batch import run_batch_layer
from threadlens.plans.job import Job
from threadlens.plans.refresh import publish_serving, served_tables
from threadlens.streaming.speed_layer import ANSWERS, ARRIVAL, QUESTIONS, Layer, kept_messages

LOG_COUNTS = (
    "questions_new", "questions_updated", "answers_new", "answers_updated",
    "questions_total", "answers_total", "answers_counted",
)
LOG = "day date, " + ", ".join(f"{name} bigint" for name in LOG_COUNTS)


def _day() -> Column:
    """The UTC day of arrival, whatever the session's time zone."""
    return F.expr("date_from_unix_date(cast(floor(unix_micros(arrived_at) / 86400000000) as int))").alias("day")


def _between(events: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """The messages that arrived from ``first`` to ``last``, both included."""
    begin = lambda day: F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    if first is not None:
        events = events.where(F.col("arrived_at") >= begin(first))
    if last is not None:
        events = events.where(F.col("arrived_at") < begin(last + dt.timedelta(days=1)))
    return events


def _folded(job: Job, layer: Layer, kept: DataFrame, history: DataFrame) -> DataFrame:
    """The stored latest table of ``layer`` with the messages ``kept`` (with their ``day``) folded in.

    Beside the last message it holds ``first_day`` and ``in_history``, which says whether
    the history tables have the key."""
    keys, name = list(layer.keys), f"daily_{layer.kind}s"
    fields = [c for c in (*layer.schema.fieldNames(), *ARRIVAL) if c not in keys]
    rows = kept.select(*keys, *fields, F.col("day").alias("first_day"), F.lit(None).cast("boolean").alias("in_history"))
    if tables.current_version(job.spark, job.table_path(name)) is not None:
        rows = rows.unionByName(tables.read_table(job.spark, job.table_path(name)))
    last = rows.groupBy(*keys).agg(
        F.max(winner(ARRIVAL, fields)).alias("_w"), F.min("first_day").alias("first_day"), F.max("in_history").alias("in_history")
    )
    entering = last.where(F.col("in_history").isNull()).select(*keys)
    known = history.select(*keys).join(entering, keys, "left_semi").distinct().withColumn("_known", F.lit(True))
    merged = last.join(known, keys, "left").select(
        *keys, *[F.col("_w")[c].alias(c) for c in fields], "first_day",
        F.coalesce("in_history", "_known", F.lit(False)).alias("in_history"),
    )
    return job.publish(merged, name)


def _day_log(job: Job, days: DataFrame, kept: dict[str, DataFrame], latest: dict[str, DataFrame]) -> DataFrame:
    """The log rows of ``days``."""
    history_answers = job.scored_answers().where(F.col("answer_id").isNotNull())
    start = {
        "questions_total": job.scored_questions().select("id").distinct().count(),
        "answers_total": history_answers.select("q_id", "answer_id").distinct().count(),
        "answers_counted": job.question_stats().agg(F.coalesce(F.sum("total_answers"), F.lit(0))).first()[0],
    }
    parts = []
    for layer in (QUESTIONS, ANSWERS):
        keys, kind = list(layer.keys), f"{layer.kind}s"
        state = latest[kind].select(*keys, "first_day", "in_history")
        new = (F.col("day") == F.col("first_day")) & ~F.col("in_history")
        came = kept[kind].select(*keys, "day").distinct().join(state, keys)
        parts.append(came.groupBy("day").agg(F.count_if(new).alias(f"{kind}_new"), F.count_if(~new).alias(f"{kind}_updated")))
        parts.append(state.where(~F.col("in_history")).groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias(f"{kind}_total")))
    # From its first message on, a question's statistics cover its answers in the topic only.
    asked = latest["questions"].select(F.col("id").alias("q_id"), F.col("first_day").alias("day"))
    replaced = job.question_stats().select(F.col("question_id").alias("q_id"), (-F.col("total_answers")).alias("n")).join(asked, "q_id")
    answered = latest["answers"].groupBy("q_id", "first_day").agg(F.count("sentiment_score").alias("n")).join(asked, "q_id")
    counted = replaced.select("day", "n").unionByName(answered.select(F.greatest("day", "first_day").alias("day"), "n"))
    parts.append(counted.groupBy("day").agg(F.sum("n").alias("answers_counted")))

    together = days.withColumn("_listed", F.lit(True))
    for part in parts:
        together = together.unionByName(part, allowMissingColumns=True)
    by_day = together.groupBy("day").agg(F.max("_listed").alias("_listed"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in LOG_COUNTS])
    so_far = Window.orderBy("day")  # over one row for each day
    totals = {name: (F.sum(name).over(so_far) + F.lit(n)).alias(name) for name, n in start.items()}
    return by_day.select("day", "_listed", *[totals.get(c, F.col(c)) for c in LOG_COUNTS]).where("_listed").drop("_listed")


def refresh_days(
    spark: SparkSession, inputs: str, output: str | None = None, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Refresh the stored tables for the UTC days from ``first`` to ``last``; returns the whole log.

    Starts from the tables of the last batch run under ``output`` and reads no export, and
    of the topics only these days' messages (by default all). Days should be given in order,
    without gaps. The log is keyed by day: a repeated day replaces its row."""
    job = Job(spark, inputs, output).use_stored_history()
    events = {
        "questions": _between(job.question_events(), first, last),
        "answers": _between(job.answer_events(), first, last),
    }
    kept = {f"{layer.kind}s": kept_messages(events[f"{layer.kind}s"], layer, job.lexicon).withColumn("day", _day()) for layer in (QUESTIONS, ANSWERS)}
    latest = {
        "questions": _folded(job, QUESTIONS, kept["questions"], job.scored_questions()),
        "answers": _folded(job, ANSWERS, kept["answers"], job.scored_answers()),
    }
    days = events["questions"].select(_day()).unionByName(events["answers"].select(_day())).distinct()
    log = tables.upsert_table(_day_log(job, days, kept, latest), job.table_path("refresh_log"), "day")
    publish_serving(job.use_latest(latest["questions"], latest["answers"]))
    return log


def daily_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """The system over the whole period: a batch run, then the refreshes of all days, logged."""
    output = served_tables(spark, folder).replace("/served-", "/daily-")
    run_batch_layer(spark, folder, output)
    return refresh_days(spark, folder, output)


def _answer_versions(job: Job) -> DataFrame:
    """The last message of each answer on each day."""
    kept = kept_messages(job.answer_events(), ANSWERS, job.lexicon).withColumn("day", _day())
    last = kept.groupBy("q_id", "answer_id", "day").agg(F.max(winner(ARRIVAL, ["sentiment_score"])).alias("_w"))
    return last.select("q_id", "answer_id", "day", F.col("_w.sentiment_score").alias("sentiment_score"))


def _stats_history(job: Job) -> tuple[DataFrame, DataFrame]:
    """Each question's sums before the first day, and its measures at the end of its days."""
    before = job.history_answers_current()
    start = job.publish(running_stats.sums(before), "answer_sums")
    return start, running_stats.stats_by_day(start, running_stats.changes_by_day(before, _answer_versions(job)))


def stats_history(spark: SparkSession, folder: str) -> DataFrame:
    """Exact answer statistics of every question at the end of each day that brought it news.

    The sums of the answers before the first day are kept as ``answer_sums``; a later day
    needs these, its own messages, and the earlier versions of the answers they change."""
    return _stats_history(Job(spark, folder))[1].withColumnRenamed("q_id", "question_id")


def correlation_history(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation of sentiment with engagement at the end of each day with messages.

    What each day changes in the sums over all points is kept as ``point_changes``; a
    further day needs these and its own changed questions."""
    job = Job(spark, folder)
    start, history = _stats_history(job)
    answers = F.struct(F.col("avg_answer_sentiment").alias("answer_sentiment"), F.col("total_answers").alias("answer_count"))
    question = F.struct("votes", F.col("sentiment_score").alias("question_sentiment"))
    no_day = F.lit(None).cast("date").alias("day")

    kept = kept_messages(job.question_events(), QUESTIONS, job.lexicon).withColumn("day", _day())
    asked = kept.groupBy("id", "day").agg(F.max(winner(ARRIVAL, ["votes", "sentiment_score"])).alias("_w"))
    news = [
        serving.representative_questions(job.scored_questions()).select("id", no_day, question.alias("question")),
        asked.select("id", "day", "_w.votes", "_w.sentiment_score").select("id", "day", question.alias("question")),
        running_stats.with_measures(start).select(F.col("q_id").alias("id"), no_day, answers.alias("answers")),
        history.select(F.col("q_id").alias("id"), "day", answers.alias("answers")),
    ]
    together = news[0]
    for part in news[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    versions = together.groupBy("id", "day").agg(F.max("question").alias("question"), F.max("answers").alias("answers"))
    changes = job.publish(running_correlation.point_changes(versions), "point_changes")
    days = job.question_events().select(_day()).unionByName(job.answer_events().select(_day())).distinct()
    return running_correlation.coefficients_by_day(changes, days)
