"""Uniting the layers and refreshing the serving tables; the dashboard's reads.

Query functions take ``(spark, folder)`` like those of ``threadlens.plans.batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import tables
from threadlens.operators import audit, layers, ranking, serving, stats
from threadlens.plans.batch import run_batch_layer
from threadlens.plans.job import LAYERS_SQL, Job
from threadlens.sources.store import cells_to_rows
from threadlens.streaming import speed_layer
from threadlens.streaming.speed_layer import QUESTIONS


def questions_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Latest and history question layers, row for row, datetime as text."""
    return Job(spark, folder).questions_union_all()


def questions_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current question per id: latest layer, else the representative history row."""
    return Job(spark, folder).questions_current()


def questions_current_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Current questions as a keyed store keeps them: NULL values never overwrite."""
    return layers.current_questions_non_null(Job(spark, folder).questions_union_all())


def answers_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Latest and history answer layers, row for row."""
    return Job(spark, folder).answers_union_all()


def answers_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current answer per (q_id, answer_id); rewrites the answers serving table."""
    job = Job(spark, folder)
    return job.publish(job.answers_current(), "answers_serving", cluster_by="answer_key")


def merge_stats_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Stats table after merging latest-layer measures over the batch measures."""
    job = Job(spark, folder)
    return job.publish(job.merged_stats(), "question_stats_merged")


def merge_stats_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Stats of every current question over the current answers of both layers."""
    return Job(spark, folder).recomputed_stats()


def trending_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Trending list refreshed with the latest layer, each id once with newest votes."""
    job = Job(spark, folder)
    return job.publish(job.refreshed_trending(), "trending")


def trending_refresh_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The literal refresh: first five of (list + latest layer) by votes, duplicates kept."""
    job = Job(spark, folder)
    return ranking.refresh_trending_raw(job.trending(), job.latest_questions())


def trending_refresh_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Trending list after one literal refresh per 300-second arrival batch."""
    job = Job(spark, folder)
    events = job.question_events()
    batch = F.floor(F.unix_micros("arrived_at") / F.lit(ranking.BATCH_SECONDS * 1_000_000))
    kept = speed_layer.kept_messages(events, QUESTIONS, job.lexicon).withColumn("batch", batch)
    versions = (
        kept.groupBy("id", "batch")
        .agg(F.max(F.struct(*speed_layer.ARRIVAL, "votes")).alias("_w"))
        .select("id", "batch", F.col("_w.votes").alias("votes"))
    )
    batches = events.select(batch.alias("batch"))
    return ranking.trending_after_rounds(job.trending(), versions, batches)


def refresh(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    exports: str = "parquet",
    export_options: dict | None = None,
    speed_output: str | None = None,
) -> DataFrame:
    """The periodic refresh as one job, callable by any scheduler.

    Starts from the stored history tables of the last batch run under ``output`` (made once
    if there are none) and reads no export. Only answers of the latest layer are aggregated;
    their statistics are merged into the stored ones. Then the questions serving table, the
    answers serving table and the trending list are rewritten from both layers. The latest
    layers come from the topics, or from a snapshot of a running speed layer's tables under
    ``speed_output``. Returns the questions serving rows.
    """
    job = Job(spark, inputs, output, exports, export_options).use_stored_history()
    if speed_output is not None:
        job.use_latest_tables(speed_output)
    return publish_serving(job.store_latest())


def publish_serving(job: Job) -> DataFrame:
    """Write merged statistics, both serving tables and the trending list from the job's
    stored layers; returns the questions serving rows."""
    merged = job.publish(job.merged_stats(), "question_stats_merged")
    current = job.questions_current()
    written = job.publish_all(
        {
            "questions_serving": (job.refresh_rows(merged, current), "id"),
            "trending": (job.refreshed_trending(), None),
            "answers_serving": (job.answers_current(), "answer_key"),
        }
    )
    return written["questions_serving"]


SOURCES = ("questions_raw", "answers_raw", "question_events", "answer_events", "lexicon", "post_polls", "comment_polls")


def served_tables(spark: SparkSession, folder: str) -> str:
    """Where the refreshed serving tables of an input folder's present content are kept."""
    tag = tables.content_tag(spark, [f"{folder.rstrip('/')}/{name}.parquet" for name in SOURCES])
    return f"{tables.job_root(spark, folder)}/served-{tag}"


def refresh_serving(spark: SparkSession, folder: str) -> DataFrame:
    """``refresh`` over ``folder``: questions serving rows after merging both layers."""
    return refresh(spark, folder, served_tables(spark, folder))


def batch_rerun_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The questions serving table after a batch run, a refresh and another batch run.

    The second run replaces its own questions' rows; those known only from the topic stay."""
    output = served_tables(spark, folder).replace("/served-", "/rerun-")
    run_batch_layer(spark, folder, output)
    refresh(spark, folder, output)
    run_batch_layer(spark, folder, output)
    return tables.read_table(spark, f"{output}/questions_serving")


def _served(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A serving table as the last refresh left it; the first read runs the refresh."""
    output = served_tables(spark, folder)
    if tables.current_version(spark, f"{output}/answers_serving") is None:
        refresh(spark, folder, output)
    return tables.read_table(spark, f"{output}/{name}")


def _chosen(spark: SparkSession, folder: str, question_id: str | None) -> str | None:
    """``question_id``, or else the question with the most current answers (ties: smallest id)."""
    if question_id is not None:
        return question_id
    counts = _served(spark, folder, "answers_serving").groupBy("q_id").count()
    top = counts.orderBy(F.col("count").desc(), F.col("q_id").asc()).first()
    return None if top is None else top["q_id"]


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The old wide-column store against the refreshed serving tables, counted per field.

    Every value that isn't the same is written to ``store_differences`` with its key."""
    job = Job(spark, folder)
    rows = audit.compared(
        cells_to_rows(job.store_cells()),
        _served(spark, folder, "questions_serving"),
        _served(spark, folder, "answers_serving"),
    )
    job.publish(rows.where("outcome != 'same'"), "store_differences")
    return audit.summary(rows)


def trending_details(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshed trending list with each question's serving details."""
    listed = _served(spark, folder, "trending")
    ids = [row["id"] for row in listed.select("id").collect()]  # at most five
    rows = _served(spark, folder, "questions_serving").where(F.col("id").isin(ids))
    return serving.trending_details(listed, rows)


def display_format(spark: SparkSession, folder: str) -> DataFrame:
    """Trending details formatted for display."""
    return serving.display_format(trending_details(spark, folder))


def question_lookup(spark: SparkSession, folder: str, question_id: str | None = None) -> DataFrame:
    """Serving row of one question (default: the question with the most answers)."""
    return serving.lookup(_served(spark, folder, "questions_serving"), _chosen(spark, folder, question_id))


def question_distribution(spark: SparkSession, folder: str, question_id: str | None = None) -> DataFrame:
    """Stats view of one question (default: the question with the most answers)."""
    stored = _served(spark, folder, "question_stats_merged")
    return serving.question_distribution(stored, _chosen(spark, folder, question_id))


def question_answers(spark: SparkSession, folder: str, question_id: str | None = None) -> DataFrame:
    """Current answers of one question (default: the question with the most answers)."""
    return serving.question_answers(_served(spark, folder, "answers_serving"), _chosen(spark, folder, question_id))


def answer_list_display(spark: SparkSession, folder: str, question_id: str | None = None) -> DataFrame:
    """The answer list view of one question (default: the most-answered question)."""
    return serving.answer_list_display(question_answers(spark, folder, question_id))


def distribution_display(spark: SparkSession, folder: str, question_id: str | None = None) -> DataFrame:
    """The per-question stats view with its spread to three decimals."""
    return serving.distribution_display(question_distribution(spark, folder, question_id))


def distribution_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every question's bucket counts as (question_id, name, value) rows."""
    return stats.distribution_long(Job(spark, folder).merged_stats())


def global_bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket counts and total over all current answers."""
    return stats.global_bucket_totals(Job(spark, folder).answers_current())


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the queries above.


QUESTIONS_UNION_ALL_SQL = LAYERS_SQL + "SELECT * FROM questions_union_all"
QUESTIONS_CURRENT_SQL = LAYERS_SQL + "SELECT * FROM questions_current"
QUESTIONS_CURRENT_NON_NULL_SQL = LAYERS_SQL + """
SELECT i.id,
  coalesce(l.text, h.text) AS text, coalesce(l.votes, h.votes) AS votes,
  coalesce(l.datetime, h.datetime) AS datetime, coalesce(l.sentiment_score, h.sentiment_score) AS sentiment_score,
  CASE WHEN l.id IS NOT NULL THEN 'latest' ELSE 'history' END AS layer
FROM (SELECT DISTINCT id FROM questions_union_all) i
LEFT JOIN (SELECT * FROM questions_union_all WHERE layer = 'latest') l ON l.id = i.id
LEFT JOIN (SELECT * FROM questions_union_all WHERE layer = 'history'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC NULLS LAST,
             text DESC NULLS LAST, datetime DESC NULLS LAST) = 1) h ON h.id = i.id
"""
ANSWERS_UNION_ALL_SQL = LAYERS_SQL + "SELECT * FROM answers_union_all"
ANSWERS_CURRENT_SQL = LAYERS_SQL + "SELECT * FROM answers_current"
TRENDING_REFRESH_SQL = LAYERS_SQL + "SELECT * FROM refreshed_trending"
TRENDING_REFRESH_RAW_SQL = LAYERS_SQL + """
SELECT id, votes FROM (SELECT id, votes FROM trending UNION ALL SELECT id, votes FROM latest_questions)
ORDER BY votes DESC NULLS LAST, id LIMIT 5
"""
QUESTION_ANSWERS_SQL = LAYERS_SQL + """
SELECT answer_key, answer_id, text, votes, sentiment_score FROM answers_current
WHERE q_id = (SELECT q_id FROM hot_question)
"""
ANSWER_LIST_DISPLAY_SQL = LAYERS_SQL + """
SELECT answer_key, answer_id, text, votes,
  CASE WHEN sentiment_score IS NULL THEN 'N/A' ELSE printf('%.2f', round(sentiment_score, 2) + 0.0) END AS score_text
FROM answers_current WHERE q_id = (SELECT q_id FROM hot_question)
"""
