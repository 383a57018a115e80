"""Batch-layer jobs and queries over an input folder.

Each query function takes ``(spark, folder)`` where ``folder`` holds the input tables
(see ``threadlens.plans.job``) and returns a DataFrame. Queries that publish a table
write it as a new version under the job's output folder and return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import tables
from threadlens.functions.numbers import decimal_text, whole_number_text
from threadlens.functions.sentiment import with_rules_score
from threadlens.functions.times import epoch_seconds_to_iso, iso_utc, parse_utc_datetime
from threadlens.operators import ranking, serving
from threadlens.operators.sentiment import load_modifiers
from threadlens.plans.job import LAYERS_SQL, Job, sql_decimal, sql_whole


def load_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed questions table: rows with id and text, votes BIGINT, timestamp DOUBLE."""
    job = Job(spark, folder)
    return job.publish(job.questions(), "questions")


def load_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed answers table: rows with q_id and text, votes BIGINT."""
    job = Job(spark, folder)
    return job.publish(job.answers(), "answers")


def parse_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct vote text of both exports with its whole-number reading."""
    job = Job(spark, folder)
    raw = job.questions_raw().select("votes").unionByName(job.answers_raw().select("votes"))
    return raw.distinct().select(F.col("votes").alias("raw"), whole_number_text(F.col("votes")).alias("votes"))


def normalize_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct datetime text of the question export read as a UTC instant."""
    texts = Job(spark, folder).questions_raw().select("datetime").where(F.col("datetime").isNotNull()).distinct()
    parsed = texts.withColumn("ts", parse_utc_datetime(F.col("datetime")))
    return parsed.select("datetime", "ts", iso_utc(F.col("ts")).alias("iso"))


def iso_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct epoch-seconds text of the question export as ISO-8601 UTC text."""
    texts = Job(spark, folder).questions_raw().select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return texts.select("timestamp", epoch_seconds_to_iso(decimal_text(F.col("timestamp"))).alias("datetime"))


def doc_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Base-tier sentiment of every distinct question and answer text."""
    return Job(spark, folder).text_scores()


def sentiment_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules-tier sentiment (boosters, negation, capitals, 'but', punctuation) of every
    distinct question and answer text, next to its base-tier score."""
    job = Job(spark, folder)
    base = job.text_scores().withColumnRenamed("sentiment_score", "base_score")
    return with_rules_score(base, "text", job.lexicon, load_modifiers(job.modifiers_table()), "sentiment_score")


def score_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Scored questions table (id, text, votes, datetime, sentiment_score)."""
    job = Job(spark, folder)
    return job.publish(job.scored_questions(), "questions_scored")


def score_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Scored answers table (answer_id, q_id, text, votes, sentiment_score)."""
    job = Job(spark, folder)
    return job.publish(job.scored_answers(), "answers_scored")


def question_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-question answer sentiment statistics of the batch layer."""
    job = Job(spark, folder)
    return job.publish(job.question_stats(), "question_stats")


def build_questions_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Questions serving table: representative scored row per id plus its stats."""
    job = Job(spark, folder)
    scored_q = job.scored_questions()
    table = serving.build_questions_serving(scored_q, job.question_stats(scored_q))
    return job.publish(table, "questions_serving", cluster_by="id")


def build_answers_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Answers serving table keyed by 'q_id:answer_id'."""
    job = Job(spark, folder)
    return job.publish(serving.build_answers_serving(job.scored_answers()), "answers_serving", cluster_by="answer_key")


def trending_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five questions with the most votes in the history layer."""
    job = Job(spark, folder)
    return job.publish(job.trending(), "trending")


def newest_25(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 newest questions by creation time."""
    return ranking.newest(Job(spark, folder).questions())


def run_batch_layer(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    exports: str = "parquet",
    export_options: dict | None = None,
) -> DataFrame:
    """The whole batch layer as one job.

    Loads both exports, scores them, aggregates per question and publishes the questions,
    answers and trending serving tables. Every table is written once and the next step
    reads the written table, so no step recomputes an earlier one. The serving tables are
    keyed: rows replace those with the same key, and questions that only a refresh has
    brought from the topic stay. Returns the serving rows of the exports' questions.
    Rerunning it leaves the same current tables. ``exports='csv'`` reads the two exports
    from delimited files (see ``Job``).
    """
    job = Job(spark, inputs, output, exports, export_options)
    loaded = job.publish_all({"questions": (job.questions(), None), "answers": (job.answers(), None)})
    scored = job.publish_all(
        {
            "questions_scored": (job.scored_questions(loaded["questions"]), None),
            "answers_scored": (job.scored_answers(loaded["answers"]), None),
        }
    )
    scored_q, scored_a = scored["questions_scored"], scored["answers_scored"]
    stats_table = job.publish(job.question_stats(scored_q, scored_a), "question_stats")
    job.publish(job.trending(loaded["questions"]), "trending")
    tables.upsert_table(serving.build_answers_serving(scored_a), job.table_path("answers_serving"), "answer_key")
    rows = serving.build_questions_serving(scored_q, stats_table)
    served = tables.upsert_table(rows, job.table_path("questions_serving"), "id")
    return served.join(scored_q.select("id"), "id", "left_semi")


def batch_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """``run_batch_layer`` over ``folder`` with the default output location."""
    return run_batch_layer(spark, folder)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the queries above.


LOAD_QUESTIONS_SQL = LAYERS_SQL + "SELECT * FROM questions"
LOAD_ANSWERS_SQL = LAYERS_SQL + "SELECT * FROM answers"
PARSE_VOTES_SQL = (
    f"SELECT DISTINCT votes AS raw, {sql_whole('votes')} AS votes "
    "FROM (SELECT votes FROM questions_raw UNION ALL SELECT votes FROM answers_raw)"
)
_ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"
_SPACED_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
NORMALIZE_DATETIME_SQL = f"""
SELECT datetime, ts, strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS iso FROM (
  SELECT datetime,
    CASE WHEN regexp_matches(datetime, '{_ISO_FORM}') OR regexp_matches(datetime, '{_SPACED_FORM}')
      THEN TRY_CAST(replace(replace(datetime, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM (SELECT DISTINCT datetime FROM questions_raw WHERE datetime IS NOT NULL))
"""
ISO_DATETIME_SQL = f"""
SELECT "timestamp",
  strftime(make_timestamp(CAST(floor(s * 1000) AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS datetime
FROM (SELECT "timestamp", {sql_decimal('"timestamp"')} AS s
      FROM (SELECT DISTINCT "timestamp" FROM questions_raw WHERE "timestamp" IS NOT NULL))
"""
DOC_SENTIMENT_SQL = LAYERS_SQL + """
SELECT text, sentiment_score FROM text_scores
WHERE text IN (SELECT text FROM questions_raw UNION SELECT text FROM answers_raw)
"""
SCORE_QUESTIONS_SQL = LAYERS_SQL + "SELECT * FROM questions_scored"
SCORE_ANSWERS_SQL = LAYERS_SQL + "SELECT * FROM answers_scored"
ANSWERS_SERVING_SQL = LAYERS_SQL + """
SELECT q_id || ':' || answer_id AS answer_key, q_id, answer_id, text, votes, sentiment_score
FROM answers_scored WHERE answer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q_id, answer_id ORDER BY votes DESC NULLS LAST, text DESC NULLS LAST) = 1
"""
TRENDING_TOP5_SQL = LAYERS_SQL + "SELECT * FROM trending"
NEWEST_25_SQL = LAYERS_SQL + """
SELECT id, "timestamp", row_number() OVER (ORDER BY "timestamp" DESC, id) AS rank
FROM (SELECT id, max("timestamp") AS "timestamp" FROM questions WHERE "timestamp" IS NOT NULL GROUP BY id)
ORDER BY "timestamp" DESC, id LIMIT 25
"""
