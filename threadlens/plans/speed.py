"""Speed-layer jobs: decode the topics, quarantine bad messages, fold into latest tables.

``run_speed_layer`` is the streaming application (one streaming query per topic). The
query functions run it over an input folder's topic tables with ``availableNow`` and
return the folded tables; state and checkpoints live under the job's output folder, so
a second call resumes from the checkpoints and processes only new messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import tables
from threadlens.operators.sentiment import load_lexicon
from threadlens.plans.job import LAYERS_SQL, Job
from threadlens.sources import topics as topic_decoding
from threadlens.streaming import speed_layer
from threadlens.streaming.speed_layer import ANSWERS, QUESTIONS, Layer
from threadlens.streaming.topics import read_topic


@dataclass(frozen=True)
class Topic:
    """Where a topic is read from: a Kafka topic name or a folder/file of landed messages."""

    location: str
    fmt: str = "parquet"
    options: dict | None = None


def topics_of(questions: str, answers: str, brokers: str | None = None, per_batch: int | None = None) -> tuple[Topic, Topic]:
    """Both topics, landed or at a broker, with at most ``per_batch`` files or messages at a time."""
    limit = {} if per_batch is None else {"maxOffsetsPerTrigger" if brokers else "maxFilesPerTrigger": str(per_batch)}
    if brokers:
        options = {"kafka.bootstrap.servers": brokers, "startingOffsets": "earliest", **limit}
        return Topic(questions, "kafka", options), Topic(answers, "kafka", options)
    return Topic(questions, options=limit), Topic(answers, options=limit)


def run_speed_layer(
    spark: SparkSession,
    question_topic: Topic,
    answer_topic: Topic,
    lexicon,
    output: str,
    trigger: dict | None = None,
    layers: tuple[Layer, ...] = (QUESTIONS, ANSWERS),
) -> list:
    """Start one streaming query per topic folding it into its latest table.

    Tables: ``<output>/latest_questions``, ``<output>/latest_answers``; quarantined
    messages: ``<output>/quarantine_<kind>``; checkpoints: ``<output>/checkpoints/<kind>``.
    The latest tables exist (empty) from the first run. ``lexicon`` is a (term, valence)
    DataFrame. Returns the started queries.
    """
    lexicon_map = load_lexicon(lexicon)
    started = []
    for layer in layers:
        tables.create_log_if_missing(spark, latest_table(output, layer), speed_layer.log_schema(layer))
        topic = question_topic if layer is QUESTIONS else answer_topic
        messages = read_topic(spark, topic.location, topic.fmt, topic.options)
        started.append(
            speed_layer.start(
                messages,
                layer,
                lexicon_map,
                table=latest_table(output, layer),
                quarantine=f"{output}/quarantine_{layer.kind}",
                checkpoint=f"{output}/checkpoints/{layer.kind}",
                trigger=trigger,
            )
        )
    return started


def latest_table(output: str, layer: Layer) -> str:
    return f"{output}/latest_{layer.kind}s"


def _run_available(spark: SparkSession, folder: str, name: str, layers: tuple[Layer, ...]) -> str:
    """Run the speed layer over the folder's topic tables until they are consumed; each
    named query keeps its own tables and checkpoints under ``<job output>/<name>``."""
    job = Job(spark, folder)
    output = f"{job.output}/{name}"
    queries = run_speed_layer(
        spark,
        Topic(job.input_path("question_events")),
        Topic(job.input_path("answer_events")),
        job.lexicon_table(),
        output,
        trigger={"availableNow": True},
        layers=layers,
    )
    for q in queries:
        q.awaitTermination()
    return output


def question_speed_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Latest question per id folded from the question topic by a streaming query."""
    output = _run_available(spark, folder, "speed_questions", (QUESTIONS,))
    return speed_layer.read_latest(spark, latest_table(output, QUESTIONS), QUESTIONS)


def answer_speed_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Latest answer per (q_id, answer_id) folded from the answer topic."""
    output = _run_available(spark, folder, "speed_answers", (ANSWERS,))
    return speed_layer.read_latest(spark, latest_table(output, ANSWERS), ANSWERS)


def speed_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics folded by two concurrent streaming queries; returns latest questions."""
    output = _run_available(spark, folder, "speed", (QUESTIONS, ANSWERS))
    return speed_layer.read_latest(spark, latest_table(output, QUESTIONS), QUESTIONS)


def dropped_counts(spark: SparkSession, output: str) -> DataFrame:
    """Messages the speed layer under ``output`` dropped, counted per topic and reason."""
    parts = [
        spark.read.parquet(f"{output}/quarantine_{layer.kind}/log")
        for layer in (QUESTIONS, ANSWERS)
        if tables.exists(spark, f"{output}/quarantine_{layer.kind}/log")
    ]
    if not parts:
        return spark.createDataFrame([], "topic string, reason string, messages bigint")
    logged = parts[0]
    for p in parts[1:]:
        logged = logged.unionByName(p)
    # (topic, partition, offset) identifies a message; counting distinct ones keeps the
    # count right even if a crash left one batch's quarantine rows written twice.
    return logged.groupBy("topic", "reason").agg(F.count_distinct("partition", "offset").alias("messages"))


def decode_question_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every question-topic message decoded with the declared schema."""
    messages = Job(spark, folder).question_events().drop("arrived_at")
    return topic_decoding.decode_question_events(messages)


def decode_answer_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer-topic message decoded with the declared schema."""
    messages = Job(spark, folder).answer_events().drop("arrived_at")
    return topic_decoding.decode_answer_events(messages)


def bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the speed layers drop, with the reason; written with the raw value to a
    quarantine table."""
    job = Job(spark, folder)
    both = speed_layer.quarantined(job.question_events(), QUESTIONS).unionByName(
        speed_layer.quarantined(job.answer_events(), ANSWERS)
    )
    written = tables.replace_table(both, job.table_path("quarantine"))
    return written.select("topic", "partition", "offset", "reason")


def question_batches_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record per id inside each 300-second arrival batch of the question topic."""
    return Job(spark, folder).question_batches_latest()


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the queries above.

DECODE_QUESTION_EVENTS_SQL = LAYERS_SQL + """
SELECT "partition", "offset", id, text, votes, "timestamp", datetime, is_update FROM q_decoded
"""
DECODE_ANSWER_EVENTS_SQL = LAYERS_SQL + """
SELECT "partition", "offset", answer_id, q_id, text, votes, is_update FROM a_decoded
"""
BAD_MESSAGES_SQL = LAYERS_SQL + """
SELECT * FROM (
  SELECT 'question' AS topic, "partition", "offset",
    CASE WHEN NOT is_object THEN 'undecodable' WHEN id IS NULL THEN 'missing_key'
         WHEN text IS NULL THEN 'missing_text' END AS reason
  FROM q_decoded
  UNION ALL
  SELECT 'answer' AS topic, "partition", "offset",
    CASE WHEN NOT is_object THEN 'undecodable' WHEN q_id IS NULL OR answer_id IS NULL THEN 'missing_key'
         WHEN text IS NULL THEN 'missing_text' END AS reason
  FROM a_decoded)
WHERE reason IS NOT NULL
"""
QUESTION_SPEED_LAYER_SQL = LAYERS_SQL + "SELECT * FROM latest_questions"
ANSWER_SPEED_LAYER_SQL = LAYERS_SQL + "SELECT * FROM latest_answers"
QUESTION_BATCHES_LATEST_SQL = LAYERS_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 300000000) AS BIGINT) * 300000000) AS batch_start,
  id, text, votes, datetime, sentiment_score
FROM q_decoded JOIN text_scores USING (text)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY floor(epoch_us(arrived_at) / 300000000), id
  ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
"""
