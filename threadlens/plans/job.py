"""One analytics job over a folder of input tables.

``Job`` names each intermediate result of the batch, speed and serving layers once, as
lazily built DataFrames, so the end-to-end jobs and the single queries share one
definition. Input tables are ``<folder>/<name>.parquet``:

    questions_raw, answers_raw          batch exports (all fields text)
    question_events, answer_events      message topics (partition, offset, arrived_at, value)
    post_polls, comment_polls           landed polls of the forum API
    store_cells                         dump of the serving store
    lexicon                             sentiment lexicon (term, valence)
    modifiers                           words that change a term's strength (term, kind, weight)

Tables the job writes go under ``output`` (default: a folder for this input under the
session's ``spark.checkpoint.dir``), one sub-folder per table, as versioned tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas, tables
from threadlens.functions.sentiment import base_score
from threadlens.operators import layers, ranking, serving, stats
from threadlens.operators.latest import latest_per_key
from threadlens.operators.sentiment import load_lexicon
from threadlens.sources import exports, polls
from threadlens.streaming import speed_layer
from threadlens.streaming.speed_layer import ANSWERS, QUESTIONS

BATCH_SECONDS = ranking.BATCH_SECONDS


def _once(method):
    """Memoize a no-argument intermediate of a job, so a plan that uses it in several
    places refers to one DataFrame (and Spark can reuse its shuffles)."""
    name = method.__name__

    def wrapper(self, *args, **kwargs):
        if args or any(v is not None for v in kwargs.values()):
            return method(self, *args, **kwargs)
        if name not in self._memo:
            self._memo[name] = method(self)
        return self._memo[name]

    wrapper.__name__ = name
    wrapper.__doc__ = method.__doc__
    return wrapper


class Job:
    """The intermediate results of one run over one input folder.

    Inputs are read once per job; intermediates without arguments are built once
    (``_once``) so every plan that uses them refers to the same DataFrame, and Spark can
    reuse their shuffles. ``use_stored_history`` takes the history layers from the tables of
    an earlier batch run, ``store_latest`` writes the latest layers once, and
    ``use_latest_tables`` takes the latest layers from a
    running speed layer instead of the topics.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: str,
        output: str | None = None,
        exports: str = "parquet",
        export_options: dict | None = None,
        partitions: int | None = None,
    ):
        """``partitions`` deals every input out to so many tasks; give it for inputs that
        arrive as a few large row groups. ``exports='csv'`` reads the two batch exports from ``<inputs>/<name>.csv``
        (';'-separated, quoted, with a header; ``export_options`` go to
        ``sources.read_export``, for example ``multi_line=True``)."""
        self.spark = spark
        self.inputs = inputs.rstrip("/")
        self.output = (output or tables.job_root(spark, inputs)).rstrip("/")
        self.exports = exports
        self.export_options = dict(export_options or {})
        self.partitions = partitions
        self._layers: dict[str, DataFrame] = {}
        self._inputs: dict[str, DataFrame] = {}
        self._memo: dict[str, DataFrame] = {}

    def use_latest_tables(self, speed_output: str) -> "Job":
        """Take the latest layers from the tables a running speed layer keeps under
        ``speed_output`` instead of folding the topics again."""
        self._layers |= {
            "latest_questions": speed_layer.read_latest(
                self.spark, f"{speed_output}/latest_questions", QUESTIONS
            ),
            "latest_answers": speed_layer.read_latest(self.spark, f"{speed_output}/latest_answers", ANSWERS),
        }
        self._memo.clear()
        return self

    def use_latest(self, questions: DataFrame, answers: DataFrame) -> "Job":
        """Take the latest layers from these tables, which may have more columns."""
        self._layers |= {
            "latest_questions": questions.select(*QUESTIONS.schema.fieldNames()),
            "latest_answers": answers.select(*ANSWERS.schema.fieldNames()),
        }
        self._memo.clear()
        return self

    def use_stored_history(self) -> "Job":
        """Take scored questions and answers and their statistics from the tables a batch
        run left under ``output``; they are written first if there are none yet."""
        names = ("questions_scored", "answers_scored", "question_stats")
        if any(tables.current_version(self.spark, self.table_path(n)) is None for n in names):
            scored = self.publish_all(
                {"questions_scored": (self.scored_questions(), None), "answers_scored": (self.scored_answers(), None)}
            )
            self.publish(stats.question_stats(scored["questions_scored"], scored["answers_scored"]), "question_stats")
        self._layers |= {n: tables.read_table(self.spark, self.table_path(n)) for n in names}
        self._memo.clear()  # later steps build on the stored tables
        return self

    def store_latest(self) -> "Job":
        """Write the latest layers once and read every later step from the written tables."""
        self._layers |= self.publish_all(
            {
                "latest_questions": (self.latest_questions(), None),
                "latest_answers": (self.latest_answers(), None),
            }
        )
        self._memo.clear()
        return self

    # ------------------------------------------------------------------ locations

    def input_path(self, name: str) -> str:
        return f"{self.inputs}/{name}.parquet"

    def table_path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.partitions) if self.partitions else df

    def read(self, name: str, schema=None) -> DataFrame:
        """An input table, read once per job."""
        if name not in self._inputs:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            df = reader.parquet(self.input_path(name))
            self._inputs[name] = self._dealt(df)
        return self._inputs[name]

    def publish(self, df: DataFrame, name: str, cluster_by: str | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name``; return the written rows.

        Keyed serving tables are sorted by their key (``cluster_by``) for point reads."""
        return tables.replace_table(df, self.table_path(name), cluster_by)

    def publish_all(self, outputs: dict[str, tuple[DataFrame, str | None]]) -> dict[str, DataFrame]:
        """Write independent tables concurrently: ``{name: (df, cluster_by)}``.

        Spark runs jobs submitted from several driver threads side by side, so the
        writes share the cluster instead of waiting for each other."""
        with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
            futures = {n: pool.submit(self.publish, df, n, key) for n, (df, key) in outputs.items()}
            return {n: f.result() for n, f in futures.items()}

    # ------------------------------------------------------------------ inputs

    def _export(self, name: str, schema) -> DataFrame:
        if self.exports == "parquet":
            return self.read(name, schema)
        if name not in self._inputs:
            path = f"{self.inputs}/{name}.{self.exports}"
            df = exports.read_export(self.spark, path, schema, fmt=self.exports, **self.export_options)
            self._inputs[name] = self._dealt(df)
        return self._inputs[name]

    def questions_raw(self) -> DataFrame:
        return self._export("questions_raw", schemas.QUESTIONS_EXPORT)

    def answers_raw(self) -> DataFrame:
        return self._export("answers_raw", schemas.ANSWERS_EXPORT)

    def question_events(self) -> DataFrame:
        return self.read("question_events", schemas.TOPIC_MESSAGE)

    def answer_events(self) -> DataFrame:
        return self.read("answer_events", schemas.TOPIC_MESSAGE)

    def post_polls(self) -> DataFrame:
        return self.read("post_polls", schemas.POST_POLL)

    def comment_polls(self) -> DataFrame:
        return self.read("comment_polls", schemas.COMMENT_POLL)

    def store_cells(self) -> DataFrame:
        return self.read("store_cells", schemas.STORE_CELL)

    def lexicon_table(self) -> DataFrame:
        return self.read("lexicon", schemas.LEXICON)

    def modifiers_table(self) -> DataFrame:
        return self.read("modifiers", schemas.MODIFIERS)

    @cached_property
    def lexicon(self) -> dict[str, float]:
        """The lexicon as a dict, read once per job."""
        return load_lexicon(self.lexicon_table())

    # ------------------------------------------------------------------ batch layer

    @_once
    def questions(self) -> DataFrame:
        return exports.typed_questions(self.questions_raw())

    @_once
    def answers(self) -> DataFrame:
        return exports.typed_answers(self.answers_raw())

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with ``sentiment_score`` of its ``text`` (lexicon loaded once per job)."""
        return df.withColumn("sentiment_score", base_score(F.col("text"), self.lexicon))

    @_once
    def scored_questions(self, questions: DataFrame | None = None) -> DataFrame:
        if questions is None and "questions_scored" in self._layers:
            return self._layers["questions_scored"]
        q = questions if questions is not None else self.questions()
        return self.score(q).select(*schemas.SCORED_QUESTIONS.fieldNames())

    @_once
    def scored_answers(self, answers: DataFrame | None = None) -> DataFrame:
        if answers is None and "answers_scored" in self._layers:
            return self._layers["answers_scored"]
        a = answers if answers is not None else self.answers()
        return self.score(a).select(*schemas.SCORED_ANSWERS.fieldNames())

    @_once
    def question_stats(self, scored_q: DataFrame | None = None, scored_a: DataFrame | None = None) -> DataFrame:
        if scored_q is None and scored_a is None and "question_stats" in self._layers:
            return self._layers["question_stats"]
        q = scored_q if scored_q is not None else self.scored_questions()
        a = scored_a if scored_a is not None else self.scored_answers()
        return stats.question_stats(q, a)

    @_once
    def trending(self, questions: DataFrame | None = None) -> DataFrame:
        """Trending list of the history layer (loaded or scored questions: same ids and votes)."""
        return ranking.trending(questions if questions is not None else self.scored_questions())

    # ------------------------------------------------------------------ speed layer (batch form)

    @_once
    def latest_questions(self) -> DataFrame:
        """The latest-question layer over the whole question topic."""
        if "latest_questions" in self._layers:
            return self._layers["latest_questions"]
        return speed_layer.latest_messages(self.question_events(), QUESTIONS, self.lexicon)

    @_once
    def latest_answers(self) -> DataFrame:
        if "latest_answers" in self._layers:
            return self._layers["latest_answers"]
        return speed_layer.latest_messages(self.answer_events(), ANSWERS, self.lexicon)

    @_once
    def question_batches_latest(self) -> DataFrame:
        """Latest message per id inside each 300-second arrival batch."""
        kept = speed_layer.kept_messages(self.question_events(), QUESTIONS, self.lexicon)
        batched = kept.withColumn(
            "batch_start",
            F.timestamp_seconds(
                F.floor(F.unix_micros("arrived_at") / F.lit(BATCH_SECONDS * 1_000_000)) * BATCH_SECONDS
            ),
        )
        best = latest_per_key(
            batched,
            ["batch_start", "id"],
            list(speed_layer.ARRIVAL),
            ["text", "votes", "datetime", "sentiment_score"],
        )
        return best.select("batch_start", "id", "text", "votes", "datetime", "sentiment_score")

    # ------------------------------------------------------------------ both layers

    @_once
    def questions_union_all(self) -> DataFrame:
        return layers.unite_questions(self.latest_questions(), self.scored_questions())

    @_once
    def questions_current(self) -> DataFrame:
        return layers.current_questions(self.questions_union_all())

    @_once
    def answers_union_all(self) -> DataFrame:
        return layers.unite_answers(self.latest_answers(), self.scored_answers())

    @_once
    def answers_current(self) -> DataFrame:
        return layers.current_answers(self.answers_union_all())

    @_once
    def history_answers_current(self) -> DataFrame:
        """The answers that were current before the first message of the topics."""
        return layers.current_answers(self.scored_answers().withColumn("layer", F.lit(layers.HISTORY)))

    @_once
    def merged_stats(self) -> DataFrame:
        """Stats table after the refresh merge: latest-layer questions get measures over
        latest-layer answers only, replacing their batch measures."""
        if "question_stats" in self._layers:
            latest = stats.question_stats(self.latest_questions(), self.latest_answers())
            return stats.merge_stats_replace(self._layers["question_stats"], latest)
        return stats.merged_question_stats(
            self.scored_questions(), self.scored_answers(), self.latest_questions(), self.latest_answers()
        )

    @_once
    def recomputed_stats(self) -> DataFrame:
        return stats.question_stats(self.questions_current(), self.answers_current())

    @_once
    def refresh_rows(self, merged: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
        """Questions serving rows after a refresh: current questions with merged stats."""
        m = merged if merged is not None else self.merged_stats()
        c = current if current is not None else self.questions_current()
        return serving.with_stats(c.select("id", *serving.QUESTION_FIELDS), m)

    @_once
    def refreshed_trending(self) -> DataFrame:
        return ranking.refresh_trending(self.trending(), self.latest_questions())

    # ------------------------------------------------------------------ polls

    @_once
    def posts(self) -> DataFrame:
        return polls.flatten_posts(self.post_polls())

    @_once
    def comments(self) -> DataFrame:
        return polls.flatten_comments(self.comment_polls())

    @_once
    def text_scores(self) -> DataFrame:
        texts = self.questions_raw().select("text").unionByName(self.answers_raw().select("text"))
        distinct = texts.where(F.col("text").isNotNull()).distinct()
        return self.score(distinct).select("text", "sentiment_score")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the intermediate tables above, over the input tables as
# views named like the files. Query modules append a final SELECT to ``LAYERS_SQL``.

_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def sql_decimal(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{_NUMBER}', 1), '') AS DOUBLE)"


def sql_whole(col: str) -> str:
    return f"TRY_CAST(trunc({sql_decimal(col)}) AS BIGINT)"


def _sql_member(field: str, types: str, cast: str) -> str:
    return (
        f"CASE WHEN json_type(object_value, '$.{field}') IN ({types}) "
        f"THEN TRY_CAST(json_extract_string(object_value, '$.{field}') AS {cast}) END"
    )


_STRING = "'VARCHAR'"
_INTEGER = "'BIGINT', 'UBIGINT'"
_NUMBERS = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_BOOLEAN = "'BOOLEAN'"

LAYERS_SQL = f"""
WITH
questions AS (
  SELECT id, text, {sql_whole('votes')} AS votes, {sql_decimal('"timestamp"')} AS "timestamp", datetime
  FROM questions_raw WHERE id IS NOT NULL AND text IS NOT NULL),
answers AS (
  SELECT answer_id, q_id, text, {sql_whole('votes')} AS votes
  FROM answers_raw WHERE q_id IS NOT NULL AND text IS NOT NULL),
q_messages AS (
  SELECT *, object_value IS NOT NULL AS is_object FROM (
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      THEN CAST(value AS JSON) END AS object_value
    FROM question_events)),
q_decoded AS (
  SELECT "partition", "offset", arrived_at, value, is_object,
    {_sql_member('id', _STRING, 'VARCHAR')} AS id,
    {_sql_member('text', _STRING, 'VARCHAR')} AS text,
    {_sql_member('votes', _INTEGER, 'BIGINT')} AS votes,
    {_sql_member('timestamp', _NUMBERS, 'DOUBLE')} AS "timestamp",
    TRY_CAST(replace(replace({_sql_member('datetime', _STRING, 'VARCHAR')}, 'T', ' '), 'Z', '') AS TIMESTAMP) AS datetime,
    {_sql_member('is_update', _BOOLEAN, 'BOOLEAN')} AS is_update
  FROM q_messages),
a_messages AS (
  SELECT *, object_value IS NOT NULL AS is_object FROM (
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      THEN CAST(value AS JSON) END AS object_value
    FROM answer_events)),
a_decoded AS (
  SELECT "partition", "offset", arrived_at, value, is_object,
    {_sql_member('answer_id', _STRING, 'VARCHAR')} AS answer_id,
    {_sql_member('q_id', _STRING, 'VARCHAR')} AS q_id,
    {_sql_member('text', _STRING, 'VARCHAR')} AS text,
    {_sql_member('votes', _INTEGER, 'BIGINT')} AS votes,
    {_sql_member('is_update', _BOOLEAN, 'BOOLEAN')} AS is_update
  FROM a_messages),
all_texts AS (
  SELECT text FROM questions_raw WHERE text IS NOT NULL
  UNION SELECT text FROM answers_raw WHERE text IS NOT NULL
  UNION SELECT text FROM q_decoded WHERE text IS NOT NULL
  UNION SELECT text FROM a_decoded WHERE text IS NOT NULL),
text_tokens AS (
  SELECT text, lower(tok) AS term FROM (
    SELECT text, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS tok FROM all_texts)),
text_sums AS (
  SELECT text, sum(valence) AS s FROM text_tokens JOIN lexicon USING (term) GROUP BY text),
text_scores AS (
  SELECT text, CASE WHEN coalesce(s, 0) = 0 THEN 0.0 ELSE s / sqrt(s * s + 15) END AS sentiment_score
  FROM all_texts LEFT JOIN text_sums USING (text)),
questions_scored AS (
  SELECT id, text, votes, datetime, sentiment_score FROM questions JOIN text_scores USING (text)),
answers_scored AS (
  SELECT answer_id, q_id, text, votes, sentiment_score FROM answers JOIN text_scores USING (text)),
latest_questions AS (
  SELECT id, text, votes, datetime, sentiment_score FROM q_decoded JOIN text_scores USING (text)
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1),
latest_answers AS (
  SELECT answer_id, q_id, text, votes, sentiment_score FROM a_decoded JOIN text_scores USING (text)
  WHERE answer_id IS NOT NULL AND q_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY q_id, answer_id ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1),
questions_union_all AS (
  SELECT id, text, votes, strftime(datetime, '%Y-%m-%dT%H:%M:%S.%gZ') AS datetime, sentiment_score, 'latest' AS layer
  FROM latest_questions
  UNION ALL
  SELECT id, text, votes, datetime, sentiment_score, 'history' AS layer FROM questions_scored),
questions_current AS (
  SELECT * FROM questions_union_all
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY layer = 'latest' DESC,
    votes DESC NULLS LAST, text DESC NULLS LAST, datetime DESC NULLS LAST) = 1),
answers_union_all AS (
  SELECT answer_id, q_id, text, votes, sentiment_score, 'latest' AS layer FROM latest_answers
  UNION ALL
  SELECT answer_id, q_id, text, votes, sentiment_score, 'history' AS layer FROM answers_scored),
answers_current AS (
  SELECT q_id || ':' || answer_id AS answer_key, q_id, answer_id, text, votes, sentiment_score, layer
  FROM answers_union_all WHERE answer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY q_id, answer_id ORDER BY layer = 'latest' DESC,
    votes DESC NULLS LAST, text DESC NULLS LAST) = 1),
trending AS (
  SELECT id, votes, row_number() OVER (ORDER BY votes DESC, id) AS rank
  FROM (SELECT id, max(votes) AS votes FROM questions WHERE votes IS NOT NULL GROUP BY id)
  ORDER BY votes DESC, id LIMIT 5),
refreshed_trending AS (
  SELECT id, votes, row_number() OVER (ORDER BY votes DESC, id) AS rank FROM (
    SELECT id, votes FROM latest_questions
    UNION ALL
    SELECT id, votes FROM trending WHERE id NOT IN (SELECT id FROM latest_questions))
  WHERE votes IS NOT NULL ORDER BY votes DESC, id LIMIT 5),
hot_question AS (
  SELECT q_id FROM answers_current GROUP BY q_id ORDER BY count(*) DESC, q_id LIMIT 1)
"""
