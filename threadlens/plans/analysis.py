"""Correlation analysis and store-dump queries over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import correlation, serving
from threadlens.plans.job import Job
from threadlens.sources import exports, store


def correlation_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per-question engagement points after a refresh, zero-filled, all-zero dropped."""
    return correlation.points(Job(spark, folder).refresh_rows())


def correlation_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """The three Pearson coefficients over all points, and n."""
    return correlation.pearson_summary(correlation.points(Job(spark, folder).refresh_rows()))


def correlation_display(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation view: the three coefficients over all points to three decimals."""
    return serving.correlation_display(correlation_pearson(spark, folder))


def sample_rows(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """About 1,000 points, each kept independently with probability min(1, 1000 / N),
    N being the number of serving rows (counted)."""
    job = Job(spark, folder)
    # N counts the serving rows: one per distinct id of either layer. Counting the ids
    # alone lets the optimizer drop scoring and statistics from the count.
    population = job.questions_union_all().select("id").distinct()
    return correlation.sample_rows(
        correlation.points(job.refresh_rows()), correlation.sample_fraction(population), seed
    )


def correlation_sample_pearson(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """The served analysis: Pearson coefficients on the random sample."""
    return correlation.pearson_summary(sample_rows(spark, folder, seed))


def cells_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The store dump reassembled to one record per row key."""
    return store.cells_to_rows(Job(spark, folder).store_cells())


def split_answer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Answer row keys of the store dump split into question id and answer id."""
    return store.split_answer_keys(Job(spark, folder).store_cells())


def strip_column_prefix(prefixed: DataFrame, prefix: str) -> DataFrame:
    """Column names without the table prefix a gateway source adds."""
    return exports.strip_prefix(prefixed, prefix)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the queries above.


CELLS_TO_ROWS_SQL = """
WITH kept AS (
  SELECT key, substr("column", instr("column", ':') + 1) AS q, value, written_at
  FROM store_cells WHERE "column" IS NOT NULL AND value IS NOT NULL AND value <> '')
SELECT key,
""" + ",\n".join(
    f"  max_by(value, struct_pack(w := written_at, v := value)) FILTER (WHERE q = '{name}') AS {name}"
    for name in store.QUALIFIERS
) + "\nFROM kept GROUP BY key"
SPLIT_ANSWER_KEY_SQL = """
SELECT DISTINCT key, split_part(key, ':', 1) AS q_id, split_part(key, ':', 2) AS answer_id
FROM store_cells WHERE contains(key, ':')
"""
