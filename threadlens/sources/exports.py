"""Batch exports of questions and answers.

The exports are ';'-separated text files with '"' quotes and one header line. Every
field is read as text with a declared schema and typed afterwards, so a dirty value
becomes NULL in its own column instead of failing the read or dropping the row.

Notes on the delimited reader:

* ``escape`` picks the quoting style: a double quote reads doubled quotes inside quoted
  fields, a backslash reads backslash-escaped quotes. One reader handles one style.
* ``multi_line`` is off by default so large files stay splittable across tasks; turn it
  on for exports whose quoted fields hold line breaks.
* A quoted empty field is an empty text and an unquoted one is NULL. By default the
  reader takes both for NULL, so its NULL marker is set to a character that no export holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.functions.numbers import decimal_text, whole_number_text

# Cannot occur in a text file's fields.
NO_TEXT = "\0"


def read_export(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "csv",
    sep: str = ";",
    quote: str = '"',
    escape: str = '"',
    multi_line: bool = False,
    header: bool = True,
) -> DataFrame:
    """Read an export with a declared all-text schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = (
            reader.option("sep", sep)
            .option("quote", quote)
            .option("escape", escape)
            .option("header", header)
            .option("multiLine", multi_line)
            .option("nullValue", NO_TEXT)
            .option("mode", "PERMISSIVE")
        )
        return reader.csv(path)
    return reader.format(fmt).load(path)


def read_questions_export(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_export(spark, path, schemas.QUESTIONS_EXPORT, **options)


def read_answers_export(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_export(spark, path, schemas.ANSWERS_EXPORT, **options)


def typed_questions(raw: DataFrame) -> DataFrame:
    """Questions with id and text, votes as BIGINT and timestamp as DOUBLE.

    Values are otherwise copied unchanged: no trimming, case and repeats kept.
    """
    return raw.where(F.col("id").isNotNull() & F.col("text").isNotNull()).select(
        "id",
        "text",
        whole_number_text(F.col("votes")).alias("votes"),
        decimal_text(F.col("timestamp")).alias("timestamp"),
        "datetime",
    )


def typed_answers(raw: DataFrame) -> DataFrame:
    """Answers with question id and text, votes as BIGINT (truncated toward zero)."""
    return raw.where(F.col("q_id").isNotNull() & F.col("text").isNotNull()).select(
        "answer_id",
        "q_id",
        "text",
        whole_number_text(F.col("votes")).alias("votes"),
    )


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Rename columns 'prefix' + name to name; other columns keep their names.

    Sources that read tables through a SQL gateway often deliver 'table.column' names.
    """
    names = [c[len(prefix):] if c.startswith(prefix) else c for c in df.columns]
    return df.toDF(*names)


def read_gateway_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table read through a SQL gateway over JDBC, with the 'table.' prefix that such
    gateways put on column names removed.

    Give ``partition_column`` with bounds and ``num_partitions`` so the read is split
    into parallel range queries; without them JDBC reads in one task. Reading the
    table's files directly is faster still when they are reachable.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return strip_prefix(reader.load(), table + ".")
