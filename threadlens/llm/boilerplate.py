"""Removing lines that many sites share.

How many sites a line appears on decides, not how often it appears. Each line is known by a
hash. HyperLogLog sketches of its sites are built where the rows are and merged by
aggregation, so a line that every page carries costs a few bytes per task. Sketches give
estimates: only lines whose estimate is near the threshold get an exact distinct count.

The document with the smallest id that has a widespread line keeps it. A text that was copied
to many sites, whole or with edits, thus survives once instead of vanishing everywhere.

Lines are compared without blanks around them; empty lines stay. A NULL source is a site of
its own. A NULL text has no lines and stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import frozen
from .words import text_of

#: A line on at least so many sites is boilerplate.
MIN_SITES = 5
#: Registers of a sketch, as a power of two, and the relative error that decides what is near.
SKETCH_BITS = 10
NEAR = 0.12

_BLANK = "[ \\t\\r\\f\\x0B]"


def _line_key(line: Column) -> Column:
    """128 bits that stand for a line; NULL for one without content."""
    content = F.regexp_replace(line, f"^{_BLANK}+|{_BLANK}+$", "")
    return F.when(content != "", F.struct(F.xxhash64(content).alias("h"), F.xxhash64(F.lit(1), content).alias("g")))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``key`` and ``first`` of every line that at least ``min_sites`` distinct values of ``site`` have.

    ``first`` is the smallest ``doc_id`` with the line; NULL if no row with it has an id.
    """
    spread = frozen(
        lines.groupBy("key")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("doc_id").alias("first"))
        .select("key", "first", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= int(min_sites * (1 - NEAR)))
    )
    sure = F.col("sites") > min_sites * (1 + NEAR)
    exact = (
        lines.select("key", "site")
        .join(spread.where(~sure).select("key", "first"), "key")
        .distinct()  # a row per line and site, so a frequent line is reduced in each task
        .groupBy("key", "first")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(sure).select("key", "first").union(exact.select("key", "first"))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with widespread lines taken out of ``text``, but for their first document, and ``n_lines`` and ``n_removed``.

    ``docs``: ``doc_id``, ``text``, ``source`` and any other columns but those two. Rows that
    share id and text are cleaned alike.
    """
    split = F.split(text_of("text"), "\n")
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    lines = frozen(
        docs.select(
            row.alias("_row"),
            F.coalesce("source", F.lit("\0")).alias("site"),
            F.posexplode(F.transform(split, _line_key)).alias("place", "key"),
        ).where("key is not null")
    )
    spread = widespread_lines(lines.select("key", "site", "_row.doc_id"), min_sites)
    repeated = lines.join(spread, "key").where(~F.col("_row.doc_id").eqNullSafe(F.col("first")))
    removed = repeated.groupBy("_row").agg(F.collect_set("place").alias("_removed"))
    kept = F.filter(split, lambda line, i: ~F.array_contains("_removed", i))
    return (
        docs.withColumn("_row", row)
        .join(removed, "_row", "left")
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop("_row", "_removed")
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that five or more sources share and an earlier document keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")
