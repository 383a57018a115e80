"""Prepares a training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps. ``run``
writes every stage's result as Parquet and gives it to the next one. All stages but the
last return the columns of their input; the last adds ``shard``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import decontamination, jaccard_join, mixing, quality, sharding
from threadlens.llm.ordering import sent_if_small
from threadlens.tables import work_root

SHARDS = 8


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but those with an id in ``ids``; rows without an id stay."""
    return docs.join(sent_if_small(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _without(docs, quality.quality_scores(docs, labels).where("predicted = 0"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.similar_groups(docs, count_links=False)
    return _without(docs, groups.where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, decontamination.contamination(docs, benchmark).where("n_hit > 0"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents by source weight; those of small sources can come up to three times."""
    return mixing.mixed_documents(docs, [1, 2, 3])


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sorts the corpus along a curve through its metadata and cuts it into shards."""
    return sharding.sharded(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixture", mixed),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made from the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
