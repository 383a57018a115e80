"""Mixing sources to target weights, with whole documents and repeated epochs.

Every document gets a hash-random key. A source takes its documents in key order until its
budget of words is used up; a budget above the source's size starts the order anew. So a
source's part of the mix is known from its whole epochs and one cut: the document at which
the last epoch ends. That document is taken or left, whichever ends nearer to the budget.

The cut is found by distributed prefix sums. Keys are uniform, so a key's range deals a
source into ordered buckets of about equal size. Sums per bucket show in which one the
budget ends, and only that bucket's rows are sorted. No task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ordering import frozen, with_running_total
from .words import text_of, word_count

#: Rows that a bucket should hold.
BUCKET_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: Column, max_epochs: int) -> DataFrame:
    """Words to take per source.

    ``sizes``: one row per ``source`` (NULL allowed) with its ``source_size``. ``weights``:
    the weight as an expression over ``place``, the source's rank by code point, NULL last.
    The targets share the total size by weight. A target stops at ``max_epochs`` times its
    source's size and the excess is shared by weight among the others until none is above.

    The sources that stop are those with the lowest size per weight. If the i lowest stop,
    the others' level is (total - their caps) / (all weights - their weights). The true
    level is the greatest of these, as fewer or other stops leave it lower.
    """
    ranked = with_running_total(
        sizes.select("source", F.col("source_size").cast("double").alias("source_size")),
        [F.col("source").asc_nulls_last()],
        "place",
    )
    capped = ranked.withColumn("weight", weights.cast("double")).withColumn("cap", F.col("source_size") * max_epochs)
    lowest_first = [(F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last()]
    levels = with_running_total(capped, lowest_first, "caps_before", "cap")
    levels = with_running_total(levels, lowest_first, "weights_before", "weight")
    total = levels.agg(F.sum("source_size").alias("total"), F.sum("weight").alias("all_weights"))
    left = (F.col("total") - F.col("caps_before")) / (F.col("all_weights") - F.col("weights_before"))
    level = levels.crossJoin(F.broadcast(total)).agg(F.max(left).alias("level"))  # one row each
    return levels.crossJoin(F.broadcast(level)).select(
        "source",
        F.col("source_size").cast("long").alias("source_size"),
        F.least(F.col("level") * F.col("weight"), F.col("cap")).alias("target"),
    )


def mix_order(seed: int = 0) -> Column:
    """Where a row with ``doc_id`` and ``size`` stands in its source's random order."""
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 1)
    return F.struct(key.alias("key"), F.col("doc_id").alias("doc_id"), F.col("size").alias("size"))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``epochs``, ``cut`` and ``cut_words`` of each source.

    Documents before ``cut`` in the random order are taken ``epochs`` times and once more.
    The one at ``cut`` is taken once more too if that ends nearer to the target than leaving
    it out: ``cut_words`` is its size or 0. The others get nothing more.
    """
    buckets = max(1, -(-sized.count() // BUCKET_ROWS))
    placed = sized.select("source", "size", mix_order().alias("at")).withColumn(
        "bucket", F.floor(F.col("at.key") / 2.0**63 * buckets)
    )
    budget = F.round("target").cast("long")
    budgets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    ).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .alias("b")
        .join(budgets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .where("start <= rest and rest < start + bucket_size")
        .select(F.col("b.source").alias("source"), "bucket", (F.col("rest") - F.col("start")).alias("left"))
    )
    sorted_rows = Window.partitionBy("p.source").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        placed.alias("p")
        .join(ends.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")) & (F.col("p.bucket") == F.col("e.bucket")))
        .withColumn("words", F.col("left") - F.coalesce(F.sum("size").over(sorted_rows), F.lit(0)))
        .where("words >= 0 and words < size")
        .groupBy(F.col("p.source").alias("source"))
        .agg(F.min(F.struct("at", F.when(F.col("words") * 2 > F.col("size"), F.col("size")).otherwise(0).alias("words"))).alias("cut"))
    )
    return (
        budgets.alias("t")
        .join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select("t.source", "source_size", "target", "epochs", F.col("cut.at").alias("cut"), F.col("cut.words").alias("cut_words"))
    )


def last_epoch_words() -> Column:
    """Words of a row that the last epoch takes, given its source's cut: all or none."""
    at = mix_order()
    return F.when(at < F.col("cut"), F.col("size")).when(at == F.col("cut"), F.col("cut_words")).otherwise(0)


def cycled_weights(weights: list[float]) -> Column:
    """The given weights in turn, by the source's place in code-point order."""
    values = F.array(*[F.lit(float(w)) for w in weights])
    return F.get(values, F.pmod(F.col("place"), F.lit(len(weights))).cast("int"))


def mix(docs: DataFrame, weights: list[float], max_epochs: int = 3) -> tuple[DataFrame, DataFrame]:
    """Word counts of ``docs`` (``doc_id``, ``text``, ``source``) and the cuts that mix them.

    A NULL text has no words. Rows that share id, source and size are taken alike. The same
    rows give the same mix, however they are dealt to tasks.
    """
    sized = frozen(docs.select("doc_id", "source", word_count(text_of("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, frozen(source_cuts(sized, source_targets(sizes, cycled_weights(weights), max_epochs)))


def mixed_documents(docs: DataFrame, weights: list[float], max_epochs: int = 3) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated once per epoch that takes them.

    Documents are taken whole. Texts are not shuffled: each row is decided by its source's cut.
    """
    _, cuts = mix(docs, weights, max_epochs)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(text_of("text")).alias("size"))
    copies = F.col("epochs") + (F.col("last") > 0).cast("long")
    return (
        rows.alias("d")
        .join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .withColumn("last", last_epoch_words())
        .where(copies > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
        .select(*[F.col("doc")[c].alias(c) for c in docs.columns])
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes; sources weigh 1, 2, 3 in turn."""
    sized, cuts = mix(spark.read.parquet(f"{folder}/documents.parquet"), [1, 2, 3])
    taken = F.col("epochs") * F.col("size") + last_epoch_words()
    return (
        sized.alias("d")
        .join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )
