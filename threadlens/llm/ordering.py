"""A total order over a distributed table, without gathering it in one task.

Rows are range-partitioned and sorted, and each row's place follows from its place in
its partition plus the totals of the partitions before it. Only one row per partition is
ever looked at together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.tables import work_root

_ROW = "_ordered_row"
_BLOCK = "_ordered_block"
_IN_BLOCK_BITS = 33  # monotonically_increasing_id: partition above, row in partition below


def frozen(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Cuts the lineage and fixes values that depend on how rows were dealt to partitions;
    a lost executor then costs a re-read, not a re-run with other values.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


#: Rows of a key column that every task may hold; some ten bytes each.
SENT_ROWS = 2_000_000


def sent_if_small(keys: DataFrame) -> DataFrame:
    """``keys`` for a join that keeps or drops rows of a large table by them.

    Up to ``SENT_ROWS`` keys go to every task, so the large table stays where it is; more
    are joined by a shuffle. The result is the same.
    """
    keys = frozen(keys)
    return F.broadcast(keys) if keys.count() <= SENT_ROWS else keys


#: Words of 64 bits in the filter of ``mostly_of``: some 40 MB in every task's memory at most.
FILTER_WORDS = 1 << 20


def mostly_of(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose ``key`` is in ``keys``, and few others.

    To stand before a join that shuffles large rows of which few have a partner. Every task
    gets a table of bits, one set for the hash of each key. Its size is bounded whatever the
    number of keys; beyond some ten million of them more other rows pass, down to no effect.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    word = F.floor(slot / 64)
    bits = keys.where(F.col(key).isNotNull()).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_word", word)
        .join(F.broadcast(bits), "_word")
        .where(F.col("_bits").bitwiseAND(bit) != 0)
        .select(*df.columns)
    )


def with_running_total(df: DataFrame, order: list[Column], name: str, weight: str | None = None) -> DataFrame:
    """``df`` with ``name``: the sum of ``weight`` over all rows before this one in ``order``.

    Without ``weight`` every row weighs 1, which makes ``name`` a gapless row number from
    0. Rows that tie in ``order`` get distinct places in an arbitrary but fixed sequence.
    """
    placed = frozen(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .withColumn(_BLOCK, F.shiftright(_ROW, _IN_BLOCK_BITS))
    )
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    before = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(_BLOCK)
        .agg(total.alias("_block_total"))
        .select(_BLOCK, F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_block_start"))
    )
    if weight is None:
        inside = F.col(_ROW).bitwiseAND(F.lit((1 << _IN_BLOCK_BITS) - 1))
    else:
        rows = Window.partitionBy(_BLOCK).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.withColumn("_inside", F.coalesce(F.sum(weight).over(rows), F.lit(0)))
        inside = F.col("_inside")
    # One row per partition of the range exchange, so broadcasting it is bounded.
    return (
        placed.join(F.broadcast(starts), _BLOCK)
        .withColumn(name, F.col("_block_start") + inside)
        .select(*df.columns, name)
    )
