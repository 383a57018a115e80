"""Sharding along a Hilbert curve over several metadata dimensions.

Each dimension is quantised into cells of about equal row counts. Rows are sorted by
their cell's place on the Hilbert curve and cut into runs, so a shard covers a compact
region of all dimensions and its files' minima and maxima let filters on any of them skip
most files.

NULL metadata comes first in its dimension. Within a cell, rows follow the checksum of
their text, so equal texts with equal metadata stay together. An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import frozen, with_running_total
from .words import text_of

#: Bits per dimension: 16 cells each.
BITS = 4
#: Order of rows along the curve; rows of one cell follow the checksum of their text.
CURVE_ORDER = ("place", "text_crc32", "doc_id")


def hilbert_index(axes: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with the given coordinates (0 to 2**bits - 1).

    Skilling's transform. For each bit plane from the top and each axis: where the axis has
    the bit, the first axis inverts its lower bits; elsewhere the two swap theirs. Then the
    axes are Gray-coded and their bits interleaved.
    """
    n = len(axes)
    steps = F.array(
        *[
            F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("axis"))
            for b in range(bits - 1, 0, -1)
            for i in range(n)
        ]
    )

    def undo(point: Column, step: Column) -> Column:
        low = step["bit"] - 1
        own = F.get(point, step["axis"])
        has_bit = own.bitwiseAND(step["bit"]) != 0
        swap = F.when(has_bit, 0).otherwise(F.get(point, F.lit(0)).bitwiseXOR(own).bitwiseAND(low))
        return F.transform(
            point,
            lambda v, k: v.bitwiseXOR(
                F.when(k == 0, F.when(has_bit, low).otherwise(swap)).when(k == step["axis"], swap).otherwise(0)
            ),
        )

    def interleave(point: Column) -> Column:
        coded = [F.get(point, F.lit(0))]
        for k in range(1, n):
            coded.append(coded[-1].bitwiseXOR(F.get(point, F.lit(k))))
        flips = reduce(
            Column.bitwiseXOR,
            [
                F.when(coded[-1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0))
                for b in range(1, bits)
            ],
        )
        place = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for axis in coded:
                place = place * 2 + F.shiftright(axis.bitwiseXOR(flips), b).bitwiseAND(F.lit(1))
        return place

    return F.aggregate(steps, F.array(*[a.cast("long") for a in axes]), undo, interleave)


def quantised(df: DataFrame, column: str, bits: int = BITS) -> Column:
    """The cell (0 to 2**bits - 1) of a value: cells hold about equal row counts of ``df``.

    Equal values share a cell and cells keep the values' order. Distinct values are placed
    by a running total of their counts. Only the first value of each cell reaches the driver.
    """
    counts = frozen(df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.sum("rows")).first()[0] or 1
    placed = with_running_total(counts, [F.col("value").asc_nulls_first()], "before", "rows")
    cell = F.floor(F.col("before") * (1 << bits) / total)
    first = placed.where("value is not null").groupBy(cell.alias("cell")).agg(F.min("value").alias("value"))
    found = F.lit(0)
    for row in first.orderBy("cell").collect():
        found = F.when(F.col(column) >= F.lit(row["value"]), row["cell"]).otherwise(found)
    return found


def metadata(docs: DataFrame) -> DataFrame:
    """What shards are made from: ids, dimensions and the text's checksum, and the whole row as ``doc``.

    ``size``: bytes in UTF-8 plus 1; a NULL text has none.
    """
    text = text_of("text")
    return docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        "source",
        "lang",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )


class Runs:
    """Runs along the curve through the rows of ``docs``, whose counts differ by one at most.

    Only metadata is sorted. ``place`` is an expression over the columns of ``metadata``.
    """

    def __init__(self, docs: DataFrame, shards: int):
        self.shards = shards
        rows = frozen(metadata(docs).drop("doc"))
        self.total = rows.count()
        dimensions = [quantised(rows, column) for column in ("source", "lang", "size")]
        self.place = hilbert_index(dimensions, BITS)
        self.order = [F.col(c).asc_nulls_first() for c in CURVE_ORDER]
        numbered = with_running_total(rows.withColumn("place", self.place), self.order, "number")
        shard = F.expr(f"number * {shards} div {max(1, self.total)}")
        first = F.expr(f"(shard * {self.total} + {shards - 1}) div {shards}")
        self.rows = (
            numbered.withColumn("shard", shard).withColumn("slot", F.col("number") - first).drop("number")
        )

    def shard_of_row(self) -> Column:
        """The shard by comparison with the first row of each run, for rows with a ``place``."""
        types, at, shard = self.rows.schema, F.struct(*CURVE_ORDER), F.lit(0)
        for row in self.rows.where("slot = 0 and shard > 0").collect():  # a row per shard
            first = F.struct(*[F.lit(row[c]).cast(types[c].dataType).alias(c) for c in CURVE_ORDER])
            shard = shard + (at >= first).cast("int")
        return shard


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with their ``shard``, sorted along the curve, so that each file holds a short run.

    Texts move once. Rows that repeat an id and text go to the same shard.
    """
    runs = Runs(docs, shards)
    placed = metadata(docs).withColumn("place", runs.place).withColumn("shard", runs.shard_of_row())
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"]
    return placed.repartitionByRange("shard", *runs.order).sortWithinPartitions("shard", *runs.order).select(*columns, "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard (0 to 7) and slot in it, with equal row counts per shard."""
    return Runs(spark.read.parquet(f"{folder}/documents.parquet"), 8).rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
