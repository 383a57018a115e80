"""Finding benchmark passages in documents: a prefix-filtered containment join.

A benchmark item's windows are its runs of ten consecutive words; an item of fewer words
is one window. A window occurs in a document where all of its shingles (five words) do, one
after the other. As all are necessary, the rarest one suffices to look for it:

1. One pass over the texts keeps the positions whose shingle occurs in the benchmark.
2. Those occurrences are counted, which orders the benchmark's shingles by rarity. Windows
   with a shingle that occurs nowhere are out.
3. Each window is joined through its rarest shingle only, must fit into the document at
   that place, and is verified by comparing its whole run of shingles there.

The benchmark is the stated query set. It is taken in blocks of bounded size, each held
by every task, so texts are never shuffled and any benchmark size works.

Words are runs of digits, letters and non-ASCII characters, compared with A-Z in lower
case. NULL texts, documents' or items', have no words. Items with equal words are found
together. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ordering import frozen
from .words import ascii_lower, text_of, words

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Benchmark shingles searched for in one pass over the documents.
BLOCK_SHINGLES = 50_000

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _shingle(tokens: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(tokens, at + k) for k in range(length)])


def _shingles(tokens: Column, length: int) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.size(tokens) - length), lambda i: _shingle(tokens, i, length)
    )


def phrases(benchmark: DataFrame) -> DataFrame:
    """Distinct word sequences of the items: ``phrase``, ``tokens``, and the ``item_ids`` that have them, as text."""
    tokens = words(ascii_lower(text_of("text")), SEPARATOR)
    return (
        benchmark.select("item_id", tokens.alias("tokens"))
        .where(F.size("tokens") > 0)
        .groupBy("tokens")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .withColumn("phrase", F.xxhash64("tokens"))
    )


def _windows(items: DataFrame, length: int, window: int) -> DataFrame:
    """``phrase``, ``keys`` (the window's shingles in order) and ``words`` in it, a row per window."""
    span = F.least(F.size("tokens"), F.lit(window))
    return items.select("phrase", span.alias("words"), _shingles(F.col("tokens"), length).alias("_all")).select(
        "phrase",
        "words",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("_all") - (F.col("words") - length)),
                lambda i: F.slice("_all", i, F.col("words") - (length - 1)),
            )
        ).alias("keys"),
    )


def _scan(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """``row``, ``n_words``, and the ``places`` and ``keys`` of shingles that the items hold."""
    wanted = [r[0] for r in items.select(F.explode(_shingles(F.col("tokens"), length))).distinct().collect()]
    tokens, none = F.col("tokens"), F.array().cast("array<int>")
    places = F.filter(
        F.sequence(F.lit(0), F.size(tokens) - length), lambda i: _shingle(tokens, i, length).isin(wanted)
    )
    return (
        texts.withColumn("places", F.when(F.size(tokens) >= length, places).otherwise(none) if wanted else none)
        .select(
            "row",
            F.size(tokens).cast("long").alias("n_words"),
            "places",
            F.transform("places", lambda i: _shingle(tokens, i, length)).alias("keys"),
        )
    )


def _found(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of windows: the document's ``row``, ``phrase``, and ``start`` and ``end`` (exclusive)."""
    rarity = scanned.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("seen"))
    rarest = (
        windows.select("phrase", "words", "keys", F.posexplode("keys").alias("offset", "key"))
        .join(rarity, "key", "left")
        .groupBy("phrase", "words", "keys")
        .agg(
            F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "offset", "key")).alias("rarest")
        )
        .where("rarest.seen > 0")
        .select("phrase", "words", F.col("keys").alias("wanted"), "rarest.offset", "rarest.key")
    )
    first = F.col("index") - F.col("offset")
    start = F.get("places", F.col("index")) - F.col("offset")
    fits = (first >= 0) & (start >= 0) & (start + F.col("words") <= F.col("n_words"))
    # Places rise, so a run of equal keys that starts and ends where it should has no gap.
    run = F.slice("keys", first + 1, F.size("wanted"))
    exact = (F.get("places", first) == start) & (
        F.get("places", first + F.size("wanted") - 1) == start + F.size("wanted") - 1
    )
    return (
        scanned.select("row", "n_words", "places", "keys", F.posexplode("keys").alias("index", "key"))
        .join(F.broadcast(rarest), "key")  # at most a block's windows
        .where(fits)
        .where(exact & (run == F.col("wanted")))
        .select("row", "phrase", start.alias("start"), (start + F.col("words")).alias("end"))
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """What each document shares with the benchmark.

    ``docs``: ``doc_id`` and ``text``; ``benchmark``: ``item_id`` and ``text``. Returns a row
    per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the text, which tells rows
    apart that share an id), ``n_words``, ``n_hit`` (words inside any occurring window) and
    ``item_ids``, the sorted ids of the items with such windows.
    """
    items = frozen(phrases(benchmark))
    held = items.agg(
        F.sum(F.size("tokens")).alias("shingles"),
        F.collect_set(F.least(F.size("tokens"), F.lit(SHINGLE_WORDS))).alias("lengths"),
    ).first()
    blocks = max(1, -(-(held["shingles"] or 0) // block_shingles))
    text = text_of("text")
    texts = docs.select(
        F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("row"),
        words(ascii_lower(text), SEPARATOR).alias("tokens"),
    )
    counted, found = None, None
    for length in sorted(held["lengths"]) or [SHINGLE_WORDS]:
        same_length = items.where(F.least(F.size("tokens"), F.lit(SHINGLE_WORDS)) == length)
        for block in range(blocks):
            part = same_length.where(F.pmod("phrase", F.lit(blocks)) == block)
            scanned = frozen(_scan(texts, part, length))
            hits = _found(scanned, _windows(part, length, window))
            found = hits if found is None else found.union(hits)
            counted = counted or scanned.select("row", "n_words")
    in_order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("reached", "start")))
    per_row = (
        found.withColumn("reached", reached)
        .join(F.broadcast(items.select("phrase", "item_ids")), "phrase")
        .groupBy("row")
        .agg(
            F.sum(fresh).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
    )
    return counted.join(per_row, "row", "left").select(
        "row.doc_id",
        "row.text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to a benchmark passage, and the items they come from."""
    found = contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
