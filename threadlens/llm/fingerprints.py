"""One-permutation MinHash fingerprints of documents, with packed low-order bits.

Every five-word shingle of a text is hashed once. The top bits of a hash name its bin and
each bin keeps its least hash. An empty bin borrows from a filled one, which it finds by
its own fixed pseudo-random sequence of bins, so two texts with the same filled bins borrow
alike (optimal densification). Eight low-order bits per bin are stored; as unequal values
agree in those by chance once in 256, the estimate is corrected for that bias.

A text of fewer than five words is one shingle, and so is an empty or NULL one: empty
texts are alike, and unlike any other. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import with_running_total
from .words import text_of, words

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
_VALUE_BITS = 64 - BIN_BITS


def _in_scope(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingle_hashes(tokens: Column) -> Column:
    count = F.greatest(F.size(tokens) - (SHINGLE_WORDS - 1), F.lit(1))
    return F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(SHINGLE_WORDS)]),
    )


def _empty_mark(b: Column) -> Column:
    """The greatest hash of bin ``b``, which stands for an empty bin."""
    return F.shiftleft(b.cast("long") - BINS // 2, _VALUE_BITS) + F.lit((1 << _VALUE_BITS) - 1)


def _donor(bins: Column, b: Column) -> Column:
    """Value of the first filled bin in the pseudo-random sequence that belongs to bin ``b``.

    Start and odd step come from a hash of ``b``, so the sequence visits every bin once.
    The first probes mostly succeed; only then is the whole sequence searched.
    """
    low = lambda h: h.bitwiseAND(F.lit(BINS - 1)).cast("int")
    start, step = low(F.xxhash64(b, F.lit(1))), low(F.xxhash64(b, F.lit(2))).bitwiseOR(F.lit(1))
    probe = lambda t: low(start + step * t)
    filled = lambda j: F.get(bins, j) != _empty_mark(j)
    rest = F.filter(F.transform(F.sequence(F.lit(3), F.lit(BINS - 1)), probe), filled)
    return F.coalesce(
        *[F.when(filled(probe(F.lit(t))), F.get(bins, probe(F.lit(t)))) for t in range(3)],
        F.get(bins, F.get(rest, F.lit(0))),
    )


def fingerprint(text: Column) -> Column:
    """The text's fingerprint as hexadecimal digits, two per bin."""
    marks = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), _empty_mark)
    hashes = _in_scope(words(text), _shingle_hashes)
    ordered = F.sort_array(F.concat(hashes, marks))
    bin_of = lambda h: F.shiftright(h, _VALUE_BITS)
    # With its mark every bin has a value, so the least of each come out aligned by bin.
    least = _in_scope(
        ordered, lambda s: F.filter(s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1))))
    )
    stored = _in_scope(
        least,
        lambda bins: F.transform(
            bins,
            lambda h, b: F.lpad(
                F.hex(F.when(h != _empty_mark(b), h).otherwise(_donor(bins, b)).bitwiseAND(F.lit((1 << STORED_BITS) - 1))),
                2,
                "0",
            ),
        ),
    )
    return F.lower(F.array_join(stored, ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    digits = STORED_BITS // 4
    equal = F.size(
        F.filter(
            F.sequence(F.lit(0), F.lit(BINS - 1)),
            lambda i: F.substr(a, i * digits + 1, F.lit(digits)) == F.substr(b, i * digits + 1, F.lit(digits)),
        )
    )
    chance = 2.0**-STORED_BITS
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))


def next_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``: the next smaller id; after the smallest comes the greatest.

    Only ids are ordered. A NULL id counts as the smallest.
    """
    ids = docs.select("doc_id").distinct()
    numbered = with_running_total(ids, [F.col("doc_id").desc_nulls_last()], "_place")
    count = numbered.agg(F.count(F.lit(1)).alias("_count"))
    placed = numbered.crossJoin(F.broadcast(count))  # one row
    before = placed.select(
        F.col("doc_id").alias("next_id"), F.pmod(F.col("_place") - 1, F.col("_count")).alias("_place")
    )
    return numbered.join(before, "_place").select("doc_id", "next_id")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text has its last third replaced by the beginning of the next document.
    ``docs``: ``doc_id`` and ``text``. Where several rows share an id, each gets a result
    and the greatest of their texts is what the document before them meets.
    """
    text = text_of("text")
    printed = docs.select("doc_id", text.alias("text"), fingerprint(text).alias("fingerprint"))
    order = next_documents(docs)
    followers = printed
    if docs.count() > order.count():
        followers = printed.groupBy("doc_id").agg(F.max(F.struct("text", "fingerprint")).alias("_t")).select("doc_id", "_t.*")
    size = F.char_length("text")
    lengths = docs.groupBy("doc_id").agg(F.max(F.char_length(text)).alias("_longest"))
    heads = (
        order.join(lengths, order["doc_id"].eqNullSafe(lengths["doc_id"]))
        .select(order["doc_id"].alias("_before"), "next_id", "_longest")
        .join(followers, F.col("next_id").eqNullSafe(followers["doc_id"]))
        .select(
            "_before",
            F.left("text", F.floor(F.col("_longest") / 3).cast("int")).alias("_head"),
            F.col("fingerprint").alias("_next"),
        )
    )
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", (F.col("n_chars") - third).cast("int")), F.left("_head", third))
    both = (
        printed.join(heads, printed["doc_id"].eqNullSafe(heads["_before"]))
        .withColumn("n_chars", size.cast("long"))
        .select("doc_id", "n_chars", "fingerprint", "_next", edited.alias("_edited"))
        .withColumn("edited_fingerprint", fingerprint(F.col("_edited")))
    )
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("_edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and its likeness to an edited copy and to its neighbour."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
