"""Similarity join of documents on word n-grams, exact at a Jaccard threshold.

A document's set holds its distinct n-grams of words (A-Z in lower case, split at ASCII
white space). Two documents link when their sets' similarity reaches the threshold.

1. Equal sets are one class, and only its first document goes on.
2. N-grams are ordered rare first. Sets that similar share an n-gram among the first few
   of each (the prefix), so documents meet on prefix n-grams only. Counts for the order
   come from all documents, in a table of fixed size: any order is right, a rarer start is
   faster.
3. Pairs must pass the length filter, the positional filter (what can still follow a
   shared n-gram at these positions) and the suffix filter (in how many ranges of hashes one
   set has an odd count and the other an even one: each takes an n-gram that only one of
   them has). What is left is verified on the whole texts.

Each prefix n-gram links its documents to the one whose n-gram comes earliest, which joins most
near copies with a pair per document. Then all pairs left between different components are
found. Large groups of near copies thus cost a few pairs per document, and no link between
components is lost.

To count links, these pairs only say which documents can link at all, and no text is read for
them. Each text is then sent once to its group of such documents, where the sets are compared:
that verifies each pair once and gives components and counts together. Large groups are cut
into blocks, and each pair of blocks is a task of its own. Without counts, the pairs themselves
are verified, so that a very large group costs a few comparisons per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .ordering import frozen, mostly_of

#: Counters for the rare-first order, whatever the size of the corpus.
COUNTERS = 1 << 17
#: Ranges of hashes that the suffix filter compares, a bit for each; a power of two. Sets of
#: more n-grams than that are compared again in at least as many ranges as they have n-grams.
RANGES = 512
#: N-grams in a block of a group, about; two blocks are compared in memory.
BLOCK_NGRAMS = 1 << 20

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def shingle_set(text: bytes | None, ngram: int) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams; of all its words if it has fewer than n."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(ngram, len(words))
    rolled = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        rolled = (rolled + hashes[k : len(words) - n + 1 + k]) * _ODD[0]
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)


def _set_key(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _ODD[1] >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _odd_counts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """A bit for each range of hashes, set where the range holds an odd number of them."""
    odd = np.bincount((hashes % np.uint64(ranges)).astype(np.int64), minlength=ranges) % 2 == 1
    return np.packbits(odd).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch], ngram: int) -> Iterator[pa.RecordBatch]:
    counts, waiting, held = np.zeros(COUNTERS, np.int64), [], 0
    for batch in batches:
        for text in batch.column(0):
            waiting.append(_slots(shingle_set(text.as_py(), ngram)))
            held += len(waiting[-1])
            if held > 4 * COUNTERS:
                counts += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
                waiting, held = [], 0
    if waiting:
        counts += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"slot": pa.array(used, pa.int32()), "seen": pa.array(counts[used], pa.int64())})


def _describe(
    batches: Iterator[pa.RecordBatch], ngram: int, percent: int, seen: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            found = shingle_set(text.as_py(), ngram)
            n = len(found)
            length = n - -(-percent * n // 100) + 1 if n else 0
            rare_first = found[np.argsort(seen[_slots(found)], kind="stable")[:length]]
            fine = _odd_counts(found, 1 << (n - 1).bit_length()) if n > RANGES else ()
            rows.append((n, _set_key(found), _odd_counts(found, RANGES), fine, rare_first.view(np.int64)))
        sizes, keys, odds, fines, prefixes = zip(*rows) if rows else ((), (), (), (), ())
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n": pa.array(sizes, pa.int32()),
                "set_key": pa.array(keys, pa.binary()),
                "odd": pa.array(odds, pa.list_(pa.int64())),
                "fine": pa.array(fines, pa.list_(pa.int64())),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )


def _verify(batches: Iterator[pa.RecordBatch], ngram: int, percent: int) -> Iterator[pa.RecordBatch]:
    last, left = None, None
    for batch in batches:
        keep = []
        for a, one, other in zip(batch.column("a"), batch.column("text_a"), batch.column("text_b")):
            if last is None or a != last:
                last, left = a, shingle_set(one.as_py(), ngram)
            right = shingle_set(other.as_py(), ngram)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``gram``, those with a neighbour of the same one.

    The first and last row of a batch stay in any case, as a neighbour can be elsewhere."""
    for batch in batches:
        gram = batch.column("gram").to_numpy()
        keep = np.ones(len(gram), bool)
        same = gram[1:] == gram[:-1]
        keep[1:-1] = same[1:] | same[:-1]
        yield batch.filter(pa.array(keep))


def _compare(sets: pa.Table, ngram: int, percent: int) -> pa.Table:
    """Links of all sets in one block with each other, or of those in two blocks across.

    A row per set: ``links``, with copies, and ``root``, a set that it is connected with."""
    sets = sets.sort_by("block")
    found = {}
    for row, (key, text) in enumerate(zip(sets.column("set_key"), sets.column("text"))):
        own = shingle_set(text.as_py(), ngram)
        if _set_key(own) == key.as_py():  # an id can have several texts
            found.setdefault(key.as_py(), (row, own))
    sets = sets.take(pa.array([row for row, _ in found.values()], pa.int64()))
    grams = [own for _, own in found.values()]
    block, copies = (sets.column(name).to_numpy() for name in ("block", "copies"))
    sizes = np.array([len(own) for own in grams], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    links, root = np.zeros(len(grams), np.int64), np.arange(len(grams))
    if grams:
        distinct, grams = np.unique(np.concatenate(grams), return_inverse=True)
        held = np.zeros(len(distinct), np.uint8)
        two = sets.column("low")[0] != sets.column("high")[0]
        second = int(np.searchsorted(block, block[0], "right"))
    for k in range(len(root) and (second if two else len(root) - 1)):
        at = second if two else k + 1
        if at == len(root):
            break
        own = grams[starts[k] : ends[k]]
        held[own] = 1
        shared = np.add.reduceat(held[grams[starts[at] :]], starts[at:] - starts[at], dtype=np.int64)
        held[own] = 0
        linked = at + np.flatnonzero(100 * shared >= percent * (sizes[k] + sizes[at:] - shared))
        if len(linked):
            links[k] += copies[linked].sum()
            links[linked] += copies[k]
            joined = np.unique(np.append(root[linked], root[k]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    ids = sets.column("doc_id")
    return pa.table({"a": ids, "b": ids.take(pa.array(root)), "links": pa.array(links, pa.int64())})


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Least intersection that sets of sizes ``n`` and ``m`` need to reach the threshold."""
    return F.ceil((n + m) * percent / F.lit(100 + percent))


def _may_link(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """Length and positional filter for two sets that share an n-gram at their ``at``."""
    n, m = a["n"], b["n"]
    length = F.least(n, m) * 100 >= F.greatest(n, m) * percent
    following = F.least(n - a["at"], m - b["at"])
    return length & (following >= _needed(n, m, percent))


def _close(a: Column, b: Column, n: Column, m: Column, percent: int) -> Column:
    """Suffix filter for two sets with bits ``a`` and ``b`` for their ranges with odd counts."""
    apart = sum(F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(RANGES // 64))
    return apart <= n + m - 2 * _needed(n, m, percent)


def _close_in_detail(a: Column, b: Column, n: Column, m: Column, percent: int) -> Column:
    """The same for the finer ranges of large sets; sets without them pass.

    If one set has twice the ranges of the other, each two of them that make one are added up."""
    words = F.least(F.size(a), F.size(b))

    def at(bits: Column, k: Column) -> Column:
        return F.get(bits, k).bitwiseXOR(F.coalesce(F.get(bits, k + words), F.lit(0).cast("long")))

    apart = F.aggregate(
        F.sequence(F.lit(0), words - 1), F.lit(0), lambda total, k: total + F.bit_count(at(a, k).bitwiseXOR(at(b, k)))
    )
    comparable = (words > 0) & (F.greatest(F.size(a), F.size(b)) <= 2 * words)
    return F.when(comparable, apart <= n + m - 2 * _needed(n, m, percent)).otherwise(True)


def _of(prefix: str) -> dict[str, Column]:
    return {name: F.col(f"{prefix}.{name}") for name in ("id", "n", "at", "component", "odd")}


class _Join:
    """The steps of one join over ``docs`` (``doc_id``, ``text``)."""

    def __init__(self, docs: DataFrame, ngram: int, percent: int):
        self.ngram, self.percent = ngram, percent
        self.id_type = docs.schema["doc_id"].dataType.simpleString()
        self.texts = texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        counts = (
            texts.select("text")
            .mapInArrow(partial(_count, ngram=ngram), "slot int, seen long")
            .groupBy("slot")
            .agg(F.sum("seen").alias("seen"))
            .toArrow()  # at most COUNTERS rows
        )
        seen = np.zeros(COUNTERS, np.int64)
        seen[counts["slot"].to_numpy()] = counts["seen"].to_numpy()
        self.described = frozen(
            texts.mapInArrow(
                partial(_describe, ngram=ngram, percent=percent, seen=seen),
                f"doc_id {self.id_type}, n int, set_key binary, "
                "odd array<long>, fine array<long>, prefix array<long>",
            )
        )
        self.shared = frozen(self._shared_ngrams())

    def _shared_ngrams(self) -> DataFrame:
        """Prefix n-grams that several documents have: ``gram``, ``id``, ``n``, ``at`` of each such row.

        Most n-grams have one document only. One sort over all rows finds the others, and it
        cuts a frequent n-gram into ranges of ids. Of equal sets, the first document stays."""
        filled = self.described.where("n > 0 and doc_id is not null")
        repeated = frozen(
            filled.select(F.col("doc_id").alias("id"), "n", F.posexplode("prefix").alias("at", "gram"))
            .repartitionByRange("gram", "id")
            .sortWithinPartitions("gram")
            .mapInArrow(_repeated, f"id {self.id_type}, n int, at int, gram long")
        )
        firsts = filled.groupBy("set_key").agg(F.min("doc_id").alias("first"))
        copies = filled.select("set_key", "doc_id").join(firsts, "set_key").where("doc_id != first")
        return repeated.join(copies.select(F.col("doc_id").alias("id")).distinct(), "id", "left_anti")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that reach the threshold, by their whole texts."""
        pairs = frozen(pairs)
        ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        ends = mostly_of(self.texts, ids, "doc_id").join(ids, "doc_id", "left_semi")
        with_texts = (
            pairs.join(ends.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(ends.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
        )
        return with_texts.mapInArrow(
            partial(_verify, ngram=self.ngram, percent=self.percent), f"a {self.id_type}, b {self.id_type}"
        )

    def close(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that pass the suffix filter."""
        sets = self.described.select("doc_id", "n", "odd", "fine")
        sizes = F.col("x.n"), F.col("y.n"), self.percent
        near = _close(F.col("x.odd"), F.col("y.odd"), *sizes)
        near &= _close_in_detail(F.col("x.fine"), F.col("y.fine"), *sizes)
        return (
            pairs.join(sets.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(sets.alias("y"), F.col("b") == F.col("y.doc_id"))
            .where(near)
            .select("a", "b")
            .distinct()
        )

    def groups(self, checked: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``id`` and ``component`` of sets connected by pairs that pass the filters and ``checked``."""
        first = {name: F.col(f"first.{name}") for name in ("id", "n", "at")}
        own = {name: F.col(name) for name in ("id", "n", "at")}
        earliest = self.shared.groupBy("gram").agg(F.min(F.struct("at", "id", "n")).alias("first"))
        to_first = frozen(
            self.shared.join(earliest, "gram")
            .where((own["id"] != first["id"]) & _may_link(first, own, self.percent))
            .select(F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b"))
            .distinct()
        )
        near = frozen(checked(self.close(to_first)))
        known = components(near)
        rows = self.shared.join(known, "id", "left").select(
            "gram", "id", "n", "at", F.coalesce("component", "id").alias("component")
        )
        rows = frozen(rows)
        # Of each n-gram, rows of its largest component meet the others only.
        largest = (
            rows.groupBy("gram", "component")
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("gram")
            .agg(F.max(F.struct("rows", "component")).alias("most"), F.count(F.lit(1)).alias("components"))
            .where("components > 1")
            .select("gram", F.col("most.component").alias("largest"))
        )
        odd = self.described.select(F.col("doc_id").alias("id"), "odd")
        open_rows = rows.join(largest, "gram").join(odd, "id")
        others = open_rows.where("component != largest")
        x, y = _of("x"), _of("y")
        once = (y["component"] == F.col("y.largest")) | (x["id"] < y["id"])
        across = (
            others.alias("x")
            .join(open_rows.alias("y"), F.col("x.gram") == F.col("y.gram"))
            .where((x["component"] != y["component"]) & once & _may_link(x, y, self.percent))
            .where(_close(x["odd"], y["odd"], x["n"], y["n"], self.percent))
            .select(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b"))
            .distinct()
            .join(to_first, ["a", "b"], "left_anti")
        )
        return components(near.union(checked(self.close(frozen(across)))))

    def compared(self, classes: DataFrame) -> DataFrame:
        """Every pair of ``classes`` that can link, compared: ``a``, ``b`` it is connected with, ``links`` of ``a``."""
        ngram, percent = self.ngram, self.percent
        members = classes.join(self.groups(lambda pairs: pairs), "id")
        blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).alias("blocks"))
        placed = members.join(blocks, "component").select(
            F.col("id").alias("doc_id"), "set_key", "copies", "component", "blocks",
            F.pmod(F.xxhash64("set_key"), "blocks").alias("block"),
        )
        pairs = F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
            lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
        )
        placed = frozen(placed)
        return (
            mostly_of(self.texts, placed, "doc_id")
            .join(placed, "doc_id")
            .select("doc_id", "component", "block", "set_key", "copies", "text", F.inline(pairs))
            .groupBy("component", "low", "high")
            .applyInArrow(
                lambda sets: _compare(sets, ngram, percent), f"a {self.id_type}, b {self.id_type}, links long"
            )
        )


def similar_groups(docs: DataFrame, ngram: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id reachable over links, ``n_links`` the number of other
    documents that the document itself links with, copies included; without ``count_links``
    that column is left out. A text without words, or a NULL one, has an empty set and links
    with nothing. Rows that share an id count as one document. A row without an id gets the
    component and links of the documents with an equal set, or NULL.
    """
    join = _Join(docs, ngram, percent)
    described = join.described.select("doc_id", "n", "set_key")
    classes = (
        described.where("n > 0")
        .distinct()  # a row per document and set, so a frequent set is reduced in each task
        .groupBy("set_key", "n")
        .agg(F.min("doc_id").alias("id"), F.count("doc_id").alias("copies"))
    )
    columns = ["doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id"]
    empty = described.where("n = 0").withColumn("component_id", F.col("doc_id"))
    if count_links:
        classes = frozen(classes)
        compared = frozen(join.compared(classes))
        found = components(compared.select("a", "b"))
        links = compared.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        others = F.col("copies") + F.coalesce("links", F.lit(0)) - 1
        classes = classes.join(links, "id", "left").withColumn("n_links", F.when(F.col("id").isNotNull(), others))
        columns.append("n_links")
        empty = empty.withColumn("n_links", F.lit(0).cast("long"))
    else:
        found = join.groups(join.verified)
    classes = classes.join(found, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    filled = described.where("n > 0").join(classes.drop("n", "id"), "set_key")
    return filled.select(*columns).union(empty.select(*columns))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike, and their links."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), ngram=3, percent=90)
