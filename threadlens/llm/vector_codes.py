"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Vectors are cut into ``PARTS`` equal parts, and each part position has a codebook of
``ENTRIES`` entries, improved by Lloyd's rounds: assign every part to its nearest entry, then
move each entry to the mean of its parts. All of it is done in whole numbers, so the result
does not depend on how the vectors were dealt out.

A round works on two trees at once, one over a block's parts and one over the entries. Both
are descended together. A pair of nodes is dropped when even its least distance is greater
than the greatest one to some other entry. Where a single entry is left, a whole node goes
to it by its stored sum and count. Only in leaves that stay uncertain are distances of
single parts computed. The trees over the parts are built once and kept for all rounds.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import frozen

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component of 1.0 as a whole number.
ONE = 4096
#: Vectors in a block, and parts in a leaf of its trees.
BLOCK, LEAF = 4096, 16

#: Sums travel as digits of this many bits, so that they are exact at any size.
_DIGIT = 40


def whole_numbers(vectors: list[list[float]]) -> np.ndarray:
    """``floor(ONE * x)`` of each component; Python's own integers where 64 bits would not do."""
    x = np.array(vectors, np.float64)
    if not x.size or np.abs(x).max() < 2**40:
        return np.floor(x * ONE).astype(np.int64)
    return np.array([[int(v) * ONE if abs(v) >= 2**52 else math.floor(v * ONE) for v in row] for row in vectors], object)


def _safe(*values: np.ndarray) -> list[np.ndarray]:
    """The arrays as 64-bit integers if squared distances between their rows fit, else as objects."""
    most = max((int(np.abs(v).max()) for v in values if v.size), default=0)
    width = max(v.shape[-1] for v in values)
    return [v.astype(np.int64 if 4 * width * most * most < 2**63 else object) for v in values]


@dataclass
class Tree:
    """Points in an order where every node is a run. Node k has the children 2k+1 and 2k+2."""

    order: np.ndarray
    points: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    inner: int

    def leaf(self, nodes: np.ndarray) -> np.ndarray:
        return nodes >= self.inner


def grow(points: np.ndarray, leaf: int) -> Tree:
    """Halves the points at the median of their widest component until ``leaf`` or fewer are left."""
    depth = max(0, math.ceil(math.log2(max(1, len(points)) / leaf)))
    order, runs = np.arange(len(points)), [(0, len(points))]
    for k in range(2**depth - 1):
        begin, end = runs[k]
        own = points[order[begin:end]]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order[begin:end] = order[begin:end][np.argsort(own[:, widest], kind="stable")]
        middle = (begin + end) // 2
        runs += [(begin, middle), (middle, end)]
    points = points[order]
    boxes = [points[a:b] for a, b in runs]
    begin, end = np.array(runs).T
    low, high, total = (np.array([f(x, axis=0) for x in boxes]) for f in (np.min, np.max, np.sum))
    return Tree(order, points, begin, end, low, high, total, 2**depth - 1)


def _descended(tree: Tree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's children, or a leaf itself, and where in ``nodes`` they come from."""
    inner = np.flatnonzero(~tree.leaf(nodes))
    leaves = np.flatnonzero(tree.leaf(nodes))
    children = np.concatenate([2 * nodes[inner] + 1, 2 * nodes[inner] + 2, nodes[leaves]])
    return children, np.concatenate([inner, inner, leaves])


@dataclass
class Assignment:
    """Nodes that went to an entry as a whole, and single points (places in the tree) that did not."""

    nodes: np.ndarray
    node_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


def assign(tree: Tree, entries: np.ndarray) -> Assignment:
    """The nearest entry of every point of ``tree``; of equally near ones the first."""
    other = grow(entries, 1)
    a = b = np.zeros(1, np.int64)
    whole, uncertain = [], []
    while len(a):
        apart = np.maximum(np.maximum(tree.low[a] - other.high[b], other.low[b] - tree.high[a]), 0)
        across = np.maximum(tree.high[a] - other.low[b], other.high[b] - tree.low[a])
        least, most = (apart * apart).sum(axis=1), (across * across).sum(axis=1)
        order = np.argsort(a, kind="stable")
        a, b, least, most = a[order], b[order], least[order], most[order]
        first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        bound = np.repeat(np.minimum.reduceat(most, first), np.diff(first, append=len(a)))
        a, b = a[least <= bound], b[least <= bound]

        first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        sizes = np.diff(first, append=len(a))
        single = np.repeat(sizes == 1, sizes) & other.leaf(b)
        last = tree.leaf(a) & np.repeat(np.logical_and.reduceat(other.leaf(b), first), sizes) & ~single
        whole.append((a[single], other.order[other.begin[b[single]]]))
        uncertain.append((a[last], other.order[other.begin[b[last]]]))
        a, b = a[~single & ~last], b[~single & ~last]
        a, source = _descended(tree, a)
        b, source = _descended(other, b[source])
        a = a[source]
    nodes, node_entries = map(np.concatenate, zip(*whole))
    return Assignment(nodes, node_entries, *_nearest(tree, entries, *map(np.concatenate, zip(*uncertain))))


def _nearest(tree: Tree, entries: np.ndarray, leaves: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of the leaves and the nearest of each one's candidates."""
    sizes = tree.end[leaves] - tree.begin[leaves]
    points = np.arange(sizes.sum()) + np.repeat(tree.begin[leaves] - np.cumsum(sizes) + sizes, sizes)
    candidates = np.repeat(candidates, sizes)
    apart = tree.points[points] - entries[candidates]
    distance = (apart * apart).sum(axis=1)
    own, places = np.unique(points, return_inverse=True)
    table = np.full((len(own), len(entries)), distance.max() + 1 if len(distance) else 0, distance.dtype)
    table[places, candidates] = distance
    return own, table.argmin(axis=1)


# ------------------------------------------------------------------ Spark


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors: their other columns, and a tree for each part position."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(begin, BLOCK)
            vectors = whole_numbers([v + [0.0] * (width - len(v)) for v in rows.column("vector").to_pylist()])
            trees = [grow(part, LEAF) for part in np.split(vectors, PARTS, axis=1)]
            carried = pa.concat_arrays([rows.column("carried")])  # a copy of the slice alone
            yield pa.record_batch(
                {
                    "carried": pa.ListArray.from_arrays(pa.array([0, len(carried)], pa.int32()), carried),
                    "trees": pa.array([pickle.dumps(trees)], pa.binary()),
                }
            )


def _trees(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[tuple[pa.Array, list[tuple[Tree, np.ndarray]]]]:
    """Each block's carried rows, and its trees with their codebooks."""
    for batch in batches:
        for k in range(batch.num_rows):
            pairs = []
            for tree, entries in zip(pickle.loads(batch.column("trees")[k].as_py()), codebooks):
                tree.points, tree.low, tree.high, entries = _safe(tree.points, tree.low, tree.high, entries)
                pairs.append((tree, entries))
            yield batch.column("carried")[k].values, pairs


def _totals(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sums of the parts of each entry, with their count as one more component, in digits."""
    shape = codebooks[0].shape
    sums = np.zeros((PARTS, shape[0], shape[1] + 1), object)
    for _, pairs in _trees(batches, codebooks):
        for part, (tree, entries) in enumerate(pairs):
            found = assign(tree, entries)
            own = np.zeros((shape[0], shape[1] + 1), tree.total.dtype)
            np.add.at(own[:, :-1], found.node_entries, tree.total[found.nodes])
            np.add.at(own[:, -1], found.node_entries, tree.end[found.nodes] - tree.begin[found.nodes])
            np.add.at(own[:, :-1], found.point_entries, tree.points[found.points])
            np.add.at(own[:, -1], found.point_entries, 1)
            sums[part] += own.astype(object)
    cells, digits, values = [], [], []
    for cell, value in enumerate(sums.ravel()):
        digit = 0
        while value:
            low = -1 if value == -1 else value & ((1 << _DIGIT) - 1)
            cells.append(cell)
            digits.append(digit)
            values.append(low)
            value, digit = (value - low) >> _DIGIT, digit + 1
    yield pa.record_batch({"cell": pa.array(cells, pa.int32()), "digit": pa.array(digits, pa.int32()), "value": pa.array(values, pa.int64())})


def _improved(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round; an entry without parts stays as it is."""
    shape = codebooks[0].shape
    sums = np.zeros(PARTS * shape[0] * (shape[1] + 1), object)
    totals = blocks.mapInArrow(partial(_totals, codebooks=codebooks), "cell int, digit int, value bigint")
    # A row for each component of each entry and digit, whatever the number of vectors.
    for cell, digit, value in totals.groupBy("cell", "digit").agg(F.sum("value")).collect():
        sums[cell] += value << (_DIGIT * digit)
    sums = sums.reshape(PARTS, shape[0], -1)
    means = [[[s // row[-1] for s in row[:-1]] if row[-1] else list(old) for row, old in zip(own, book)] for own, book in zip(sums, codebooks)]
    return [np.array(book, object).reshape(shape) for book in means]


def _codes(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for carried, pairs in _trees(batches, codebooks):
        codes, errors = np.zeros((len(carried), PARTS), np.uint8), np.zeros(len(carried), object)
        for part, (tree, entries) in enumerate(pairs):
            found, own = assign(tree, entries), np.zeros(len(carried), np.uint8)
            for node, entry in zip(found.nodes, found.node_entries):
                own[tree.begin[node] : tree.end[node]] = entry
            own[found.points] = found.point_entries
            codes[tree.order, part] = own
            apart = tree.points - entries[own]
            errors[tree.order] += (apart * apart).sum(axis=1).astype(object)
        yield pa.record_batch(
            {
                "carried": carried,
                "code": pa.array([bytes(code).hex() for code in codes]),
                "error": pa.array([e if e < 2**63 else None for e in errors], pa.int64()),
            }
        )


def vector_codes(vectors: DataFrame) -> DataFrame:
    """``code`` and ``error`` of every vector, and a checksum of the codebooks.

    ``vectors``: ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns are
    ignored. Rows whose vector is NULL or has NULL, infinite or NaN components are left out.
    The codebooks begin with the vectors of the ``ENTRIES`` smallest ids (a NULL id is the
    greatest), or of all if there are fewer; repeated rows count each. All vectors should be as long as the first of them: others get
    a NULL code and error. Zeros fill a length up to a multiple of ``PARTS``. An error beyond
    64 bits is NULL. ``label_error`` adds up the errors of a label; NULL is a label of its own.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & usable)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding", "label").limit(ENTRIES).collect()
    length = len(first[0]["embedding"]) if first else 0
    width = PARTS * max(1, -(-length // PARTS))
    begin = [list(r["embedding"]) + [0.0] * (width - length) for r in first if len(r["embedding"]) == length]
    codebooks = np.split(whole_numbers(begin).reshape(-1, width).astype(object), PARTS, axis=1)

    alike = F.size("embedding") == length
    row = kept.select(F.struct("vec_id", "label").alias("carried")).schema["carried"].dataType.simpleString()
    blocks = frozen(
        kept.where(alike)
        .select(F.struct("vec_id", "label").alias("carried"), F.col("embedding").cast("array<double>").alias("vector"))
        .mapInArrow(partial(_blocks, width=width), f"carried array<{row}>, trees binary")
    )
    for _ in range(ROUNDS if first else 0):
        codebooks = _improved(blocks, codebooks)
    text = ",".join(str(x) for book in codebooks for entry in book for x in entry)

    coded = blocks.mapInArrow(partial(_codes, codebooks=codebooks), f"carried {row}, code string, error bigint")
    coded = frozen(
        coded.select("carried.*", "code", "error").unionByName(kept.where(~alike).select("vec_id", "label"), allowMissingColumns=True)
    )
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(sha256(text.encode()).hexdigest()).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its error, and the error of all embeddings with its label."""
    return vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
