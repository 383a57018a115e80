"""Vector codes against a plain computation in Python's own integers."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from threadlens.llm import vector_codes as codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows):
    """``{row number: (code, error)}`` and the checksum, by comparing every part with every entry."""
    usable = [k for k, r in enumerate(rows) if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    usable.sort(key=lambda k: (rows[k][0] is None, rows[k][0] or 0, rows[k][1]))
    whole = {k: [math.floor(4096 * np.float64(np.float32(x))) for x in rows[k][1]] for k in usable}
    width = len(rows[usable[0]][1]) // 8
    parts = {k: [v[p * width : (p + 1) * width] for p in range(8)] for k, v in whole.items()}
    books = [[parts[k][p] for k in usable[:16]] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((apart(part, entry), e) for e, entry in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for k in usable:
                own[nearest(parts[k][p], book)[1]].append(parts[k][p])
            books[p] = [[sum(c) // len(mine) for c in zip(*mine)] if mine else entry for mine, entry in zip(own, book)]
    found = {}
    for k in usable:
        best = [nearest(parts[k][p], books[p]) for p in range(8)]
        found[k] = "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return found, sha256(text.encode()).hexdigest()


def vectors(seed, count, width=24, spread=0.05):
    """Clustered vectors with repeats, NULLs and components that are not numbers."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(7)]
    rows = []
    for k in range(count):
        vector = [float(np.float32(c + pick.gauss(0, spread))) for c in pick.choice(centres)]
        rows.append((k * 3 - 20, vector, pick.choice([0, 1, None]), "x"))
    rows[5] = (rows[5][0], None, 1, "x")
    rows[9] = (rows[9][0], [math.nan, *rows[9][1][1:]], 1, "x")
    rows[11] = (rows[11][0], [None, *rows[11][1][1:]], 1, "x")
    rows[12] = (rows[12][0], [-math.inf, *rows[12][1][1:]], 1, "x")
    return rows + [(900_000 + k, list(rows[k][1]), None, "x") for k in range(40, 60)]


@pytest.mark.parametrize("count, spread, change", [(700, 0.05, None), (300, 1.0, None), (40, 0.3, 3e37), (20, 0.1, None)])
def test_codes_equal_a_plain_computation(spark, count, spread, change):
    rows = vectors(count, max(count, 60), spread=spread)
    if change:
        rows[20] = (rows[20][0], [change, *rows[20][1][1:]], 0, "x")
    want, checksum = plain_codes(rows)
    got = {r["vec_id"]: r for r in codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got.keys() == {rows[k][0] for k in want}
    by_label = {}
    for k, (_, error) in want.items():
        by_label[rows[k][2]] = by_label.get(rows[k][2], 0) + error
    for k, (code, error) in want.items():
        row = got[rows[k][0]]
        assert (row["code"], row["error"], row["codebooks_sha256"]) == (code, error if error < 2**63 else None, checksum)
        assert change or row["label_error"] == by_label[rows[k][2]]


def test_whole_nodes_are_assigned_where_clusters_are_clear():
    points = np.array([[c * 1000 + k % 7, k % 5] for c in range(8) for k in range(64)])
    entries = np.array([[c * 1000 + 3, 2] for c in range(8)])
    tree = codes.grow(points, codes.LEAF)
    found = codes.assign(tree, entries)
    assert not len(found.points)
    assert sum(tree.end[found.nodes] - tree.begin[found.nodes]) == len(points)


def test_other_lengths_few_rows_and_none(spark):
    rows = [(1, [0.5] * 10, 1, ""), (2, [0.25] * 10, None, ""), (3, [1.0], None, ""), (None, [0.5] * 10, 1, ""), (2, [0.25] * 10, None, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = codes.vector_codes(table).collect()
    assert len(got) == 5 and [r["code"] is None for r in got if r["vec_id"] == 3] == [True]
    assert all(r["error"] == 0 for r in got if r["vec_id"] != 3)
    assert codes.vector_codes(table.limit(0)).count() == 0
