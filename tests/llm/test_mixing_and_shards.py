"""Mixing to weights and sharding along the curve."""

from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from threadlens.llm import mixing, sharding


def words(text):
    return len((text or "").encode().split())


def test_targets_fill_up_to_the_caps(spark):
    """One large source and small ones: the excess goes to those that are not full yet."""
    sizes = {"a": 1000, "b": 10, "c": 20, "d": 0, None: 300}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table, mixing.cycled_weights([1, 2, 3]), 3).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    full, left = set(), sum(sizes.values())
    while True:
        level = (left - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in weights if s not in full and level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    want = {s: 3 * sizes[s] if s in full else level * weights[s] for s in sizes}
    assert got == pytest.approx(want)


def plain_mix(sized, targets):
    """``{(doc_id, size): words taken}`` and words per source, by walking through each source's order."""
    taken, totals = {}, {}
    for source, target in targets.items():
        own = [(r["doc_id"], r["size"]) for r in sized if r["source"] == source]
        left, whole = round(target), sum(size for _, size in own)
        epochs = left // whole if whole else 0
        left -= epochs * whole
        for doc_id, size in own:
            more = size if 2 * left > size else 0
            taken[doc_id, size] = epochs * size + (size if left >= size else more if left > 0 else 0)
            left -= size
        totals[source] = sum(taken[key] for key in own)
    return taken, totals


def test_whole_documents_are_taken_up_to_the_budget(spark):
    pick = Random(3)
    rows = [(k, "w " * pick.choice([1, 5, 40, 300, 0]), pick.choice(["a", "a", "a", "b", None]), k) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    sized, cuts = mixing.mix(docs, [1, 2, 3])
    targets = {r["source"]: r["target"] for r in cuts.collect()}
    want, totals = plain_mix(sized.orderBy(mixing.mix_order()).collect(), targets)
    assert all(abs(totals[s] - targets[s]) <= 151 for s in targets)
    texts, got = {r[0]: r[1] for r in rows}, defaultdict(int)
    for r in mixing.mixed_documents(docs, [1, 2, 3]).collect():
        assert r["text"] == texts[r["doc_id"]]
        got[r["doc_id"], words(r["text"])] += words(r["text"])
    assert {k: v for k, v in want.items() if v} == {k: v for k, v in got.items() if v}


def test_mix_of_odd_rows_repeats(spark, odd_docs):
    sized, cuts = mixing.mix(odd_docs, [1, 2, 3])
    assert sorted(r["size"] for r in sized.collect()) == sorted(words(r["text"]) for r in odd_docs.collect())
    taken, budget = defaultdict(int), {r["source"]: round(r["target"]) for r in cuts.collect()}
    longest = defaultdict(int)
    for r in sized.collect():
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    mixed = mixing.mixed_documents(odd_docs, [1, 2, 3])
    assert mixed.columns == odd_docs.columns
    rows = mixed.collect()
    for r in rows:
        taken[r["source"]] += words(r["text"])
        assert r["size"] == "own" and (r["text"] is None or r["n_chars"] == len(r["text"]))
    assert all(abs(taken[s] - budget[s]) <= longest[s] / 2 for s in budget)
    again = mixing.mixed_documents(odd_docs.repartition(6), [1, 2, 3]).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert max(n for (n,) in mixed.where("doc_id = 12").groupBy("doc_id").count().select("count").collect()) <= 3


def test_no_documents(no_docs):
    assert mixing.mixed_documents(no_docs, [1, 2]).count() == 0
    assert sharding.sharded(no_docs, 4).count() == 0


def test_curve_visits_each_cell_once_and_moves_one_step(spark):
    cells = list(product(range(8), repeat=3))
    table = spark.createDataFrame(cells, "x int, y int, z int")
    place = sharding.hilbert_index([F.col("x"), F.col("y"), F.col("z")], 3)
    path = [tuple(r)[:3] for r in table.withColumn("p", place).orderBy("p").collect()]
    assert sorted(r["p"] for r in table.select(place.alias("p")).collect()) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(one, two)) == 1 for one, two in zip(path, path[1:]))


def test_shards_have_equal_counts_and_whole_rows(odd_docs):
    rows = sharding.Runs(odd_docs, 4).rows.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [4, 4, 4, 5]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    written = sharding.sharded(odd_docs, 4)
    assert written.columns == [*odd_docs.columns, "shard"]
    assert sorted(str(r[:-1]) for r in written.collect()) == sorted(str(tuple(r)) for r in odd_docs.collect())
