"""Row numbers, running totals and connected components against plain Python."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from threadlens.llm.components import components
from threadlens.llm.ordering import with_running_total


def test_running_total_over_many_partitions(spark):
    pick = random.Random(5)
    values = [(pick.choice([None, *range(40)]), i, pick.randrange(9)) for i in range(3000)]
    rows = spark.createDataFrame(values, "k int, i int, w int").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("i").asc()]
    got = sorted(with_running_total(with_running_total(rows, order, "number"), order, "before", "w").collect(), key=lambda r: r["number"])
    values.sort(key=lambda v: (v[0] is not None, v[0] or 0, v[1]))
    assert [(r["k"], r["i"], r["w"]) for r in got] == values
    assert [r["number"] for r in got] == list(range(len(values)))
    assert [r["before"] for r in got] == [0, *accumulate(v[2] for v in values)][:-1]


def test_running_total_of_nothing(spark):
    assert with_running_total(spark.createDataFrame([], "k int"), [F.col("k").asc()], "n").count() == 0


def test_components_of_random_links_a_chain_and_a_star(spark):
    pick = random.Random(2)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(140)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(5000, 2000 + i) for i in range(200)]
    links += [(7, 7), (None, 3), (4, None), links[0]]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    got = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(got) == len(parent)
    assert {r["id"]: r["component"] for r in got} == {x: root(x) for x in parent}
