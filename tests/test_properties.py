"""Property tests: each example is a batch of generated rows, checked in one Spark job."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadlens.functions.numbers import whole_number_text
from threadlens.operators import latest, stats

FEW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")


def python_whole_number(text):
    if text is None:
        return None
    m = NUMBER.match(text)
    if not m:
        return None
    value = Decimal(m.group(1))
    if value.adjusted() > 20 and value:
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


vote_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE a\t", max_size=8),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(str),
    st.integers(-(10**6), 10**6).map(lambda i: f" {i} "),
)


@FEW
@given(st.lists(vote_texts, min_size=1, max_size=200))
def test_whole_number_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(whole_number_text(F.col("v"))).collect()]
    assert got == [python_whole_number(t) for t in texts]


rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "hot"]),
        st.one_of(st.none(), st.integers(0, 5)),
        st.integers(0, 3),
        st.text(alphabet="xyz", max_size=3),
    ),
    min_size=1,
    max_size=60,
)


@FEW
@given(rows, st.integers(0, 10_000))
def test_latest_per_key_ignores_row_order(spark, data, seed):
    df = spark.createDataFrame(data, "k string, t int, p int, v string")
    shuffled = df.orderBy(F.rand(seed)).repartition(3)
    a = sorted(tuple(r) for r in latest.latest_per_key(df, ["k"], ["t", "p"], ["v"]).collect())
    b = sorted(tuple(r) for r in latest.latest_per_key(shuffled, ["k"], ["t", "p"], ["v"]).collect())
    best = {}
    for k, t, p, v in data:
        key = (t is not None, t if t is not None else 0, p, v)
        if k not in best or key > best[k][0]:
            best[k] = (key, v)
    assert a == b == sorted((k, v) for k, (_, v) in best.items())


@FEW
@given(st.lists(st.tuples(st.sampled_from(["q1", "q2", "hot"]), st.one_of(st.none(), st.floats(-1, 1))), max_size=80))
def test_bucket_counts_cover_the_total(spark, data):
    answers = spark.createDataFrame(data, "q_id string, sentiment_score double")
    ids = spark.createDataFrame([("q1",), ("q2",), ("hot",), ("empty",)], "id string")
    for r in stats.question_stats(ids, answers).collect():
        buckets = sum(r[c] for c in stats.COUNT_COLUMNS if c != "total_answers")
        assert buckets >= r["total_answers"]
        scores = [s for q, s in data if q == r["question_id"] and s is not None]
        assert r["total_answers"] == len(scores)
        if scores:
            assert abs(r["avg_answer_sentiment"] - sum(scores) / len(scores)) < 1e-9
            assert r["sentiment_stddev"] >= 0.0
        else:
            assert r["avg_answer_sentiment"] is None and r["sentiment_stddev"] is None
