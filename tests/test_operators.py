"""Operators on small hand-built tables with odd rows: edges, NULLs, repeats, skew."""

from pyspark.sql import functions as F

from threadlens.operators import changes, correlation, layers, latest, ranking, serving, stats


def rows(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def test_bucket_edges_count_twice(spark):
    scores = [-0.5001, -0.5, -0.05, 0.0, 0.05, 0.5, 0.5001]
    answers = spark.createDataFrame([("q", s) for s in scores], "q_id string, sentiment_score double")
    ids = spark.createDataFrame([("q",)], "id string")
    r = stats.question_stats(ids, answers).first().asDict()
    assert (r["highly_negative_count"], r["negative_count"], r["neutral_count"]) == (1, 2, 3)
    assert (r["positive_count"], r["highly_positive_count"], r["total_answers"]) == (2, 1, 7)


def test_stats_one_answer_no_answers_and_null_scores(spark):
    answers = spark.createDataFrame(
        [("one", 0.3), ("mixed", 0.2), ("mixed", None), ("orphan", 0.9)], "q_id string, sentiment_score double"
    )
    ids = spark.createDataFrame([("one",), ("none",), ("mixed",), ("one",)], "id string")
    got = {r["question_id"]: r.asDict() for r in stats.question_stats(ids, answers).collect()}
    assert set(got) == {"one", "none", "mixed"}
    assert got["one"]["sentiment_stddev"] == 0.0 and got["one"]["total_answers"] == 1
    assert got["none"]["avg_answer_sentiment"] is None and got["none"]["sentiment_stddev"] is None
    assert all(got["none"][c] == 0 for c in stats.COUNT_COLUMNS)
    assert got["mixed"]["total_answers"] == 1 and abs(got["mixed"]["avg_answer_sentiment"] - 0.2) < 1e-12


def test_stats_hot_question_matches_python(spark):
    # A third of all answers on one question.
    data = [("hot", (i % 21 - 10) / 10) for i in range(3000)] + [(f"q{i % 50}", (i % 7 - 3) / 5) for i in range(6000)]
    answers = spark.createDataFrame(data, "q_id string, sentiment_score double").repartition(8)
    ids = answers.select(F.col("q_id").alias("id")).distinct()
    got = {r["question_id"]: r for r in stats.question_stats(ids, answers).collect()}
    hot = [s for q, s in data if q == "hot"]
    mean = sum(hot) / len(hot)
    sd = (sum((x - mean) ** 2 for x in hot) / len(hot)) ** 0.5
    assert abs(got["hot"]["avg_answer_sentiment"] - mean) < 1e-12
    assert abs(got["hot"]["sentiment_stddev"] - sd) < 1e-12
    assert got["hot"]["total_answers"] == 3000


def test_merge_stats_replace(spark):
    base = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "question_id string, avg_answer_sentiment double")
    for c in stats.STAT_MEASURES[1:]:
        base = base.withColumn(c, F.lit(1).cast("double" if c == "sentiment_stddev" else "bigint"))
    source = base.where("question_id = 'b'").withColumn("total_answers", F.lit(9).cast("bigint"))
    source = source.unionByName(source.withColumn("question_id", F.lit("c")))
    got = {r["question_id"]: r["total_answers"] for r in stats.merge_stats_replace(base, source).collect()}
    assert got == {"a": 1, "b": 9, "c": 9}


def test_latest_per_key_is_order_independent_and_null_lowest(spark):
    data = [("k", 1, 2, "old"), ("k", 3, 1, "new"), ("k", None, 9, "nullorder"), ("j", 1, 1, "only")]
    df = spark.createDataFrame(data, "k string, t int, p int, v string")
    a = rows(latest.latest_per_key(df, ["k"], ["t", "p"], ["v"]), ["k"])
    b = rows(latest.latest_per_key(df.orderBy(F.rand(7)).repartition(3), ["k"], ["t", "p"], ["v"]), ["k"])
    assert a == b == [("j", "only"), ("k", "new")]


def test_same_id_in_both_layers_latest_wins(spark):
    latest_q = spark.createDataFrame(
        [("x", "new text", 3, None, 0.1)], "id string, text string, votes bigint, datetime timestamp, sentiment_score double"
    )
    history = spark.createDataFrame(
        [("x", "old", 10, "2025-01-01 00:00:00", 0.0), ("y", "b", None, None, 0.0), ("y", "a", 5, None, 0.0)],
        "id string, text string, votes bigint, datetime string, sentiment_score double",
    )
    united = layers.unite_questions(latest_q, history)
    cur = {r["id"]: r.asDict() for r in layers.current_questions(united).collect()}
    assert cur["x"]["votes"] == 3 and cur["x"]["layer"] == "latest"
    assert cur["y"]["votes"] == 5 and cur["y"]["layer"] == "history"
    keep = {r["id"]: r.asDict() for r in layers.current_questions_non_null(united).collect()}
    assert keep["x"]["votes"] == 3 and keep["x"]["datetime"] == "2025-01-01 00:00:00"


def test_trending_refresh_each_id_once_with_newest_votes(spark):
    prev = spark.createDataFrame([("a", 50), ("b", 40), ("c", 30), ("d", 20), ("e", 10)], "id string, votes bigint")
    fresh = spark.createDataFrame([("b", 5), ("z", 45), ("e", None)], "id string, votes bigint")
    got = rows(ranking.refresh_trending(prev, fresh), ["rank"])
    assert got == [("a", 50, 1), ("z", 45, 2), ("c", 30, 3), ("d", 20, 4), ("b", 5, 5)]
    raw = rows(ranking.refresh_trending_raw(prev, fresh))
    assert raw == [("a", 50), ("z", 45), ("b", 40), ("c", 30), ("d", 20)]


def test_trending_rounds_equal_iterated_refreshes(spark):
    import random

    rnd = random.Random(3)
    prev = [("p%d" % i, v) for i, v in enumerate([90, 80, 70, 60, 50])]
    events = []  # (id, batch, votes) latest votes of the id inside the batch
    for batch in range(1, 40):
        for _ in range(rnd.randint(0, 4)):
            events.append(("q%d" % rnd.randint(0, 12), batch, rnd.choice([None, rnd.randint(0, 120)])))
    batches = sorted({b for _, b, _ in events} | {41})  # batch 41 holds only junk messages
    latest_by_batch = {}
    for i, b, v in events:
        latest_by_batch[(i, b)] = v
    state, stored = {}, dict(prev)
    for b in batches:
        for (i, bb), v in latest_by_batch.items():
            if bb == b:
                state[i] = v
        pool = [(i, v, False) for i, v in stored.items()] + [(i, v, True) for i, v in state.items()]
        pool.sort(key=lambda p: (p[1] is None, -(p[1] or 0), p[0]))
        stored |= {i: state[i] for i, _, latest in pool[:5] if latest}
    listing = sorted(stored.items(), key=lambda p: (p[1] is None, -(p[1] or 0), p[0]))
    versions = spark.createDataFrame([(i, b, v) for (i, b), v in latest_by_batch.items()], "id string, batch bigint, votes bigint")
    got = rows(
        ranking.trending_after_rounds(
            spark.createDataFrame(prev, "id string, votes bigint"),
            versions,
            spark.createDataFrame([(b,) for b in batches], "batch bigint"),
        ),
        ["rank"],
    )
    assert [(i, v) for i, v, _ in got] == listing


def test_change_feed_v1_v1_v2_v1(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 6, 10, 0)
    recs = [(1, "k", 1, "v1", t0), (2, "k", 1, "v1", t0 + dt.timedelta(minutes=5)),
            (3, "k", 2, "v2", t0 + dt.timedelta(minutes=10)), (4, "k", 1, "v1", t0 + dt.timedelta(days=1))]
    df = spark.createDataFrame(recs, "poll_id bigint, id string, votes bigint, text string, polled_at timestamp")
    got = rows(changes.change_feed(df, ["id"], ["polled_at", "poll_id"], ["votes", "text"], "polled_at").select("poll_id", "is_update"), ["poll_id"])
    assert got == [(1, False), (3, True), (4, True)]
    daily = changes.change_feed(df, ["id"], ["polled_at", "poll_id"], ["votes", "text"], "polled_at", daily_reset=True)
    assert rows(daily.select("poll_id", "is_update"), ["poll_id"]) == [(1, False), (3, True), (4, False)]


def test_change_feed_null_equals_null_across_days(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 6, 23, 0)
    recs = [(1, "k", None, "t", t0), (2, "k", None, "t", t0 + dt.timedelta(hours=2)), (3, "k", 4, "t", t0 + dt.timedelta(hours=3))]
    df = spark.createDataFrame(recs, "poll_id bigint, id string, votes bigint, text string, polled_at timestamp")
    got = rows(changes.change_feed(df, ["id"], ["polled_at", "poll_id"], ["votes", "text"], "polled_at").select("poll_id", "is_update"), ["poll_id"])
    assert got == [(1, False), (3, True)]


def test_pearson_guards(spark):
    def r(points):
        df = spark.createDataFrame(points, "question_sentiment double, answer_sentiment double, votes double, answer_count double")
        return correlation.pearson_summary(df).first()

    flat = r([(1.0, 1.0, 1.0, 1.0), (1.0, 1.0, 2.0, 1.0)])
    assert (flat["qs_votes"], flat["qs_answer_count"], flat["n"]) == (0.0, 0.0, 2)
    none = r([])
    assert (none["qs_votes"], none["as_votes"], none["n"]) == (0.0, 0.0, 0)
    line = r([(0.1, 0.0, 1.0, 0.0), (0.2, 0.0, 2.0, 0.0), (0.3, 0.0, 3.0, 1.0)])
    assert abs(line["qs_votes"] - 1.0) < 1e-12 and line["qs_votes"] <= 1.0


def test_zero_fill_points(spark):
    serving_rows = spark.createDataFrame(
        [("a", None, None, None, None), ("b", 0.0, float("nan"), 0, 0), ("c", None, None, 3, None)],
        "id string, sentiment_score double, avg_answer_sentiment double, votes bigint, total_answers bigint",
    )
    got = rows(correlation.points(serving_rows))
    assert got == [("c", 0.0, 0.0, 3.0, 0.0)]


def test_sample_keeps_each_point_with_the_rate(spark):
    pts = spark.range(20000).select(F.col("id").cast("string").alias("id"), F.lit(1.0).alias("votes"))
    f = correlation.sample_fraction(pts, 1000)
    n = correlation.sample_rows(pts, f, seed=11).count()
    assert abs(n - 1000) < 4 * (1000 * (1 - 0.05)) ** 0.5
    all_rows = correlation.sample_rows(pts.limit(10), correlation.sample_fraction(pts.limit(10), 1000), seed=1)
    assert all_rows.count() == 10


def test_trending_details_keep_missing_questions(spark):
    lst = spark.createDataFrame([("a", 5, 1), ("gone", 3, 2)], "id string, votes bigint, rank int")
    srv = spark.createDataFrame([("a", "t", "2025-01-06T01:00:00.000Z", 0.5, None)],
                                "id string, text string, datetime string, sentiment_score double, avg_answer_sentiment double")
    got = rows(serving.trending_details(lst, srv), ["rank"])
    assert got == [("a", 1, 5, "t", "2025-01-06T01:00:00.000Z", 0.5, None), ("gone", 2, 3, None, None, None, None)]
    shown = rows(serving.display_format(serving.trending_details(lst, srv)), ["rank"])
    assert shown == [("a", 1, 5, "0.50", "N/A", "2025-01-06"), ("gone", 2, 3, "N/A", "N/A", None)]


def test_two_decimals_never_negative_zero(spark):
    df = spark.createDataFrame([(-0.001,), (-0.375,), (0.0,), (None,)], "x double")
    assert [r[0] for r in df.select(serving.two_decimals(F.col("x"))).collect()] == ["0.00", "-0.38", "0.00", "N/A"]


def test_change_feed_does_not_depend_on_chunk_width(spark, sf001):
    from threadlens.plans.job import Job

    job = Job(spark, sf001)
    posts, comments = job.posts(), job.comments()
    for daily in (False, True):
        day = rows(changes.post_change_feed(posts, daily_reset=daily), ["poll_id", "id"])
        for width in (3600, 600):
            assert rows(changes.post_change_feed(posts, daily, chunk_seconds=width), ["poll_id", "id"]) == day
    day = rows(changes.comment_change_feed(comments), ["poll_id", "q_id", "answer_id"])
    assert rows(changes.comment_change_feed(comments, chunk_seconds=60), ["poll_id", "q_id", "answer_id"]) == day
