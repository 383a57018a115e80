"""Daily refreshes and the history of statistics against a plain day-by-day simulation."""

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from threadlens import tables
from threadlens.operators import running_stats
from threadlens.plans import batch, daily, refresh
from threadlens.plans.job import Job
from threadlens.streaming.speed_layer import ANSWERS, QUESTIONS, kept_messages


def as_rows(df):
    return normalized(tuple(r) for r in df.collect())


def arrivals(job, layer, events, *columns):
    """Kept messages in arrival order, as ``{day: [row, ...]}``, and all days with a message."""
    day = lambda row: row["arrived_at"].astimezone(dt.timezone.utc).date()
    rows = kept_messages(events, layer, job.lexicon).select("arrived_at", "partition", "offset", *columns).collect()
    by_day = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[:3]):
        by_day[day(row)].append(tuple(row[c] for c in columns))
    return by_day, {day(r) for r in events.select("arrived_at").collect()}


def measures(scores):
    inside = lambda low, high: sum(low <= s <= high for s in scores)
    spread = statistics.pstdev(scores) if scores else None
    return (
        statistics.fmean(scores) if scores else None, spread, sum(s > 0.5 for s in scores), inside(0.05, 0.5),
        inside(-0.05, 0.05), inside(-0.5, -0.05), sum(s < -0.5 for s in scores), len(scores),
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_log_equals_a_day_by_day_simulation(spark, folder, scratch):
    job = Job(spark, folder)
    questions, days = arrivals(job, QUESTIONS, job.question_events(), "id")
    answers, more_days = arrivals(job, ANSWERS, job.answer_events(), "q_id", "answer_id")
    known = {r["id"] for r in job.questions().select("id").collect()}
    history = [tuple(r) for r in job.answers().select("q_id", "answer_id").collect()]
    pairs = {p for p in history if p[1] is not None}
    per_question = defaultdict(int)
    for q_id, _ in history:
        per_question[q_id] += 1
    counted = {q: per_question[q] for q in known}
    asked, answered, want = set(), defaultdict(set), []
    for day in sorted(days | more_days):
        now_q, now_a = {q for (q,) in questions[day]}, set(answers[day])
        row = [day, len(now_q - known), len(now_q & known), len(now_a - pairs), len(now_a & pairs)]
        known |= now_q
        pairs |= now_a
        asked |= now_q
        for q, a in now_a:
            answered[q].add(a)
        counted |= {q: len(answered[q]) for q in asked}
        want.append((*row, len(known), len(pairs), sum(counted.values())))
    batch.run_batch_layer(spark, folder, scratch)
    assert as_rows(daily.refresh_days(spark, folder, scratch)) == normalized(want)


def test_any_split_into_runs_and_a_repeated_day_give_the_same(spark, sf001, scratch):
    names = ("refresh_log", "question_stats_merged", "questions_serving", "answers_serving", "trending")
    state = lambda out: {n: as_rows(tables.read_table(spark, f"{out}/{n}").drop("version")) for n in names}
    once, split, plain = (f"{scratch}/{name}" for name in ("once", "split", "plain"))
    for out in (once, split, plain):
        batch.run_batch_layer(spark, sf001, out)
    daily.refresh_days(spark, sf001, once)
    edges = [None, dt.date(2025, 1, 20), dt.date(2025, 1, 21), None]
    for first, last in zip(edges, edges[1:]):
        daily.refresh_days(spark, sf001, split, first and first + dt.timedelta(days=1), last)
    assert state(split) == state(once)
    daily.refresh_days(spark, sf001, split, dt.date(2025, 2, 3), dt.date(2025, 2, 3))
    assert state(split) == state(once)
    assert as_rows(refresh.refresh(spark, sf001, plain)) == state(once)["questions_serving"]


def test_history_of_statistics_equals_a_simulation(spark, folder):
    job = Job(spark, folder)
    answers, _ = arrivals(job, ANSWERS, job.answer_events(), "q_id", "answer_id", "sentiment_score")
    current = defaultdict(dict)
    for r in job.history_answers_current().collect():
        current[r["q_id"]][r["answer_id"]] = r["sentiment_score"]
    want = {}
    for day in sorted(answers):
        for q, a, score in answers[day]:
            current[q][a] = score
        want |= {(q, day): measures(list(current[q].values())) for q, _, _ in answers[day]}
    got = {tuple(r[:2]): tuple(r[2:]) for r in daily.stats_history(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-9), key


def plain_pearson(x, y):
    n = len(x)
    if not n or len(set(x)) == 1 or len(set(y)) == 1:
        return 0.0
    return statistics.correlation(x, y)


def test_history_of_correlations_equals_a_simulation(spark, folder):
    job = Job(spark, folder)
    asked, days = arrivals(job, QUESTIONS, job.question_events(), "id", "votes", "sentiment_score")
    answers, more_days = arrivals(job, ANSWERS, job.answer_events(), "q_id", "answer_id", "sentiment_score")
    questions = {r["id"]: (r["votes"] or 0, r["sentiment_score"]) for r in batch.build_questions_serving(spark, folder).collect()}
    current = defaultdict(dict)
    for r in job.history_answers_current().collect():
        current[r["q_id"]][r["answer_id"]] = r["sentiment_score"]
    got = {r["day"]: tuple(r)[1:] for r in daily.correlation_history(spark, folder).collect()}
    assert got.keys() == days | more_days
    for day in sorted(days | more_days):
        questions |= {q: (votes or 0, score) for q, votes, score in asked[day]}
        for q, a, score in answers[day]:
            current[q][a] = score
        points = [(s, statistics.fmean(current[q].values()) if current[q] else 0.0, v, len(current[q])) for q, (v, s) in questions.items()]
        points = [p for p in points if any(p)]
        own, theirs, votes, counts = map(list, zip(*points)) if points else ([], [], [], [])
        want = (plain_pearson(own, votes), plain_pearson(own, counts), plain_pearson(theirs, votes), len(points))
        assert got[day] == pytest.approx(want, abs=1e-8), day


def test_last_day_equals_statistics_computed_anew(spark, sf001):
    last = daily.stats_history(spark, sf001).groupBy("question_id").agg(F.max_by(F.struct("*"), "day").alias("_r")).select("_r.*").drop("day")
    anew = Job(spark, sf001).recomputed_stats().join(last.select("question_id"), "question_id", "left_semi")
    known = last.join(anew.select("question_id"), "question_id", "left_semi")
    got, want = ({r[0]: tuple(r[1:]) for r in df.collect()} for df in (known, anew))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_taking_back_leaves_no_trace(spark):
    """A thousand edits that end where they began, and a spread of equal scores that is exactly 0."""
    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(days=k)
    before = spark.createDataFrame([("q", "a", 0.1), ("q", "b", 0.1), ("q", "c", None)], "q_id string, answer_id string, sentiment_score double")
    edits = [("q", "a", day(k), (0.1 if k == 1000 else k / 1003)) for k in range(1, 1001)]
    versions = spark.createDataFrame(edits, "q_id string, answer_id string, day date, sentiment_score double")
    rows = running_stats.stats_by_day(running_stats.sums(before), running_stats.changes_by_day(before, versions))
    last = rows.orderBy(F.desc("day")).first()
    assert (last["total_answers"], last["sentiment_stddev"], last["positive_count"]) == (2, 0.0, 2)
    assert last["avg_answer_sentiment"] == pytest.approx(0.1, abs=1e-13)
