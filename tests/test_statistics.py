"""Answer statistics and what is built on them, against plain Python over the scored layers."""

import math
from collections import defaultdict

import pytest

from threadlens.plans import analysis, batch, refresh
from threadlens.plans.job import Job
from threadlens.schemas import STAT_MEASURES

# Edges of the five levels as (lower, upper); each edge belongs to both neighbours but the outermost two.
LEVELS = {
    "highly_positive_count": lambda s: s > 0.5,
    "positive_count": lambda s: 0.05 <= s <= 0.5,
    "neutral_count": lambda s: -0.05 <= s <= 0.05,
    "negative_count": lambda s: -0.5 <= s <= -0.05,
    "highly_negative_count": lambda s: s < -0.5,
}


def measures(scores):
    scores = [s for s in scores if s is not None]
    n = len(scores)
    mean = math.fsum(scores) / n if n else None
    spread = math.sqrt(math.fsum((s - mean) ** 2 for s in scores) / n) if n else None
    return (mean, spread, *(sum(map(test, scores)) for test in LEVELS.values()), n)


def stats_of(ids, answers):
    by_question = defaultdict(list)
    for q_id, score in answers:
        by_question[q_id].append(score)
    return {i: measures(by_question[i]) for i in ids}


def same(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, got[key], values)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    job = Job(spark, folder)
    pairs = lambda df, *cols: [tuple(r) for r in df.select(*cols).collect()]
    layers = {
        "history": ({i for (i,) in pairs(job.scored_questions(), "id")}, pairs(job.scored_answers(), "q_id", "sentiment_score")),
        "latest": ({i for (i,) in pairs(job.latest_questions(), "id")}, pairs(job.latest_answers(), "q_id", "sentiment_score")),
        "current": ({i for (i,) in pairs(job.questions_current(), "id")}, pairs(job.answers_current(), "q_id", "sentiment_score")),
    }
    questions = {r["id"]: r for r in job.questions_current().collect()}
    return folder, {name: stats_of(*layer) for name, layer in layers.items()}, questions, layers


def by_key(df, key="question_id", columns=STAT_MEASURES):
    rows = df.collect()
    found = {r[key]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_batch_statistics(spark, case):
    folder, stats, _, _ = case
    same(by_key(batch.question_stats(spark, folder)), stats["history"])
    same(by_key(batch.build_questions_serving(spark, folder), "id"), stats["history"])
    same(by_key(batch.batch_layer_run(spark, folder), "id"), stats["history"])


def test_merged_statistics(spark, case):
    folder, stats, questions, _ = case
    merged = stats["history"] | stats["latest"]
    same(by_key(refresh.merge_stats_replace(spark, folder)), merged)
    same(by_key(refresh.merge_stats_recompute(spark, folder)), stats["current"])
    served = refresh.refresh_serving(spark, folder)
    same(by_key(served, "id"), merged)
    fields = ("text", "votes", "datetime", "sentiment_score")
    same(by_key(served, "id", fields), {i: tuple(q[f] for f in fields) for i, q in questions.items()})
    long = {(r["question_id"], r["name"]): r["value"] for r in refresh.distribution_long(spark, folder).collect()}
    assert len(long) == 5 * len(merged)
    assert all(long[i, "Neutral"] == m[4] and long[i, "Highly Positive"] == m[2] for i, m in merged.items())


def test_totals_and_one_question(spark, case):
    folder, stats, _, layers = case
    totals = {r["name"]: r["value"] for r in refresh.global_bucket_totals(spark, folder).collect()}
    assert tuple(totals.values()) == measures([s for _, s in layers["current"][1]])[2:]
    merged = stats["history"] | stats["latest"]
    asked = next(iter(merged))
    (row,) = refresh.question_distribution(spark, folder, asked).collect()
    assert (row["highly_positive"], row["positive"], row["neutral"], row["negative"], row["highly_negative"]) == merged[asked][2:7]


def test_engagement(spark, case):
    folder, stats, questions, _ = case
    merged = stats["history"] | stats["latest"]
    points = {
        i: tuple(float(x or 0) for x in (q["sentiment_score"], merged[i][0], q["votes"], merged[i][-1]))
        for i, q in questions.items()
    }
    points = {i: p for i, p in points.items() if any(p)}
    columns = ("question_sentiment", "answer_sentiment", "votes", "answer_count")
    same(by_key(analysis.correlation_points(spark, folder), "id", columns), points)

    def r(x, y):
        xs, ys = ([p[k] for p in points.values()] for k in (x, y))
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        spread = math.sqrt(sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys))
        return sum((a - mx) * (b - my) for a, b in zip(xs, ys)) / spread if spread else 0.0

    got = analysis.correlation_pearson(spark, folder).first()
    assert got["n"] == len(points)
    for value, expected in zip(got[:3], (r(0, 2), r(0, 3), r(1, 2))):
        assert math.isclose(value, expected, abs_tol=1e-9)
