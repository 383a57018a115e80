"""Queries without reference SQL against plain-Python versions over the real tables."""

import math
import re

import pytest
from pyspark.sql import functions as F

from threadlens.functions import sentiment as S
from threadlens.operators import correlation
from threadlens.operators.sentiment import load_modifiers, score_texts
from threadlens.plans import batch
from threadlens.plans.job import Job

def rules_in_python(text, lexicon, modifiers):
    """The rules tier written as a loop over tokens."""
    if text is None:
        return None
    cleaned = re.sub(r"(?i)n['’]t(?![A-Za-z])", " not", text)
    toks = re.findall("[A-Za-z]+", cleaned)
    words = [t.lower() for t in toks]
    caps = [len(t) > 1 and t == t.upper() for t in toks]
    mixed = 0 < sum(caps) < len(toks)
    but_at = next((i for i, w in enumerate(words, 1) if w in modifiers["contrast"]), 0)
    total = 0.0
    for i, w in enumerate(words):
        base = lexicon.get(w, 0.0)
        if base == 0.0:
            continue
        sign = math.copysign(1.0, base)
        value = base + (sign * S.CAPS_STEP if mixed and caps[i] else 0.0)
        negated = False
        for dist, damping in enumerate(S.DISTANCE_DAMPING, start=1):
            j = i - dist
            if j < 0:
                continue
            step = modifiers["booster"].get(words[j], 0.0)
            extra = S.CAPS_STEP if step != 0.0 and mixed and caps[j] else 0.0
            value += sign * (step + extra) * damping
            negated = negated or words[j] in modifiers["negation"]
        if negated:
            value *= S.NEGATION_FACTOR
        pos = i + 1
        if but_at and pos < but_at:
            value *= S.BUT_BEFORE
        elif but_at and pos > but_at:
            value *= S.BUT_AFTER
        total += value
    bangs, asks = text.count("!"), text.count("?")
    emphasis = min(bangs, S.EXCLAMATION_MAX) * S.EXCLAMATION_STEP
    emphasis += S.QUESTION_MANY if asks > 3 else (asks * S.QUESTION_STEP if asks > 1 else 0.0)
    if total > 0:
        total += emphasis
    elif total < 0:
        total -= emphasis
    return max(-1.0, min(1.0, total / math.sqrt(total * total + S.ALPHA)))


def test_rules_tier_equals_python_loop_on_every_text(spark, sf001):
    job = Job(spark, sf001)
    lexicon, modifiers = job.lexicon, load_modifiers(job.modifiers_table())
    rows = batch.sentiment_rules(spark, sf001).collect()
    assert len(rows) == job.text_scores().count()
    bad = [r["text"][:60] for r in rows if abs(r["sentiment_score"] - rules_in_python(r["text"], lexicon, modifiers)) > 1e-12]
    assert not bad, bad[:5]
    # every score is clamped to [-1, 1]
    assert all(-1.0 <= r["sentiment_score"] <= 1.0 for r in rows)


def test_sampled_pearson_equals_python_on_the_same_sample(spark, sf001):
    job = Job(spark, sf001)
    rows = job.refresh_rows()
    pts = correlation.points(rows)
    sample = correlation.sample_rows(pts, F.lit(0.5), seed=5).cache()
    got = correlation.pearson_summary(sample).first()
    data = [tuple(r) for r in sample.select("question_sentiment", "answer_sentiment", "votes", "answer_count").collect()]

    def r(xs, ys):
        n = len(xs)
        if n == 0:
            return 0.0
        mx, my = sum(xs) / n, sum(ys) / n
        sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / n)
        sy = math.sqrt(sum((y - my) ** 2 for y in ys) / n)
        if sx * sy == 0:
            return 0.0
        return sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / n / (sx * sy)

    qs, as_, votes, count = (list(c) for c in zip(*data))
    assert got["n"] == len(data)
    assert abs(got["qs_votes"] - r(qs, votes)) < 1e-9
    assert abs(got["qs_answer_count"] - r(qs, count)) < 1e-9
    assert abs(got["as_votes"] - r(as_, votes)) < 1e-9
    sample.unpersist()


@pytest.mark.parametrize("terms", [75, 2_500, 10_000])
def test_a_lexicon_of_any_size_scores_like_python(spark, terms):
    """Made-up words; repeated, deleted and empty texts among the rows."""
    names = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(terms)]
    lexicon = {w: (i % 73 - 36) / 10 for i, w in enumerate(names)}
    modifiers = {"booster": {"very": 0.3, "hardly": -0.2}, "negation": {"not": 0.0}, "contrast": {"but": 0.0}}
    texts = [
        *(f"{names[i]} very {names[-i - 1].upper()}! but isn't {names[i // 2]}??" for i in range(0, terms, terms // 50)),
        "[deleted]", "[deleted]", "", None,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    table = spark.createDataFrame(list(lexicon.items()), "term string, valence double")
    kinds = spark.createDataFrame([(w, k, x) for k, ws in modifiers.items() for w, x in ws.items()], "term string, kind string, weight double")

    def plain(text):
        total = sum(lexicon.get(t.lower(), 0.0) for t in re.findall("[A-Za-z]+", text))
        return total / math.sqrt(total * total + 15)

    for tier, expected in (("base", plain), ("rules", lambda t: rules_in_python(t, lexicon, modifiers))):
        got = score_texts(rows, table, tier=tier, modifiers=kinds).collect()
        assert len(got) == len(texts)
        for row in got:
            if row["text"] is None:
                assert row["sentiment_score"] is None
            else:
                assert abs(row["sentiment_score"] - expected(row["text"])) < 1e-12, row
