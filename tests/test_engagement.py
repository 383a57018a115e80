"""Engagement queries against plain Python over the current layers."""

import datetime as dt
import math
import re
from statistics import mean, median

import numpy as np
import pytest

from tests.compare import normalized
from threadlens import tables
from threadlens.plans import refresh
from threadlens.plans.job import Job


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def utc(text):
    for form in ("%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"):
        try:
            return dt.datetime.strptime(text or "", form)
        except ValueError:
            pass


def close(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def compare(got, want):
    got = {tuple(r)[: len(next(iter(want)))]: tuple(r)[len(next(iter(want))) :] for r in got}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all(map(close, got[key], values)), (key, got[key], values)


def test_a_second_batch_run_keeps_questions_from_the_topic(spark, folder):
    from threadlens.plans.batch import build_questions_serving

    own = {r["id"]: r for r in build_questions_serving(spark, folder).collect()}
    refreshed = {r["id"]: r for r in refresh.refresh_serving(spark, folder).collect()}
    got = refresh.batch_rerun_upsert(spark, folder).collect()
    assert normalized(map(tuple, got)) == normalized(map(tuple, (refreshed | own).values()))
    assert len(got) > len(own)
    assert tables.current_version(spark, refresh.served_tables(spark, folder) + "/trending")


def test_store_audit(spark, folder):
    from threadlens.functions.numbers import whole_number_text
    from threadlens.plans.analysis import cells_to_rows

    job = Job(spark, folder)
    new = {("question", r["id"]): r.asDict() for r in refresh.refresh_serving(spark, folder).collect()}
    new |= {("answer", r["answer_key"]): r.asDict() for r in job.answers_current().collect()}
    old_rows = cells_to_rows(spark, folder)
    old_rows = old_rows.withColumns({c: whole_number_text(old_rows[c]) for c in ("votes", "total_answers")} | {"v": old_rows["votes"], "t": old_rows["total_answers"]})
    old = {("answer" if ":" in r["key"] else "question", r["key"]): r.asDict() for r in old_rows.collect()}

    def number(text):
        return float(text) if re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text) else math.nan

    counts = {}
    for record, fields in {"question": "text votes sentiment_score datetime avg_answer_sentiment sentiment_stddev total_answers", "answer": "text votes sentiment_score"}.items():
        for field in fields.split():
            found = counts[record, field] = [0, 0, 0, 0]
            given = {"votes": "v", "total_answers": "t"}.get(field, field)
            for key in old.keys() | new.keys():
                if key[0] != record:
                    continue
                a, b = old.get(key, {}), new.get(key, {}).get(field)
                if a.get(given) is None or b is None:
                    found[2] += a.get(given) is not None
                    found[3] += b is not None
                    continue
                a = a[field]
                if field == "datetime":
                    same = utc(a) is not None and utc(a) == utc(b)
                else:
                    same = a == b if field in ("text", "votes", "total_answers") else abs(number(a) - b) < 0.00006
                found[0 if same else 1] += 1
    compare(refresh.store_audit(spark, folder).collect(), counts)
