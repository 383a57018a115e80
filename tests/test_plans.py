"""Physical plan shapes that the design relies on."""

import re

import pytest

from threadlens.operators import changes, serving
from threadlens.plans.job import Job


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def job(spark, sf001):
    return Job(spark, sf001)


def test_top_k_lists_are_take_ordered(job):
    for df in (job.trending(), job.refreshed_trending()):
        assert "TakeOrderedAndProject" in plan_of(df)


@pytest.mark.parametrize(
    "name",
    ["question_stats", "questions_current", "answers_current", "merged_stats", "refresh_rows",
     "refreshed_trending", "latest_questions", "text_scores"],
)
def test_no_pairs_and_no_python_in_batch_plans(job, name):
    plan = plan_of(getattr(job, name)())
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_answers_are_aggregated_before_the_join(job):
    plan = plan_of(job.question_stats())
    # the answers side is shuffled once, by question id, after a partial aggregate
    answer_exchanges = re.findall(r"Exchange hashpartitioning\(q_id#\d+", plan)
    assert len(answer_exchanges) == 1
    partial = plan.index("partial_avg(sentiment_score")
    exchange = plan.index(answer_exchanges[0])
    assert partial > exchange  # printed below the exchange, i.e. before it runs


def test_change_feed_window_is_keyed_by_chunk(job):
    plan = plan_of(changes.post_change_feed(job.posts()))
    assert re.search(r"windowspecdefinition\(id#\d+, _chunk#\d+L?, polled_at", plan)
    assert re.search(r"Exchange hashpartitioning\(id#\d+, _chunk#\d+L?, \d+\)", plan)


def test_trending_details_broadcasts_only_the_list(job):
    plan = plan_of(serving.trending_details(job.refreshed_trending(), job.refresh_rows()))
    assert "BroadcastExchange" in plan
    assert "LeftSemi" in plan
