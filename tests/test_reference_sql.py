"""Each named query equals its reference SQL over the sf0.01 tables."""

import pytest

from tests.compare import assert_same_rows
from threadlens.plans import analysis, batch, feeds, refresh, speed

CASES = {
    "load_questions": (batch.load_questions, batch.LOAD_QUESTIONS_SQL),
    "load_answers": (batch.load_answers, batch.LOAD_ANSWERS_SQL),
    "parse_votes": (batch.parse_votes, batch.PARSE_VOTES_SQL),
    "normalize_datetime": (batch.normalize_datetime, batch.NORMALIZE_DATETIME_SQL),
    "iso_datetime": (batch.iso_datetime, batch.ISO_DATETIME_SQL),
    "doc_sentiment": (batch.doc_sentiment, batch.DOC_SENTIMENT_SQL),
    "score_questions": (batch.score_questions, batch.SCORE_QUESTIONS_SQL),
    "score_answers": (batch.score_answers, batch.SCORE_ANSWERS_SQL),
    "build_answers_serving": (batch.build_answers_serving, batch.ANSWERS_SERVING_SQL),
    "trending_top5": (batch.trending_top5, batch.TRENDING_TOP5_SQL),
    "newest_25": (batch.newest_25, batch.NEWEST_25_SQL),
    "decode_question_events": (speed.decode_question_events, speed.DECODE_QUESTION_EVENTS_SQL),
    "decode_answer_events": (speed.decode_answer_events, speed.DECODE_ANSWER_EVENTS_SQL),
    "bad_messages": (speed.bad_messages, speed.BAD_MESSAGES_SQL),
    "question_speed_layer": (speed.question_speed_layer, speed.QUESTION_SPEED_LAYER_SQL),
    "answer_speed_layer": (speed.answer_speed_layer, speed.ANSWER_SPEED_LAYER_SQL),
    "speed_layer_run": (speed.speed_layer_run, speed.QUESTION_SPEED_LAYER_SQL),
    "question_batches_latest": (speed.question_batches_latest, speed.QUESTION_BATCHES_LATEST_SQL),
    "questions_union_all": (refresh.questions_union_all, refresh.QUESTIONS_UNION_ALL_SQL),
    "questions_current": (refresh.questions_current, refresh.QUESTIONS_CURRENT_SQL),
    "questions_current_non_null": (refresh.questions_current_non_null, refresh.QUESTIONS_CURRENT_NON_NULL_SQL),
    "answers_union_all": (refresh.answers_union_all, refresh.ANSWERS_UNION_ALL_SQL),
    "answers_current": (refresh.answers_current, refresh.ANSWERS_CURRENT_SQL),
    "trending_refresh": (refresh.trending_refresh, refresh.TRENDING_REFRESH_SQL),
    "trending_refresh_raw": (refresh.trending_refresh_raw, refresh.TRENDING_REFRESH_RAW_SQL),
    "answer_list_display": (refresh.answer_list_display, refresh.ANSWER_LIST_DISPLAY_SQL),
    "question_answers": (refresh.question_answers, refresh.QUESTION_ANSWERS_SQL),
    "flatten_posts": (feeds.flatten_posts, feeds.FLATTEN_POSTS_SQL),
    "flatten_comments": (feeds.flatten_comments, feeds.FLATTEN_COMMENTS_SQL),
    "post_change_feed": (feeds.post_change_feed, feeds.POST_CHANGE_FEED_SQL),
    "comment_change_feed": (feeds.comment_change_feed, feeds.COMMENT_CHANGE_FEED_SQL),
    "change_feed_daily": (feeds.change_feed_daily, feeds.CHANGE_FEED_DAILY_SQL),
    "post_change_feed_stream": (feeds.post_change_feed_stream, feeds.POST_CHANGE_FEED_SQL),
    "comment_change_feed_stream": (feeds.comment_change_feed_stream, feeds.COMMENT_CHANGE_FEED_SQL),
    "cells_to_rows": (analysis.cells_to_rows, analysis.CELLS_TO_ROWS_SQL),
    "split_answer_key": (analysis.split_answer_key, analysis.SPLIT_ANSWER_KEY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    query, sql = CASES[name]
    folder = f"{data_dir}/odd"
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize(
    "name",
    ["normalize_datetime", "iso_datetime", "questions_union_all", "flatten_posts", "question_batches_latest",
     "change_feed_daily", "decode_question_events"],
)
def test_time_results_do_not_depend_on_session_zone(spark, sf001, name):
    query, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(query(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["load_questions", "parse_votes", "iso_datetime", "decode_answer_events"])
def test_results_do_not_depend_on_ansi_mode(spark, sf001, name):
    query, sql = CASES[name]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert_same_rows(query(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
