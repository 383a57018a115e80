"""Readers and decoders on small hand-made inputs."""

import json
import os

from pyspark.sql import functions as F

from threadlens import schemas, tables
from threadlens.sources import exports, polls, store, topics


def write_text(folder, name, content):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(content)
    return path


def test_read_questions_export_doubled_quotes(spark, scratch):
    # Made-up export rows for the test.
    path = write_text(
        scratch,
        "q.csv",
        'id;text;votes;timestamp;datetime\n'
        'a1;"a;b ""q""";12.0;1736720622.0;2025-01-13T00:00:00.000Z\n'
        'a2;plain;abc;;2025-01-13 00:00:00\n'
        ';no id;1;1.0;x\n',
    )
    raw = exports.read_questions_export(spark, path)
    got = [tuple(r) for r in exports.typed_questions(raw).orderBy("id").collect()]
    assert got == [
        ("a1", 'a;b "q"', 12, 1736720622.0, "2025-01-13T00:00:00.000Z"),
        ("a2", "plain", None, None, "2025-01-13 00:00:00"),
    ]


def test_read_answers_export_backslash_quotes_and_multiline(spark, scratch):
    # Made-up export rows for the test.
    path = write_text(
        scratch,
        "a.csv",
        'answer_id;q_id;text;votes\n'
        '1;q;"say \\"hi\\"";-3.7\n'
        '2;q;"two\nlines";1e2\n',
    )
    raw = exports.read_answers_export(spark, path, escape="\\", multi_line=True)
    got = [tuple(r) for r in exports.typed_answers(raw).orderBy("answer_id").collect()]
    assert got == [("1", "q", 'say "hi"', -3), ("2", "q", "two\nlines", 100)]


def test_strip_prefix(spark):
    df = spark.createDataFrame([(1, 2)], "`t.a` int, b int")
    assert exports.strip_prefix(df, "t.").columns == ["a", "b"]


def test_decode_malformed_messages(spark):
    # Made-up topic messages for the test.
    values = [
        '{"id": "q1", "text": "hi", "votes": 3, "timestamp": 1736125200, "datetime": "2025-01-06T01:00:00.000Z", "is_update": false}',
        '{"id":"2","votes":"x"}',
        "junk",
        "",
        "{",
        "null",
        "[]",
        '{"id": "q3", "text": "\\u00e9t\\u00e9", "votes": 1} trailing',
        '{"text": "no id"}',
    ]
    msgs = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value string")
    rows = {r["offset"]: r for r in topics.classify(msgs, "question").collect()}
    assert rows[0]["reason"] is None and rows[0]["votes"] == 3 and rows[0]["is_update"] is False
    assert (rows[1]["id"], rows[1]["votes"], rows[1]["reason"]) == ("2", None, "missing_text")
    assert all(rows[i]["reason"] == "undecodable" for i in (2, 3, 4, 5, 6, 7))
    assert all(rows[i]["id"] is None for i in (2, 3, 4, 5, 6, 7))
    assert rows[8]["reason"] == "missing_key"


def test_flatten_posts(spark):
    # Made-up listing polls for the test.
    children = [
        {"kind": "t3", "data": {"id": "p1", "title": "T", "selftext": "B", "score": 4, "created_utc": 1736125200.0}},
        {"kind": "t3", "data": {"id": "p2", "title": "T2", "selftext": "", "score": 1, "created_utc": 1736125201.5}},
        {"kind": "t3", "data": {"title": "no id", "score": 0, "created_utc": 1.0}},
        {"kind": "t3", "data": {"id": "p3", "title": "T3", "selftext": None, "score": 2, "created_utc": 0}},
    ]
    body = json.dumps({"kind": "Listing", "data": {"after": None, "dist": 4, "children": children}})
    rows = [(1, body), (2, body[:50]), (3, json.dumps({"kind": "Listing", "data": {"children": []}}))]
    df = spark.createDataFrame(rows, "poll_id bigint, body string").withColumn("polled_at", F.current_timestamp())
    got = [tuple(r) for r in polls.flatten_posts(df).select("poll_id", "position", "id", "text", "votes", "datetime").orderBy("position").collect()]
    assert got == [
        (1, 0, "p1", "T\nB", 4, "2025-01-06T01:00:00.000Z"),
        (1, 1, "p2", "T2", 1, "2025-01-06T01:00:01.500Z"),
        (1, 2, None, "no id", 0, "1970-01-01T00:00:01.000Z"),
        (1, 3, "p3", "T3", 2, "1970-01-01T00:00:00.000Z"),
    ]


def test_flatten_comments_skips_tombstones_stubs_and_replies(spark):
    # Made-up thread polls for the test.
    post = {"kind": "Listing", "data": {"children": [{"kind": "t3", "data": {"id": "p1", "title": "T"}}]}}
    reply = {"kind": "Listing", "data": {"children": [{"kind": "t1", "data": {"id": "c9", "body": "nested", "score": 1}}]}}
    comments = [
        {"kind": "t1", "data": {"id": "c1", "body": "live", "score": 3, "replies": reply}},
        {"kind": "t1", "data": {"id": "c2", "body": "[deleted]", "score": 1}},
        {"kind": "t1", "data": {"id": "c3", "body": "[removed]", "score": 1}},
        {"kind": "t1", "data": {"id": "", "body": "no id", "score": 1}},
        {"kind": "t1", "data": {"id": "c4", "score": 1}},
        {"kind": "more", "data": {"id": "m1", "count": 5, "children": ["x", "y"]}},
        {"kind": "t1", "data": {"id": "c5", "body": "[Deleted]", "score": -2}},
    ]
    body = json.dumps([post, {"kind": "Listing", "data": {"children": comments}}])
    rows = [(1, "p1", body), (2, "p1", body[:-3]), (3, "p1", json.dumps(post))]
    df = spark.createDataFrame(rows, "poll_id bigint, post_id string, body string").withColumn("fetched_at", F.current_timestamp())
    got = [tuple(r) for r in polls.flatten_comments(df).select("poll_id", "q_id", "answer_id", "text", "votes").orderBy("answer_id").collect()]
    assert got == [(1, "p1", "c1", "live", 3), (1, "p1", "c5", "[Deleted]", -2)]


def test_cells_to_rows_newest_non_empty_value(spark):
    import datetime as dt

    # Made-up store cells for the test.
    t = dt.datetime(2025, 1, 1)
    cells = [
        ("k", "q:text", "old", t),
        ("k", "q:text", "new", t + dt.timedelta(hours=1)),
        ("k", "a:text", "", t + dt.timedelta(hours=2)),
        ("k", "q:votes", "5", t),
        ("k", "q:votes", "7", t),
        ("k", None, "x", t),
        ("e", "q:text", None, t),
        ("e", "q:votes", "", t),
        ("s", "s:total_answers", "3", t),
    ]
    df = spark.createDataFrame(cells, schemas.STORE_CELL)
    got = {r["key"]: r.asDict() for r in store.cells_to_rows(df).collect()}
    assert set(got) == {"k", "s"}
    assert (got["k"]["text"], got["k"]["votes"], got["k"]["datetime"]) == ("new", "7", None)
    assert got["s"]["total_answers"] == "3"


def test_versioned_tables_replace_atomically(spark, scratch):
    loc = os.path.join(scratch, "t")
    assert tables.read_table(spark, loc, schemas.LEXICON).count() == 0
    tables.write_table(spark.createDataFrame([("a", 1.0)], schemas.LEXICON), loc)
    tables.write_table(spark.createDataFrame([("b", 2.0), ("c", 3.0)], schemas.LEXICON), loc)
    os.makedirs(os.path.join(loc, "version-0000000009-0123abcd"))  # an uncommitted write
    assert sorted(r["term"] for r in tables.read_table(spark, loc).collect()) == ["b", "c"]


def test_only_whole_documents_and_right_types_are_decoded(spark):
    """Made-up messages: text after the document, and members of the wrong JSON type."""
    import datetime as dt

    whole = '{"id":"a","text":"t","votes":3,"timestamp":1.5,"datetime":"2025-01-06T10:00:00+02:00","is_update":true}'
    cases = {
        whole: ("a", "t", 3, 1.5, dt.datetime(2025, 1, 6, 8), True),
        '{"id":123,"text":["x"],"votes":"x","timestamp":"NaN","datetime":5,"is_update":1}': (None,) * 6,
        '{"id":"b","text":true,"votes":12.5}': ("b",) + (None,) * 5,
        whole + ' {"id":"b"}': None,
        whole + " junk }": None,
        whole + "," + whole: None,
        "": None, "null": None, "[]": None, "{": None,
    }
    messages = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(cases)], schemas.TOPIC_MESSAGE)
    got = {r["value"]: r for r in topics.classify(messages, "question").collect()}
    for value, fields in cases.items():
        row = got[value]
        assert tuple(row[f] for f in schemas.QUESTION_EVENT.fieldNames()) == (fields or (None,) * 6), value
        assert (row["reason"] == "undecodable") == (fields is None), value


def test_polls_with_text_after_the_document_yield_no_rows(spark):
    """Made-up poll bodies."""
    listing = '{"kind":"Listing","data":{"children":[{"kind":"t3","data":{"id":"p","title":"t","score":1,"created_utc":1.0}}]}}'
    thread = f'[{listing},{{"data":{{"children":[{{"kind":"t1","data":{{"id":"c","body":"b","score":2}}}}]}}}}]'
    posts = spark.createDataFrame([(1, None, listing), (2, None, listing + " x")], schemas.POST_POLL)
    assert [r["poll_id"] for r in polls.flatten_posts(posts).collect()] == [1]
    comments = spark.createDataFrame([(1, "p", None, thread), (2, "p", None, thread + "]")], schemas.COMMENT_POLL)
    assert [r["poll_id"] for r in polls.flatten_comments(comments).collect()] == [1]
