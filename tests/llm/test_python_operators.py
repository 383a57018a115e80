"""Personal data, chat formatting, quality and secrets. All personal data and secrets are made up."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows
from threadlens.llm import chat, personal_data, quality, secret_scan

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: luhn([int(c) for c in t if c.isdigit()])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= sum(c.isdigit() for c in t) <= 15),
}


def luhn(digits):
    doubled = [d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))]
    return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def test_base_kinds_equal_their_patterns_on_random_texts():
    pick = random.Random(11)
    parts = ["@", ".", "-", " ", "  ", "+", "a", "é", "1", "255", "256", "007", "4111111111111111", "4111-1111 1111 1111", "(", "b@c.de",
             "+49 30 1234567", "10.0.0.1", "İ", "://", "account "]
    for _ in range(4000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(25)))
        want = sorted(
            (m.start(), list(PATTERNS).index(kind), m.end())
            for kind, (pattern, valid) in PATTERNS.items()
            for m in re.finditer(pattern, text)
            if valid(m.group())
        )
        found = [s for s in personal_data.spans(text) if s[2] in PATTERNS]
        assert [(a, list(PATTERNS).index(k), b) for a, b, k in found] == want, text


def test_anchored_kinds_and_long_runs():
    text = "see https://user@host.example/x?y=1 and Account no. AB-1234567, account holder"
    assert [(k, text[a:b]) for a, b, k in personal_data.spans(text)] == [
        ("address", "https://user@host.example/x?y=1"), ("email", "user@host.example"), ("account", "AB-1234567"),
    ]
    for run in ("1" * 200_000, "a" * 200_000 + "@", "1.2." * 50_000, "@" * 100_000, "+1 " * 60_000):
        personal_data.spans(run)


def test_personal_data_of_odd_rows(odd_docs, no_docs):
    assert personal_data.personal_data(odd_docs).count() == len(odd_rows())
    assert personal_data.personal_data(no_docs).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_chats_are_read_back_exactly(spark, vocabulary):
    """Made-up turns with template marks, backslashes, blanks at the ends, emoji and NULLs."""
    said = ["  hi <|end|> there ", "<\\|turn|>\n\n", "", None, "👩‍👩‍👧 çá", "<|text|><|endoftext|>", "!!!", " ", "a<", "|>b", "<\\\\|"]
    turns = [(k // 6, k % 6, ("user", "assistant", None)[k % 3], said[k % len(said)], "x") for k in range(66)]
    turns += [(3, 1, "assistant", "again", "x"), (3, 1, "assistant", "again", "x"), (None, None, "assistant", "no id", "x")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, turns string")
    chats = {r["conv_id"]: r for r in chat.format_chats(table.repartition(4), vocabulary).collect()}
    encoder = chat._encoder(vocabulary)
    assert chats.keys() == {t[0] for t in turns}
    for conv_id, row in chats.items():
        own = sorted((t[1:4] for t in turns if t[0] == conv_id), key=lambda t: [(x is not None, x or type(x)() if x is not None else 0) for x in t])
        own = [(role or "", text or "") for _, role, text in own]
        assert chat.parse(row["formatted"]) == own
        learned = "".join(text for role, text in own if role == "assistant")
        assert "".join(chat.unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"]) == learned
        masked = [t for t, loss in zip(row["tokens"], row["loss_mask"]) if loss]
        assert chat.unescape(encoder.decode(masked, skip_special_tokens=False)) == learned
    assert chat.format_chats(table.limit(0), vocabulary).count() == 0


def test_quality_on_documents_it_has_not_seen(spark, sf001):
    rows = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    unseen = rows.where("held_out").collect()
    for label in (0, 1):
        own = [r["predicted"] == label for r in unseen if r["quality"] == label]
        assert sum(own) >= 0.9 * len(own) > 0


def test_quality_of_odd_rows_and_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(1, 14)] + [(None, 1, 0), (3, None, 0)], "doc_id bigint, quality int, toxic int")
    scored = quality.quality_scores(odd_docs, labels).collect()
    assert len(scored) == len(odd_rows()) and all(0 <= r["score"] <= 1 and r["held_out"] is not None for r in scored)
    assert {r["score"] for r in quality.quality_scores(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(no_docs, labels).count() == 0


def test_secrets_are_told_from_other_candidates(spark, no_docs):
    pick = random.Random(4)
    token = lambda: "".join(pick.choice("0123456789abcdef") for _ in range(32))
    rows, secret = [], {}
    for k in range(240):
        text = f"api key = {token()} for the service" if k % 2 else f"the build number is {'release' * 3}{k:05d} today"
        rows.append((k, text, "config/app.env" if k % 2 else "docs/notes.txt"))
        secret[k] = bool(k % 2)
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "x")], "doc_id bigint, text string, path string")
    language = secret_scan.language_of(docs.select("text"))
    found = secret_scan.candidates(docs, language)
    labels = spark.createDataFrame(
        [(r["doc_id"], r["start"], secret[r["doc_id"]]) for r in found.collect() if r["doc_id"] % 3 == 0],
        "doc_id bigint, start int, is_secret boolean",
    )
    judged = secret_scan.judged(found, secret_scan.fit(found, labels)).collect()
    assert {r["doc_id"] for r in judged} == secret.keys()
    assert all(r["is_secret"] == secret[r["doc_id"]] for r in judged)
    assert all(r["is_secret"] for r in secret_scan.judged(found, secret_scan.fit(found, labels.limit(0))).collect())
    assert secret_scan.candidates(no_docs.withColumnRenamed("source", "path"), language).count() == 0


def test_secrets_are_judged_after_the_session_has_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    found = spark.createDataFrame([(k, 0, 4, [float(k % 2)]) for k in range(40)], "doc_id long, start int, end int, features array<double>")
    labels = found.select("doc_id", "start", (F.col("doc_id") % 2 == 1).alias("is_secret"))
    judged = secret_scan.judged(found, secret_scan.fit(found, labels)).collect()
    assert {r["doc_id"] for r in judged if r["is_secret"]} == set(range(1, 40, 2))


# The credentials are made up.
@pytest.mark.parametrize(
    "text, value",
    [
        ("password=hunter2", "hunter2"),
        ("password=Tr0ub4dor&3 next", "Tr0ub4dor&3"),
        ('password="S3cret!Pass#2024xyz"', "S3cret!Pass#2024xyz"),
        ("password=correcthorsebatterystaple", "correcthorsebatterystaple"),
        ("DB_PASSWORD = 'two words';", "two words"),
        ('{"api_key": "x"}', "x"),
        ("Pwd=abc;Server=here", "abc"),
    ],
)
def test_values_of_secret_names_are_candidates(text, value):
    language = secret_scan.Language(np.zeros((secret_scan.CLASSES, secret_scan.CLASSES)), frozenset())
    found = secret_scan.findings_in(text, "", language)
    assert [text[f["start"] : f["end"]] for f in found] == [value]
    assert np.isfinite(found[0]["features"]).all()


@pytest.mark.parametrize("text", ["key" * 350_000 + "!:", "key=" * 260_000, "key='" * 200_000, "token: key=" * 90_000, "a:" * 500_000])
def test_long_runs_of_names_and_signs_take_little_time(text):
    begin = time.process_time()
    secret_scan._spans(text)
    assert time.process_time() - begin < 2


def test_a_value_belongs_to_the_nearest_secret_name():
    """The credentials are made up."""
    found = lambda text: [text[a:b] for a, b in secret_scan._spans(text)]
    assert found("secret: password=hunter2 and token=ab:cd==") == ["hunter2", "ab:cd=="]
