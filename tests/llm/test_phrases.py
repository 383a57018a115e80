"""Collocations against a plain count of all phrases. The texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from threadlens.llm import phrases


def plain_collocations(docs, least, listed):
    words, counts = Counter(), {}
    for _, text, lang, *_ in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")):
            tokens = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(tokens)
            own.update(" ".join(tokens[i:j]) for i in range(len(tokens)) for j in range(i + 1, min(i + 5, len(tokens)) + 1))
    rows = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= least and " " in p}
        ranked = []
        for phrase, a in often.items():
            parts = phrase.split(" ")
            if any(f" {phrase} " in f" {longer} " and b >= a for longer, b in often.items() if longer != phrase):
                continue
            cuts = ((own[" ".join(parts[:k])], own[" ".join(parts[k:])], k) for k in range(1, len(parts)))
            score, _, left, right = min((1000 * a * words[lang] // (x * y), k, x, y) for x, y, k in cuts)
            ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:listed], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


def texts(seed, count):
    pick = random.Random(seed)
    common = ["the", "of", "And", "é", "in"]
    rare = [a + b for a in ("ka", "Lo", "mü", "ne") for b in ("s", "t", "rr", "x", " ")]
    rows = []
    for k in range(count):
        own = [pick.choice(common if pick.random() < 0.6 else rare) for _ in range(pick.randrange(60))]
        for _ in range(pick.randrange(3)):
            own.insert(pick.randrange(len(own) + 1), "new york of the West\tside")
        text = "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]) for w in own)
        rows.append((k, text, pick.choice(["en", "en", None, "fr"]), "s", 1, "x", 3))
    return rows + [(None, None, "en", "s", 1, "x", 3), (7, "", "de", "s", 1, "x", 3), (8, "the of " * 3000, "fr", "s", 1, "x", 3)]


@pytest.mark.parametrize("common, task_words", [(250_000, 4_000_000), (400, 2_000), (0, 500)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, common, task_words):
    """Also where words are very common, and all that follows them is dealt out by more words."""
    monkeypatch.setattr(phrases, "COMMON", common)
    monkeypatch.setattr(phrases, "TASK_WORDS", task_words)
    rows = texts(common, 300)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, phrase string, n int, size string, a int")
    got = phrases.collocations(docs.repartition(3), least=20, listed=50)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 20, 50)


def test_odd_and_no_documents(odd_docs, no_docs):
    assert phrases.collocations(no_docs).count() == 0
    assert phrases.collocations(odd_docs, least=2).count() > 0


def test_prefix_counts_of_random_suffixes():
    pick = np.random.default_rng(2)
    rows = pick.integers(1, 5, (3000, 5))
    rows *= np.arange(5) < pick.integers(2, 6, (3000, 1))
    want = Counter(tuple(row[:k]) for row in rows.tolist() for k in range(2, 6) if all(row[:k]))
    none = np.zeros(5, bool)
    got = {tuple(rows[at, :size].tolist()): n for at, size, n in phrases.frequent_prefixes(rows, 10, none)}
    assert got == {phrase: n for phrase, n in want.items() if n >= 10}
