"""Language-model scores: exact base scores, windows that cover every token once, and held-out texts."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import odd_rows
from threadlens.llm import attention, language_model


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def unseen(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def plain_base(docs):
    """``(n_tokens, n_known, N, base_score)`` of each text, with None as the end of a text."""
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    tokens = [[*(w for w in lower(t).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w), None] for _, t in docs]
    counts = Counter(w for (i, _), own in zip(docs, tokens) if i is not None and not unseen(i) for w in own)
    total = sum(counts.values())
    return [
        (len(own), sum(w in counts for w in own), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        for own in tokens
    ]


@pytest.mark.parametrize("held", [100_000, 3])
def test_base_scores_equal_a_plain_count(spark, odd_docs, vocabulary, monkeypatch, held):
    """Also where few words' counts are held and the others' are joined."""
    monkeypatch.setattr(language_model, "HELD_WORDS", held)
    monkeypatch.setattr(language_model, "FIRST_STEPS", 3)
    got = language_model.language_scores(odd_docs.repartition(3), vocabulary).collect()
    docs = [row[:2] for row in odd_rows()]
    want = sorted((i or 0, round(base, 6), n, known, total, unseen(i)) for (i, _), (n, known, total, base) in zip(docs, plain_base(docs)))
    assert sorted((r["doc_id"] or 0, round(r["base_score"], 6), r["n_tokens"], r["n_known"], r["train_tokens"], r["held_out"]) for r in got) == want
    assert all(r["score"] < 0 for r in got)


def test_no_documents(no_docs, vocabulary):
    assert language_model.language_scores(no_docs, vocabulary).count() == 0


def test_every_text_is_learned_from(spark, vocabulary, monkeypatch):
    """The row of a subword changes only where a text that holds it is learned from."""
    monkeypatch.setattr(language_model, "FIRST_WINDOWS", 0)
    ids = np.unique(language_model.encoder(vocabulary)([f"{a}{b}".encode() for a in "bdfgklmnprst" for b in "aeiou"])[0])
    counts = np.zeros(language_model.encoder(vocabulary).size)
    counts[ids] = 1
    ranks = language_model.Ranks(counts, 60)
    texts = spark.createDataFrame([(bytearray(f"{a}{b}", "ascii"),) for a in "bdfgklmnprst" for b in "aeiou"], "text binary")
    before = attention.start(ranks.shares)["own"]
    after = language_model.train(texts, vocabulary, ranks, 60)["own"]
    assert (after != before).any(axis=1)[: ranks.rare].all()


def test_every_token_is_scored_once_and_by_what_stands_before_it():
    pick = np.random.default_rng(5)
    p = attention.start(np.full(90, 1 / 90))
    reader = attention.Reader(p)
    sizes = np.array([0, 1, 31, 32, 33, 200])
    texts = [pick.integers(1, 90, n) for n in sizes]
    got = language_model.log_chances(reader, np.concatenate(texts), sizes)
    for text, score in zip(texts, got):
        stream = np.r_[np.zeros(attention.CONTEXT + 1, int), text, 0]
        want = 0.0
        for k in range(len(text) + 1):
            begin = k // attention.BLOCK * attention.BLOCK
            window = np.zeros(attention.WINDOW, int)
            seen = stream[begin : begin + attention.WINDOW]
            window[: len(seen)] = seen
            window[attention.CONTEXT + 2 + k - begin :] = pick.integers(0, 90, attention.BLOCK - 1 - k + begin)  # not looked at
            want += reader.log_chances(window[None])[0, k - begin]
        assert score == pytest.approx(want, rel=1e-4)


def test_chances_add_up_to_one_and_gradients_are_right():
    pick = np.random.default_rng(1)
    p = attention.start(np.arange(1, 71) / 70 / 71 * 2)
    windows = np.repeat(pick.integers(0, 70, (1, attention.WINDOW)), 70, axis=0)
    windows[:, -1] = np.arange(70)
    assert np.exp(attention.Reader(p).log_chances(windows)[:, -1]).sum() == pytest.approx(1, abs=1e-4)

    p = {name: x.astype(np.float64) for name, x in p.items()}
    windows = pick.integers(0, 70, (3, attention.WINDOW))
    windows[0, -9:] = -1
    _, slopes = attention.gradients(p, windows)
    for name, x in p.items():
        way = pick.standard_normal(x.shape)
        ahead, behind = (attention.gradients(p | {name: x + step * way}, windows)[0] for step in (1e-5, -1e-5))
        assert (ahead - behind) / 2e-5 == pytest.approx((slopes[name] * way).sum(), rel=1e-3, abs=1e-6), name


def test_unusual_words_are_encoded_whole(vocabulary):
    encode = language_model.encoder(vocabulary)
    words = ["plain", "a b", "　", "x" * 5000, "語" * 700, "don't", "<|end|>", "é"]
    for group in (words, words[:1], ["plain", "don't", "é"]):
        ids, sizes = encode([w.encode() for w in group])
        assert len(sizes) == len(group) and sizes.sum() == len(ids) and (sizes > 0).all()
    assert encode([])[0].size == 0


def test_texts_it_has_not_seen_are_likelier_than_by_word_counts(spark, sf001):
    rows = language_model.document_language_scores(spark, sf001).where("held_out").collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
