"""The similarity join against a comparison of all pairs."""

import pytest

from tests.llm.conftest import odd_rows, prose
from threadlens.llm import jaccard_join
from threadlens.llm.jaccard_join import similar_groups


def expected(rows, ngram, percent):
    """Component and set size by id, from every pair of rows."""
    sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        n = min(ngram, len(words))
        sets.append((doc_id, {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()))
    component = {i: i for i, _ in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    for k, (a, one) in enumerate(sets):
        for b, other in sets[:k]:
            if None not in (a, b) and one and other and 100 * len(one & other) >= percent * len(one | other):
                x, y = root(a), root(b)
                component[max(x, y)] = min(x, y)
    return {i: (len(s), root(i)) for i, s in sets if i is not None}


@pytest.mark.parametrize("ngram, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_all_pairs(spark, odd_docs, ngram, percent):
    """Besides odd rows: many edits of one text, whose pairs lie on both sides of the threshold."""
    rows = [(r[0], r[1]) for r in odd_rows()]
    base = prose(9, 150).split()
    for k in range(70):
        words = list(base)
        for edit in range(k % 7):
            words[(k * 31 + edit * 17) % len(words)] = f"edit{k}x{edit}"
        rows.append((100 + k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = similar_groups(docs, ngram, percent).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == expected(
        rows, ngram, percent
    )
    # Of the rows without an id, one has the words of document 1 and the other no equal.
    assert {r["component_id"] for r in got if r["doc_id"] is None} == {1, None}


def test_no_documents(no_docs):
    assert similar_groups(no_docs).count() == 0


@pytest.mark.parametrize("block", [200, 1 << 18])
def test_links_inside_a_group_are_counted(spark, monkeypatch, block):
    """Copies, a pair, and a long group in which some documents link and some don't, in one block or many."""
    monkeypatch.setattr(jaccard_join, "BLOCK_NGRAMS", block)
    base = prose(21, 100).split()
    texts = [" ".join(base[:k] + [f"edit{k}"] * (k % 4) + base[k + k % 4 :]) for k in range(0, 90, 3)]
    texts += [texts[4], texts[4], prose(22, 80), prose(22, 80) + " end", prose(23, 50), prose(23, 50), prose(24, 9), ""]
    sets = []
    for text in texts:
        words = text.encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)})
    want = {
        i: sum(i != j and bool(one) and 100 * len(one & other) >= 90 * len(one | other) for j, other in enumerate(sets))
        for i, one in enumerate(sets)
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert {r["doc_id"]: r["n_links"] for r in similar_groups(docs, 3, 90).collect()} == want
    assert set(want.values()) == {0, 1, 10, 31}
