"""Benchmark passages, fingerprints and shared lines."""

import re
from collections import defaultdict

import pytest

from tests.llm.conftest import odd_rows, prose
from threadlens.llm import boilerplate, decontamination, fingerprints

# Made-up benchmark items: long, of 7, 3 and 1 words, repeated, empty and NULL.
ITEMS = [
    ("q1", prose(50, 35)), ("q2", prose(51, 12)), ("q3", prose(52, 7)), ("q4", "Solo item HERE"), ("q5", "zyx"),
    ("q6", prose(51, 12).upper()), ("q7", ""), ("q8", None), (None, prose(53, 11)),
]


def tokens(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def overlap(text):
    words, hit, items = tokens(text), set(), set()
    for item_id, item in ITEMS:
        item = tokens(item)
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                items |= {item_id} - {None}
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("block", [decontamination.BLOCK_SHINGLES, 20])
def test_overlap_equals_a_search_for_every_window(spark, block):
    long, short = ITEMS[0][1], ITEMS[1][1]
    texts = [
        long, f"x {long[5:]} y", " ".join(long.split()[3:13]), " ".join(long.split()[3:12]), f"{short}, {short}. {short}",
        f"{prose(60, 40)} solo ITEM here zyx; {ITEMS[2][1]}", "zyx", f"{long.replace(' ', '--')} {prose(61, 5)}", ITEMS[8][1],
        *(r[1] for r in odd_rows()),
    ]
    docs = spark.createDataFrame([(k // 2, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = decontamination.contamination(docs, items, block_shingles=block).collect()
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in found)
    assert got == sorted((k // 2, *overlap(t)) for k, t in enumerate(texts))


def test_no_documents_and_no_benchmark(spark, odd_docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert decontamination.contamination(no_docs, items).count() == 0
    clean = decontamination.contamination(odd_docs, items.limit(0)).collect()
    assert len(clean) == len(odd_rows()) and not any(r["n_hit"] for r in clean)
    assert fingerprints.edited_fingerprints(no_docs).count() == 0
    assert boilerplate.without_boilerplate(no_docs).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_fingerprints_estimate_shared_shingles(spark):
    texts = {i: prose(80 + i, n) for i, n in enumerate((400, 90, 700, 30, 5, 2, 0, 250))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    for i, text in texts.items():
        third = len(text) // 3
        follower = texts[i - 1 if i else max(texts)]
        edited = text[: len(text) - third] + follower[:third]
        a, b = shingles(text), shingles(edited)
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["near_edited"] == pytest.approx(len(a & b) / len(a | b), abs=0.16)
        assert rows[i]["near_next"] <= 0.05
    assert rows[6]["near_edited"] == 1.0  # an empty text stays empty


def test_equal_texts_have_equal_fingerprints(odd_docs):
    rows = fingerprints.edited_fingerprints(odd_docs.select("doc_id", "text")).collect()
    assert len(rows) == len(odd_rows())
    by_id = {r["doc_id"]: r["fingerprint"] for r in rows if r["doc_id"] is not None}
    assert by_id[1] == by_id[2] and by_id[6] == by_id[7] == by_id[8] and by_id[1] != by_id[3]


@pytest.mark.parametrize("min_sites", [2, 5, 20])
def test_lines_on_many_sites_are_removed(spark, min_sites):
    rows = []
    for k in range(60):
        shared = [f"line of {n} sites" for n in (1, 2, 4, 5, 6, 19, 20, 23) if k % 30 < n]
        rows.append((k, "\n".join([f"own {k}", "", *shared, "  often here " * (k % 30 == 3)]), f"s{k % 30}", "x"))
    rows += [(90, None, "s1", "x"), (91, "", None, None), (91, "line of 1 sites", None, None)]
    sites, first = defaultdict(set), {}
    for i, text, site, _ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site)
            first[line.strip()] = min(i, first.get(line.strip(), i))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, site string")
    got = boilerplate.without_boilerplate(docs, min_sites)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    keep = lambda i, line: not line.strip() or len(sites[line.strip()]) < min_sites or first[line.strip()] == i
    want = [(i, t and "\n".join(line for line in t.split("\n") if keep(i, line))) for i, t, _, _ in rows]
    assert sorted((r["doc_id"], str(r["text"])) for r in got.collect()) == sorted((i, str(t)) for i, t in want)


def test_text_copied_to_many_sites_survives_once(spark):
    text = "\n".join(prose(200 + k, 12) for k in range(4))
    rows = [(k, text + "\nedited" * (k % 2), f"s{k}") for k in range(3, 15)] + [(None, text, "s1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    got = {r["doc_id"]: r["text"] for r in boilerplate.without_boilerplate(docs).collect()}
    assert got == {None: "", 3: text + "\nedited"} | {k: "" for k in range(4, 15)}
