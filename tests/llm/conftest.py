"""Small document tables that the tests of this folder share. All texts are made up."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, key bigint"
WORDS = [a + b for a in ("ba", "do", "ké", "lu", "mi", "Ro", "su", "TA") for b in ("n", "r", "st", "x1", "ve")]


def prose(seed: int, length: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(length))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, ties, copies and repeated rows."""
    base = prose(1, 120)
    rows = [
        (1, base), (2, base), (3, base + " end"), (4, base.replace("ban", "bun", 1)), (5, "\t" + base.upper() + "\n"),
        (6, ""), (7, None), (8, " \n\t "), (9, "one"), (10, "one two"), (11, "One  two"), (12, prose(2, 30_000)),
        (13, prose(3, 60)), (13, prose(3, 60)), (None, base), (None, "lonely words without an id"), (-5, prose(4, 9)),
    ]
    return [
        (i, t, (None, "en", "fr")[k % 3], ("a", None, "b", "é", "a")[k % 5], len(t or ""), "own", k)
        for k, (i, t) in enumerate(rows)
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The last two columns have names that operators might use themselves."""
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
