"""Attach sentiment scores to rows of text.

The lexicon is a dimension table ``(term STRING, valence DOUBLE)``, a language's emotive
words. It is read once and inlined into the expression, so every row is scored where it
lies: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions import sentiment as S

# More terms than any language's lexicon has: beyond it the table is not a lexicon.
MAX_TERMS = 1_000_000


def load_lexicon(lexicon: DataFrame) -> dict[str, float]:
    """The lexicon as a dict.

    Terms are lower-cased; rows with NULL term or valence are ignored. A term given twice
    with different valences, or more than ``MAX_TERMS`` terms, is an error.
    """
    rows = (
        lexicon.select(F.lower(F.col("term")).alias("term"), F.col("valence").cast("double"))
        .where(F.col("term").isNotNull() & F.col("valence").isNotNull())
        .distinct()
        .limit(MAX_TERMS + 1)
        .collect()
    )
    if len(rows) > MAX_TERMS:
        raise ValueError(f"a lexicon has at most {MAX_TERMS} terms")
    table: dict[str, float] = {}
    for term, valence in rows:
        if term in table:
            raise ValueError(f"lexicon term {term!r} has two valences")
        table[term] = valence
    return table


def load_modifiers(modifiers: DataFrame) -> dict[str, dict[str, float]]:
    """Words of a table ``(term, kind, weight)`` by kind, each with its weight."""
    kinds: dict[str, dict[str, float]] = {}
    rows = modifiers.where("term is not null and kind is not null").limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"there are at most {MAX_TERMS} modifiers")
    for term, kind, weight in rows:
        kinds.setdefault(kind, {})[term.lower()] = weight or 0.0
    return kinds


def score_texts(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    out_col: str = "sentiment_score",
    tier: str = "base",
    modifiers: DataFrame | None = None,
) -> DataFrame:
    """``df`` with a DOUBLE column ``out_col`` scoring ``text_col``.

    ``tier`` is 'base' (lexicon sum) or 'rules' (lexicon sum with booster, negation,
    capital, contrast and punctuation rules, with the words of ``modifiers``).
    """
    table = load_lexicon(lexicon)
    if tier == "rules":
        return S.with_rules_score(df, text_col, table, load_modifiers(modifiers) if modifiers else {}, out_col)
    return df.withColumn(out_col, S.base_score(F.col(text_col), table))
