"""Text helpers: composing post text and splitting text into lexicon tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters; every other character separates tokens.
TOKEN_PATTERN = "[A-Za-z]+"


def letter_tokens(text: Column) -> Column:
    """ARRAY<STRING> of the maximal ASCII-letter runs of ``text``, case kept.

    Tokens are taken before lower-casing: lower-casing first could turn non-ASCII
    letters into ASCII ones (the Kelvin sign becomes 'k') and join or split words.
    """
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def compose_text(title: Column, body: Column) -> Column:
    """Post text: the title, then a newline and the body when the body is non-empty."""
    return F.when(body.isNull() | (body == F.lit("")), title).otherwise(
        F.concat(title, F.lit("\n"), body)
    )
