"""Numbers given as text.

Exports carry every field as text: votes arrive as "12", "12.0", "-3.5", "1e3", " 7 ",
or junk such as "abc", "n/a", "-" and "". The readers here never raise, whatever the
session's ANSI setting, because they only cast text that already matched a strict
number pattern and use ``try_cast`` for the final step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent,
# with any white space around it.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# The same number in parts: sign, digits before and after the point, exponent.
PARTS_PATTERN = r"^\s*([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*$"
# Further than any text's point is moved.
FAR = 1_000_000_000


def decimal_text(text: Column) -> Column:
    """The text read as a DOUBLE, or NULL when it is not a plain decimal number."""
    body = F.regexp_extract(text, DECIMAL_PATTERN, 1)
    return F.when(text.rlike(DECIMAL_PATTERN), body.try_cast("double"))


def whole_number_text(text: Column) -> Column:
    """The text read as a decimal number and truncated toward zero to BIGINT.

    '12.7' -> 12, '-12.7' -> -12, '1e3' -> 1000, ' 7 ' -> 7; NULL for junk, empty text,
    NULL, and values outside the BIGINT range. Digits are moved as text and never pass
    through a DOUBLE, so every BIGINT is read exactly.
    """
    part = lambda group: F.regexp_extract(text, PARTS_PATTERN, group)
    whole, fraction, exponent = part(2), part(3), part(4)
    # An exponent too long for INT moves the point further than any digits reach.
    far = F.when(exponent.startswith("-"), F.lit(-FAR)).otherwise(F.lit(FAR))
    shift = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("int"), far))
    shift = F.greatest(F.lit(-FAR), F.least(F.lit(FAR), shift))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    before_point = F.length(digits) - F.length(fraction) + shift
    kept = F.rpad(F.substring(digits, F.lit(1), before_point), F.least(before_point, F.lit(20)), F.lit("0"))
    value = F.when((digits == "") | (before_point <= 0), F.lit("0")).when(before_point <= 19, F.concat(part(1), kept))
    return F.when(text.rlike(DECIMAL_PATTERN), value.try_cast("bigint"))
