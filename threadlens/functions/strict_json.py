"""Reading JSON text only when it is one complete document.

Spark's readers stop at the end of the first value and ignore what follows it. Here the
text is parsed as the first element of an array whose last one is the text's checksum, so
anything after the value, or a missing end, is noticed. A document with an object that
names a member twice is ambiguous and counts as no document, unless the session sets
``spark.sql.variant.allowDuplicateKeys``; then the last member of the name counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _framed(text: Column) -> tuple[Column, Column]:
    checksum = F.crc32(text.cast("binary"))
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))), checksum


def complete_json(text: Column) -> Column:
    """The text's document as a VARIANT, or NULL when the text is not exactly one document."""
    framed, checksum = _framed(text)
    # The parse is named by a one-element transform, so it runs once.
    return F.get(
        F.transform(
            F.array(framed),
            lambda v: F.when(
                F.try_variant_get(v, "$[1]", "bigint") == checksum, F.try_variant_get(v, "$[0]", "variant")
            ),
        ),
        F.lit(0),
    )


def member(document: Column, name: str, kinds: str, as_type: str) -> Column:
    """An object's member as ``as_type`` if its JSON type matches the pattern ``kinds``, else NULL.

    Types are named as in Spark's schema of a VARIANT: STRING, BOOLEAN, BIGINT, DECIMAL(p,s),
    DOUBLE.
    """
    value = F.try_variant_get(document, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value).rlike(f"^({kinds})"), F.try_variant_get(document, f"$.{name}", as_type))
