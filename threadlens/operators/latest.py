"""Latest (or best) row per key.

The winning row is chosen with one aggregate, ``max(struct(order..., payload...))``,
instead of a ``row_number`` window. Aggregates run partially on the map side, so a hot
key that holds a large share of the rows is reduced to one row per task before the
shuffle, and no task ever has to sort a whole hot key's rows. Struct comparison is
field by field with NULL lowest, which gives "largest order wins, NULL lowest" and a
deterministic tie-break on the payload itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def winner(order: Sequence[str | Column], cols: Sequence[str]) -> Column:
    """The struct whose ``max`` selects the winning row; its fields are ``cols``."""
    ordered = [
        (F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)
    ]
    return F.struct(*ordered, *[F.col(c).alias(c) for c in cols])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the row with the largest ``order`` tuple.

    ``cols`` are the payload columns carried from the winning row (default: all
    non-key columns). Output columns are ``keys`` then ``cols``.
    """
    payload = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max(winner(order, payload)).alias("_w"))
        .select(*keys, *[F.col("_w")[c].alias(c) for c in payload])
    )
