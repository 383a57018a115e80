"""The base-tier scorer as a vectorised pandas UDF.

For callers that need a function object rather than a column expression, for example
to register ``sentiment_score(text)`` for SQL users with ``spark.udf.register``. It
computes the same score as ``threadlens.functions.sentiment.base_score``. Prefer the
column expression in DataFrame code: it stays in the JVM.

The UDF is built by a factory and refers to nothing outside it, so it is shipped to the
Python workers by value and needs no installed package there. The lexicon is captured
once per UDF, not per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql.functions import pandas_udf


def sentiment_udf(lexicon: Mapping[str, float]):
    table = {str(k).lower(): float(v) for k, v in lexicon.items()}
    alpha = 15.0

    @pandas_udf("double")
    def sentiment_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import re

        tokens = re.compile("[A-Za-z]+")

        def score(text):
            if text is None:
                return None
            s = sum(table.get(t.lower(), 0.0) for t in tokens.findall(text))
            return s / (s * s + alpha) ** 0.5

        for texts in batches:
            yield texts.map(score, na_action="ignore").astype("float64")

    return sentiment_score
