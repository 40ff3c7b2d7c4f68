"""Exact quantiles without gathering the column into one task.

``percentile`` keeps every distinct value of the column in a single
aggregation buffer, which does not survive billions of households.  This
selection narrows the search instead: an approximate quantile sketch
(bounded memory, merged across tasks) gives two values around the wanted
rank, and exact counts tell whether one of them is the answer.  If not, the
search goes on among the values strictly between or beyond them, so every
round has fewer candidates, by a factor of about ``accuracy / 4``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_at(values: DataFrame, n: int, rank: int, accuracy: int) -> tuple[float, int]:
    """The value at a 0-based rank among ``n``, and the number of values up to it."""
    v = F.col("v")
    offset, left = 0, n
    while True:
        at, margin = rank - offset + 1, 2.0 * left / accuracy
        around = [min(1.0, max(0.0, place / left)) for place in (at - margin, at + margin)]
        low, high = values.agg(F.percentile_approx("v", around, accuracy)).first()[0]
        counts = values.agg(*[F.count_if(c) for c in (v < low, v <= low, v < high, v <= high)]).first()
        below_low, to_low, below_high, to_high = (offset + c for c in counts)
        if below_low <= rank < to_low:
            return low, to_low
        if below_high <= rank < to_high:
            return high, to_high
        if rank < below_low:
            values, left = values.where(v < low), below_low - offset
        elif rank < below_high:
            values, offset, left = values.where((v > low) & (v < high)), to_low, below_high - to_low
        else:
            values, offset, left = values.where(v > high), to_high, offset + left - to_high


def exact_quantile(df: DataFrame, column: str, q: float, accuracy: int = 10_000) -> float | None:
    """Quantile ``q`` of the non-NULL values, linear interpolation between ranks.

    With s(0) <= ... <= s(n-1) and h = q·(n-1) the result is
    s(⌊h⌋) + (h - ⌊h⌋)·(s(⌊h⌋+1) - s(⌊h⌋)); None when there are no values.
    The input should be persisted by the caller; it is scanned a few times.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    h = q * (n - 1)
    rank = math.floor(h)
    value, up_to = _value_at(values, n, rank, accuracy)
    if h == rank or up_to > rank + 1:
        return float(value)
    following = values.where(F.col("v") > value).agg(F.min("v")).first()[0]
    return float(value + (h - rank) * (following - value))


def approx_quantile(df: DataFrame, column: str, q: float, accuracy: int = 10_000) -> float | None:
    """Quantile from Spark's bounded-memory sketch; rank error at most n/accuracy."""
    return df.agg(F.percentile_approx(F.col(column).cast("double"), q, accuracy)).first()[0]
