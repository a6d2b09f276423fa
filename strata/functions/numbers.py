"""Integer arithmetic with truncation, NULL-safe division and exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator, denominator) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    n, d = _col(numerator), _col(denominator)
    return F.call_function("div", n, F.when(d != 0, d))


def truncated_mean(c) -> Column:
    """Aggregate: sum of non-NULL values divided by their count, truncated toward zero (NULL if none)."""
    c = _col(c)
    return int_div(F.sum(c.cast("bigint")), F.count(c))


def rate(condition: Column) -> Column:
    """Aggregate: share of rows where ``condition`` holds; 0.0 for an empty group."""
    matching = F.count_if(F.coalesce(condition, F.lit(False)))
    return F.coalesce(F.try_divide(matching, F.count(F.lit(1))), F.lit(0.0))


def rounded_percentage(part, whole, digits: int = 2) -> Column:
    """100 x part / whole rounded to ``digits`` decimals, halves away from zero, from the exact ratio.

    Integer arithmetic in 38-digit decimals avoids the double rounding of a floating-point ratio.
    NULL when ``whole`` is 0 or NULL.
    """
    p = _col(part).cast("decimal(38,0)")
    w = _col(whole).cast("decimal(38,0)")
    scale = 100 * 10 ** digits
    magnitude = F.call_function("div", F.abs(p) * (2 * scale) + F.abs(w), F.abs(w) * 2)
    sign = F.when((p < 0) != (w < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(w != 0, (sign * magnitude).cast("double") / F.lit(10 ** digits))
