"""Outcome measures over a population: rates, headline measures, breakdowns by a chosen dimension, and a
profile along an ordered level.

Every function reduces rows to a handful of counts and sums per group with partial aggregation before the
shuffle, so a group holding a large share of the rows costs one row per map task. Windows only ever run
over already aggregated groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import rate


def matches_all(conditions: Mapping[str, object] | None) -> Column:
    """True where every ``column = value`` pair holds (a NULL column never matches); true for no pairs."""
    cond = F.lit(True)
    for col, value in (conditions or {}).items():
        cond = cond & F.coalesce(F.col(col) == F.lit(value), F.lit(False))
    return cond


def outcome_counts(target: Column, rows: str = "employees", positives: str = "leavers") -> list[Column]:
    """Row count, count of rows where ``target`` holds, and their rate (0 for no rows)."""
    return [F.count(F.lit(1)).alias(rows), F.count_if(F.coalesce(target, F.lit(False))).alias(positives),
            rate(target).alias("attrition_rate")]


def headline_measures(df: DataFrame, target: Column, means: Mapping[str, str],
                      where: Mapping[str, object] | None = None) -> DataFrame:
    """One row over the rows meeting ``where``: headcount, the target rate, and floating-point means.

    ``means`` maps output names to columns averaged over their non-NULL values (NULL when there are none).
    """
    filtered = df.where(matches_all(where)) if where else df
    return filtered.agg(F.count(F.lit(1)).alias("headcount"), rate(target).alias("attrition_rate"),
                        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in means.items()])


def rate_by(df: DataFrame, target: Column, by: Sequence[str]) -> DataFrame:
    """Rows, positives and the target rate per group of ``by`` (NULL is a group); one row for no ``by``."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*outcome_counts(target))


def as_text(col: str) -> Column:
    """``col`` as text: integers in decimal, text unchanged."""
    return F.col(col).cast("string")


def long_by_dimension(df: DataFrame, dims: Sequence[str], keep: Sequence[str | Column],
                      dimension: str = "dimension", value: str = "value") -> DataFrame:
    """One row per (input row, dimension): the dimension's name and value as text, plus ``keep``.

    Spark plans this as a single Expand over the scan, so the following aggregation reads the input once
    for all dimensions.
    """
    cols = [as_text(d).alias(f"__dim_{i}") for i, d in enumerate(dims)]
    wide = df.select(*keep, *cols)
    kept = [c for c in wide.columns if not c.startswith("__dim_")]
    long = wide.unpivot(kept, [f"__dim_{i}" for i in range(len(dims))], dimension, value)
    names = F.create_map(*[x for i, d in enumerate(dims) for x in (F.lit(f"__dim_{i}"), F.lit(d))])
    return long.withColumn(dimension, names[F.col(dimension)])


def measures_by_dimension(df: DataFrame, target: Column, dims: Sequence[str], mean_col: str,
                          mean_name: str, selected: str | None = None) -> DataFrame:
    """Rows, target rate and mean of ``mean_col`` per (dimension, value) for the ``selected`` dimension,
    or for all ``dims`` at once when none is selected. Values are text; NULL is a value.
    """
    if selected is not None and selected not in dims:
        raise ValueError(f"{selected!r} is not one of {list(dims)}")
    chosen = [selected] if selected else list(dims)
    long = long_by_dimension(df, chosen, [target.alias("__target"), F.col(mean_col).alias("__mean")])
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("employees"), rate(F.col("__target")).alias("attrition_rate"),
        F.avg(F.col("__mean").cast("double")).alias(mean_name))


def level_profile(df: DataFrame, level: str, target: Column, flag_rates: Mapping[str, Column],
                  means: Mapping[str, str]) -> DataFrame:
    """Profile along the ordered, non-NULL values of ``level``.

    Per level: rows, the target rate, ``is_peak`` (the level has a present level directly below and above
    it and a higher rate than both), the share of rows meeting each of ``flag_rates``, and the mean of each
    of ``means`` over its non-NULL values. The neighbour comparison runs over the aggregated levels only.
    """
    per_level = (df.where(F.col(level).isNotNull()).groupBy(level).agg(
        F.count(F.lit(1)).alias("employees"), rate(target).alias("attrition_rate"),
        *[rate(cond).alias(name) for name, cond in flag_rates.items()],
        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in means.items()]))
    ordered = Window.orderBy(F.col(level).asc())
    below, above = F.lag("attrition_rate").over(ordered), F.lead("attrition_rate").over(ordered)
    peak = F.coalesce(below.isNotNull() & above.isNotNull()
                      & (F.col("attrition_rate") > below) & (F.col("attrition_rate") > above), F.lit(False))
    return per_level.select(level, "employees", "attrition_rate", peak.alias("is_peak"), *flag_rates, *means)
