"""Generic analytic operators: breakdowns, top-k, rank filters, running and period comparisons, bands, shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import int_div


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def breakdown(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Group by ``by`` (NULL is a group) and compute named measures; optionally sort the (small) result.

    Aggregates are partial before the shuffle, so a hot group costs one row per map task.
    """
    out = df.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])
    return out.orderBy(*order_by) if order_by else out


def by_measure_desc(measure: str, keys: Sequence[str]) -> list[Column]:
    """Sort order: ``measure`` descending (NULLs last), then keys ascending (NULLs first) to break ties."""
    return [F.col(measure).desc_nulls_last()] + [_asc(k) for k in keys]


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under ``order`` (a per-partition top-k, then one merge: no full sort)."""
    return df.orderBy(*order).limit(n)


def rank_at_most(df: DataFrame, value: str, n: int, rank_name: str, within: Sequence[str] = (),
                 descending: bool = True) -> DataFrame:
    """Rows whose ``rank()`` by ``value`` (ties share a rank, the next one skips) is at most ``n``.

    The filter on the rank lets Spark keep only the leading rows of each partition before the window's
    shuffle.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    w = Window.partitionBy(*within).orderBy(order) if within else Window.orderBy(order)
    tmp = "__rank"
    return (df.withColumn(tmp, F.rank().over(w)).where(F.col(tmp) <= n)
            .withColumn(rank_name, F.col(tmp).cast("int")).drop(tmp))


def running_totals(df: DataFrame, order_col: str, sums: Mapping[str, str], truncated_means: Mapping[str, str]) -> DataFrame:
    """Add running sums, and running truncated means, ordered by ``order_col``.

    Meant for already aggregated input (one row per period): the window has no partition key.
    """
    w = Window.orderBy(_asc(order_col)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {name: F.sum(src).over(w).cast("bigint") for name, src in sums.items()}
    cols.update({name: int_div(F.sum(src).over(w), F.count(src).over(w)) for name, src in truncated_means.items()})
    return df.withColumns(cols)


def compare_periods(df: DataFrame, entity: str, period: str, value: str) -> DataFrame:
    """Compare each (period, entity) value with the entity's own mean and with its previous listed period.

    Both windows share the partitioning by ``entity`` and so one shuffle.
    """
    whole = Window.partitionBy(entity)
    ordered = Window.partitionBy(entity).orderBy(_asc(period))
    avg_value = int_div(F.sum(value).over(whole), F.count(F.lit(1)).over(whole))
    prev_value = F.lag(value).over(ordered)
    diff_avg = F.col(value) - F.col("avg_sales")
    diff_py = F.col(value) - F.col("py_sales")
    return (df.withColumns({"avg_sales": avg_value, "py_sales": prev_value})
            .withColumns({"diff_avg": diff_avg, "diff_py": diff_py})
            .withColumns({
                "avg_change": F.when(F.col("diff_avg") > 0, "Above Avg").when(F.col("diff_avg") < 0, "Below Avg").otherwise("Avg"),
                "py_change": F.when(F.col("diff_py") > 0, "Increase").when(F.col("diff_py") < 0, "Decrease").otherwise("No Change"),
            }))


def band(c: Column | str, bands: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """Label of the first band whose condition holds; ``otherwise`` when none does (NULL included)."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def with_share_of_total(df: DataFrame, value: str, total_name: str) -> DataFrame:
    """Add the total of ``value`` over all rows (for aggregated input: a window with no partition key)."""
    return df.withColumn(total_name, F.sum(value).over(Window.partitionBy()).cast("bigint"))


def previous_in_order(df: DataFrame, value: str, order_col: str, name: str) -> DataFrame:
    """Add ``value`` of the preceding row ordered by ``order_col`` (aggregated input, no partition key)."""
    return df.withColumn(name, F.lag(value).over(Window.orderBy(_asc(order_col))))
