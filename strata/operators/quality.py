"""Generic data-quality checks. Each returns the offending rows; an empty result means the check passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import date_lit
from strata.operators.joins import lookup_join


def key_violations(df: DataFrame, key: str, table_name: str, count_name: str = "row_count",
                   always_report_null: bool = True) -> DataFrame:
    """Key values held by more than one row, with their row counts.

    With ``always_report_null`` a NULL key is reported whatever its count (a primary key may not be NULL);
    otherwise NULL is an ordinary value. One aggregation, partial before the shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if always_report_null:
        cond = cond | F.col(key).isNull()
    return counts.where(cond).select(F.lit(table_name).alias("table_name"),
                                     F.col(key).cast("bigint").alias("key_value"), count_name)


def untrimmed(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Distinct (column, value) pairs whose value has a leading or trailing space, with row counts."""
    parts = [
        df.where(F.col(c) != F.trim(F.col(c)))
        .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count")
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def negative_or_missing(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is NULL or below zero."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0)).select(*keep)


def out_of_order(df: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """Rows where an earlier-expected column is later than its partner, for any pair; NULLs pass."""
    cond = None
    for early, late in pairs:
        c = F.coalesce(F.col(early) > F.col(late), F.lit(False))
        cond = c if cond is None else cond | c
    return df.where(cond).select(*keep)


def bad_int_dates(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """yyyyMMdd integers that are not positive eight-digit values in [lo, hi]; zero is shown as NULL."""
    c = F.col(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return df.where(bad).select(F.nullif(c, F.lit(0)).alias(col))


def inconsistent_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, qty, price) where amount != qty x price, any is NULL, or any is not positive."""
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = ((s.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
           | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0))
    return df.where(bad).select(amount, qty, price).distinct() \
        .orderBy(*[F.col(c).asc_nulls_first() for c in (amount, qty, price)])


def outside_dates(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Distinct non-NULL values of a date column before ``lo`` or after ``hi``."""
    c = F.col(col)
    return df.where((c < date_lit(lo)) | (c > date_lit(hi))).select(col).distinct().orderBy(col)


def domains(columns: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Distinct values of coded columns, as (column_name, value); NULL is a value.

    ``columns`` holds (table, column, label) triples; the label names the column in the output.
    """
    parts = [df.select(F.lit(label).alias("column_name"), F.col(col).cast("string").alias("value")).distinct()
             for df, col, label in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("column_name", F.col("value").asc_nulls_first())


def orphans(fact: DataFrame, links: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose key is NULL or missing from its dimension, for any (fact key, dimension, dim key).

    Each dimension contributes its distinct keys only, so repeated keys cannot multiply fact rows.
    """
    out = fact
    flags: list[Column] = []
    for i, (fact_key, dim, dim_key) in enumerate(links):
        marker = f"__found_{i}"
        keys = dim.select(F.col(dim_key).alias(f"__key_{i}")).distinct().withColumn(marker, F.lit(True))
        out = lookup_join(out, keys, F.col(fact_key) == F.col(f"__key_{i}"), "left")
        flags.append(F.col(marker).isNull())
    cond = flags[0]
    for f in flags[1:]:
        cond = cond | f
    return out.where(cond).select(*fact.columns)


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that occur more than once (NULL counts as a value)."""
    return df.groupBy(col).count().where(F.col("count") > 1)
