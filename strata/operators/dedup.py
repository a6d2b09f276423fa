"""Deduplication: exact copies, and one preferred row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows (map-side partial dedup, then one shuffle on all columns)."""
    return df.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], drop_null_keys: bool = False) -> DataFrame:
    """Keep the first row per key under ``order_by``.

    ``order_by`` must break every tie (end it with the remaining columns) so the kept row is deterministic.
    The rank filter lets Spark insert a per-partition group limit before the shuffle, so a key that holds
    a large share of rows is cut down to one row per map task before it moves.
    """
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__first_per_key_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_by: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Drop NULL keys and keep the newest row per key; NULL dates lose, then the smallest tie-breakers win."""
    order = [F.col(newest_by).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    return first_per_key(df, keys, order, drop_null_keys=True)
