"""Joins of a large table to a lookup, and to the version of a lookup that was valid on a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, on: Column | str | list, how: str = "left") -> DataFrame:
    """Join ``left`` to a lookup ``right`` and leave the strategy to Spark.

    Adaptive execution measures ``right`` while the query runs: it broadcasts a small one, which leaves ``left`` where it
    is, and otherwise shuffles both and splits the partitions of hot keys.
    """
    return left.join(right, on, how)


def with_valid_version(df: DataFrame, versions: DataFrame, key: tuple[str, str], at: str, valid: tuple[str, str],
                       newest_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``version``: ``values`` of the row of ``versions`` whose period holds the date ``at``, NULL if there is none.

    ``key`` names the key in both tables; ``valid`` the first and the last day of a period, where a NULL last day is open. Of several
    versions the greatest by ``newest_by`` counts. Rows of ``df`` must be unique, so reduce it to its keys and dates first: then the
    join's size depends on days and versions, not on the rows of a hot key.
    """
    start, end = (F.col(f"__{c}") for c in ("start", "end"))
    periods = versions.select(F.col(key[1]).alias("__key"), F.col(valid[0]).alias("__start"), F.col(valid[1]).alias("__end"),
                              F.struct(*newest_by, *[c for c in values if c not in newest_by]).alias("__version"))
    held = (F.col(key[0]) == F.col("__key")) & (start <= F.col(at)) & (end.isNull() | (end >= F.col(at)))
    return df.join(periods, held, "left").groupBy(*df.columns).agg(F.max("__version").alias("version"))
