"""Generic cleansing operators: projections over one table, plus version closing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import date_lit, parse_yyyymmdd, timestamp_ntz_lit
from strata.functions.numbers import int_div
from strata.functions.text import decode, remove_all, strip_prefix, substring_from, trim_spaces
from strata.operators.keys import with_surrogate_key


def _replace(df: DataFrame, exprs: Mapping) -> DataFrame:
    """Replace columns in place, every expression seeing the input columns (one projection)."""
    return df.select([exprs[c].alias(c) if c in exprs else F.col(f"`{c}`") for c in df.columns])


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces from ``cols``."""
    return _replace(df, {c: trim_spaces(c) for c in cols})


def decode_column(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "n/a",
                  keep_unmatched: bool = False) -> DataFrame:
    """Replace codes in ``col`` by labels (trimmed, case-insensitive); see ``strata.functions.decode``."""
    return _replace(df, {col: decode(col, mapping, default, keep_unmatched)})


def split_key(df: DataFrame, col: str, head_len: int, head_name: str, tail_from: int,
              head_sep: tuple[str, str] = ("-", "_")) -> DataFrame:
    """Split a composite key: its first ``head_len`` characters (separator swapped) become ``head_name``,
    inserted before ``col``, and ``col`` keeps characters from ``tail_from`` on."""
    head = F.replace(F.substring(col, 1, head_len), F.lit(head_sep[0]), F.lit(head_sep[1]))
    out = []
    for c in df.columns:
        if c == col:
            out += [head.alias(head_name), substring_from(col, tail_from).alias(col)]
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(out)


def conform_key(df: DataFrame, col: str, prefix: str | None = None, remove: str | None = None) -> DataFrame:
    """Align ids across systems: drop one leading ``prefix`` (any case) and/or remove every ``remove``."""
    expr = F.col(col)
    if prefix:
        expr = strip_prefix(expr, prefix)
    if remove:
        expr = remove_all(expr, remove)
    return _replace(df, {col: expr})


def close_versions(df: DataFrame, keys: Sequence[str], start: str, end: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Set ``end`` to one day before the next version's ``start`` within ``keys``; NULL for the last version.

    Versions are ordered by ``start`` then ``tie_breakers`` (ascending, NULLs first). Every row gets its dense
    position in (keys, start, tie-breakers) order, numbered in parallel, and the next version is the row at the following
    position with the same key: a join on a unique position, so a key that holds most rows does not meet in one task.
    """
    positioned = with_surrogate_key(df, "__version_pos", [*keys, start, *tie_breakers])
    following = positioned.select((F.col("__version_pos") - 1).alias("__prior_pos"),
                                  *[F.col(k).alias(f"__next_{k}") for k in keys],
                                  F.col(start).cast("date").alias("__next_start"))
    same_key = F.col("__version_pos") == F.col("__prior_pos")
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"__next_{k}"))
    joined = positioned.join(following, same_key, "left")
    return joined.select([F.date_sub(F.col("__next_start"), 1).alias(c) if c == end else F.col(f"`{c}`")
                          for c in df.columns])


def parse_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn yyyyMMdd integers into dates; anything that is not a real eight-digit date becomes NULL."""
    return _replace(df, {c: parse_yyyymmdd(c) for c in cols})


def repair_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Recompute a missing, non-positive or inconsistent amount as qty x |price|, and a missing or
    non-positive price as the raw amount / qty (truncated). Both read the raw input values."""
    s, q, p = (F.col(c).cast("bigint") for c in (amount, qty, price))
    expected = q * F.abs(p)
    new_amount = F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)
    new_price = F.when(p.isNull() | (p <= 0), int_div(s, q)).otherwise(p)
    types = dict(df.dtypes)
    return _replace(df, {amount: new_amount.cast(types[amount]), price: new_price.cast(types[price])})


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the named columns by constants."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def null_after(df: DataFrame, col: str, as_of) -> DataFrame:
    """NULL out values of ``col`` later than ``as_of`` (impossible future dates)."""
    return _replace(df, {col: F.when(F.col(col) <= date_lit(as_of), F.col(col))})


def to_date_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep only the date part of timestamp columns."""
    return _replace(df, {c: F.col(c).cast("date") for c in cols})


def stamp_load_time(df: DataFrame, loaded_at, col: str = "dwh_create_date") -> DataFrame:
    """Append the load timestamp as a TIMESTAMP_NTZ column."""
    return df.withColumn(col, timestamp_ntz_lit(loaded_at))


_ORDERABLE = (T.NumericType, T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType,
              T.BinaryType)


def constant_columns(df: DataFrame) -> list[str]:
    """Columns holding a single value over all rows of ``df``; NULL counts as a value of its own.

    A column is constant when it is entirely NULL, or has no NULL and its minimum equals its maximum. All
    columns are measured in one aggregation whose single row comes back to the driver. Columns of nested
    types are never reported.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, _ORDERABLE)]
    if not fields:
        return []
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append((F.count(c) == 0).alias(f"e{i}"))
        aggs.append(((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))).alias(f"s{i}"))
    row = df.agg(*aggs).collect()[0]
    return [f.name for i, f in enumerate(fields) if row[f"e{i}"] or row[f"s{i}"]]


def drop_constant_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` without its constant columns (see ``constant_columns``), and the names dropped."""
    dropped = constant_columns(df)
    return df.drop(*dropped), dropped


def with_ordinal(df: DataFrame, col: str, labels: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of ``col`` in ``labels`` (exact match); other values and NULL get NULL."""
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = F.col(col) == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return df.withColumn(name, expr.cast("int"))
