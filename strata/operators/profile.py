"""Table and column profiles computed from the data (row counts, NULL counts, text lengths)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per (schema, table, DataFrame) triple: table_schema, table_name, table_type, rows."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(schema).alias("table_schema"), F.lit(name).alias("table_name"), F.lit("TABLE").alias("table_type"),
            "rows")
        for schema, name, df in tables
    ])


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column in schema order: type name, NULL count and longest string (code points).

    All measures of a table come from a single aggregation; ``inline`` then turns its one row into a row per
    column, so only the schema is handled on the driver.
    """
    aggs = []
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.max(F.char_length(c)).cast("int").alias(f"l{i}"))
            length = F.col(f"l{i}")
        else:
            length = F.lit(None).cast("int")
        entries.append(F.struct(F.lit(i).alias("position"), F.lit(field.name).alias("column_name"),
                                F.lit(field.dataType.simpleString()).alias("data_type"),
                                F.col(f"n{i}").cast("bigint").alias("nulls"), length.alias("max_length")))
    summary = df.agg(*aggs)
    rows = summary.select(F.inline(F.array(*entries)))
    return rows.select(F.lit(table_name).alias("table_name"), "column_name", "data_type", "nulls", "max_length",
                       "position")


def columns_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Column profiles of several tables, in table then column order."""
    out = _union([column_profile(df, name).withColumn("table_order", F.lit(i)) for i, (name, df) in enumerate(tables)])
    return out.orderBy("table_order", "position").drop("table_order", "position")
