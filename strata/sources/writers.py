"""Extracts written as the source systems deliver them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.readers import CSV_OPTIONS


def write_csv_source(df: DataFrame, path: str) -> tuple[int, int]:
    """Write ``df`` as CSV files that ``read_csv_source`` reads back; returns the rows (written, set aside).

    The format has no quoting, so a row with a comma or a line break inside a text cannot be carried. Such rows are set aside and
    counted, not written. Empty texts come back as NULL. ``path`` must not exist.
    """
    broken = F.lit(False)
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            broken = broken | F.coalesce(F.col(f"`{field.name}`").rlike("[,\r\n]"), F.lit(False))
    counts = Observation(f"csv_{uuid.uuid4().hex[:8]}")
    checked = df.withColumn("__broken", broken).observe(
        counts, F.count_if(~F.col("__broken")).alias("written"), F.count_if("__broken").alias("set_aside"))
    checked.where("NOT __broken").drop("__broken").write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue="").csv(path)
    return counts.get["written"], counts.get["set_aside"]
