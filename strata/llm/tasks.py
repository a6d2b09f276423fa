"""Python work on the batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.session import ship_package


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` with this package's modules at hand on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)
