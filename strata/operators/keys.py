"""Dense surrogate keys 1..N in a given order, numbered in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

_PID = "__sk_partition"
_IDX = "__sk_index"
_OFFSET = "__sk_offset"
_SALT = "__sk_salt"


def with_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by`` (ascending, NULLs first), equal to a global ``row_number``.

    A global window would sort every row in one task. Instead the rows are range-partitioned on the whole
    sort key and sorted within each partition; each row records its partition and position there, and the
    result is materialized so those positions are fixed. A running total of the partition sizes (one row
    per partition, broadcast) then turns positions into global numbers.

    Rows equal on the whole sort key are interchangeable, so the last sort column is the partition the row
    comes from: a large group of them (say, copies holding a third of all rows, spread over the input) is
    split over several range partitions instead of one, while rows that differ on the sort key keep their
    order. The input partition is fixed for every row, so a retried task after a lost executor sends each
    row where the first attempt did.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in order_by] + [F.col(_SALT)]
    pid = F.spark_partition_id().cast("bigint")
    positioned = (df.withColumn(_SALT, F.spark_partition_id())
                  .repartitionByRange(n, *sort_cols)
                  .sortWithinPartitions(*sort_cols)
                  .withColumns({_PID: pid,
                                _IDX: F.monotonically_increasing_id() - F.shiftleft(pid, 33)}))
    frozen = materialize(positioned)
    sizes = frozen.groupBy(_PID).agg(F.count(F.lit(1)).alias("__sk_rows"))
    offsets = sizes.select(
        _PID,
        F.coalesce(F.sum("__sk_rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias(_OFFSET))
    keyed = frozen.join(F.broadcast(offsets), _PID)
    return keyed.select((F.col(_OFFSET) + F.col(_IDX) + 1).cast("bigint").alias(name), *[F.col(f"`{c}`") for c in df.columns])


def extract_dimension(df: DataFrame, col: str, key_name: str) -> tuple[DataFrame, DataFrame]:
    """Split attribute ``col`` of ``df`` into a dimension and key the rows by it.

    The dimension holds the distinct non-NULL values of ``col`` with ``key_name`` = 1..N in ascending
    (binary) order, the same as a dense rank. It is joined back to ``df``, so every row gains ``key_name``;
    a NULL value gets a NULL key. Returns (dimension, keyed rows).

    The values are numbered in parallel, so their number may grow with the data.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    dim = with_surrogate_key(values, key_name, [col]).select(key_name, col)
    keyed = df.join(dim.withColumnRenamed(col, "__dim_value"), F.col(col) == F.col("__dim_value"), "left")
    return dim, keyed.drop("__dim_value")
