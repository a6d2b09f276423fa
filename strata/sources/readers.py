"""Typed readers for raw extracts (CSV or Parquet) and for saved warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import ALL_SOURCES


# The source systems' delivery format.
CSV_OPTIONS = {"header": True, "sep": ",", "quote": "", "escape": "", "mode": "FAILFAST", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "enforceSchema": True, "dateFormat": "yyyy-MM-dd",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSS]"}


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` to ``schema`` by position.

    Extra trailing columns are an error, as in a fixed-layout bulk load; so is a missing column.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"source has {len(df.columns)} columns, schema declares {len(schema.fields)}")
    return df.select([
        F.col(f"`{src}`").cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def read_csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Comma-separated file with one header line, bound by position to ``schema``.

    Surrounding spaces are kept, an empty field is NULL, quotes are ordinary characters, and a value that
    does not fit its declared type fails the read.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_source(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read one raw extract with its declared schema. ``fmt`` is 'csv' or 'parquet'; by default the suffix decides."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_csv_source(spark, path, schema)
    return bind_by_position(spark.read.parquet(path), schema)


def source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of extract ``name`` in a folder holding ``name.parquet`` or ``name.csv`` (Parquet when both exist), on any
    filesystem Spark can read."""
    parquet, csv = (f"{source_dir.rstrip('/')}/{name}.{kind}" for kind in ("parquet", "csv"))
    return csv if not _exists(spark, parquet) and _exists(spark, csv) else parquet


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, not a folder of files."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile()


def source_state(spark: SparkSession, source_dir: str, name: str) -> str:
    """The files of an extract with their sizes and modification times: it changes when the extract is replaced.

    Fails with FileNotFoundError if the extract is missing.
    """
    path = source_path(spark, source_dir, name)
    if not _exists(spark, path):
        raise FileNotFoundError(f"no extract {path}")
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(where, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return "|".join(sorted(found))


def read_named_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read extract ``name`` from ``source_dir`` with the declared schema of that extract."""
    return read_source(spark, source_path(spark, source_dir, name), ALL_SOURCES[name])


class LazyFrames(Mapping):
    """Named DataFrames, each built on first access and kept.

    Building a DataFrame over files can run a job (a Parquet reader reads a footer for the column names), so
    a query that uses two of six tables should only pay for those two.
    """

    def __init__(self, factories: Mapping[str, Callable[[], DataFrame]]):
        self._factories = dict(factories)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._factories[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)


def read_sources(spark: SparkSession, source_dir: str, names=None) -> LazyFrames:
    """All (or the named) extracts of ``source_dir`` as typed DataFrames, each read when first used."""
    return LazyFrames({name: (lambda n=name: read_named_source(spark, source_dir, n)) for name in (names or ALL_SOURCES)})
