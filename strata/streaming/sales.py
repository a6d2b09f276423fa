"""Incremental load of sales lines: each delivery is cleaned and added once.

The deliveries are read as a stream of files. The stream's checkpoint remembers which files have been taken in, and the saved
table keeps a log of the batches that were written completely. A run that stops at any point is therefore finished by the next
one: files of a stopped batch are written again under the same batch number, and readers never see the remains of the first try.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans.silver import clean_sales
from strata.sources.readers import CSV_OPTIONS, bind_by_position, is_file
from strata.sources.schemas import CRM_SALES_DETAILS


def read_arrivals(spark: SparkSession, deliveries: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales lines of all files at ``deliveries`` as a stream: a folder, or one file, of Parquet or (``.csv``) CSV.

    Columns are bound by position. A file counts as new by its name, so every delivery needs its own.
    """
    reader = spark.readStream if files_per_batch is None else spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = deliveries.rstrip("/").rpartition("/")
    if is_file(spark, deliveries):  # a stream reads folders
        reader = reader.option("pathGlobFilter", name)
    else:
        folder = deliveries
    if name.lower().endswith(".csv"):
        return reader.schema(CRM_SALES_DETAILS).options(**CSV_OPTIONS).csv(folder)
    written = spark.read.parquet(deliveries).schema
    return bind_by_position(reader.schema(written).parquet(folder), CRM_SALES_DETAILS)


def add_new_sales(spark: SparkSession, deliveries: str, table: str, loaded_at: dt.datetime | None = None,
                  files_per_batch: int | None = None) -> int:
    """Clean the lines that arrived since the last run and add them to the saved table; returns how many there were.

    Every line is kept, repeated and late ones too, and is stamped with the time of the run that adds it. Lines loaded earlier are
    neither read nor written again. ``files_per_batch`` bounds what one batch takes in, so that a first load of a long history
    is committed in steps. Only one run may load a table at a time.
    """
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    query = (clean_sales(read_arrivals(spark, deliveries, files_per_batch), stamp).writeStream
             .format("parquet").outputMode("append").option("checkpointLocation", f"{table}/checkpoint")
             .trigger(availableNow=True).start(f"{table}/lines"))
    query.awaitTermination()
    return sum(p["numInputRows"] for p in query.recentProgress)


def read_sales(spark: SparkSession, table: str) -> DataFrame:
    """The saved sales lines of all complete batches."""
    return spark.read.parquet(f"{table}/lines")
