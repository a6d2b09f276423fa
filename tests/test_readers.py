"""Readers: lazily built tables, and the CSV layout of the extracts on hand-written odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from strata.sources.readers import LazyFrames, read_csv_source
from strata.sources.writers import write_csv_source

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("qty", T.IntegerType())])


def test_lazy_frames_build_each_table_once_and_only_when_used(spark):
    calls = []

    def make(n):
        def build():
            calls.append(n)
            return spark.range(n)
        return build

    frames = LazyFrames({"a": make(1), "b": make(2)})
    assert list(frames) == ["a", "b"] and len(frames) == 2 and calls == []
    assert frames["b"].count() == 2 and frames["b"] is frames["b"]
    assert calls == [2]


def test_csv_keeps_spaces_reads_empty_as_null_and_quotes_as_text(spark, tmp_path):
    # made-up rows: surrounding spaces, an empty field, a quoted value and a header that names other columns
    path = tmp_path / "extract.csv"
    path.write_text('key,label,amount\n1, Ann ,3\n2,,\n3,"Bo",7\n')
    rows = sorted(tuple(r) for r in read_csv_source(spark, str(path), SCHEMA).collect())
    assert rows == [(1, " Ann ", 3), (2, None, None), (3, '"Bo"', 7)]


def test_csv_value_that_does_not_fit_its_type_fails_the_read(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("key,label,amount\n1,x,not-a-number\n")
    with pytest.raises(Exception):
        read_csv_source(spark, str(path), SCHEMA).collect()


def test_written_extracts_read_back_without_the_rows_set_aside(spark, tmp_path):
    # made-up rows: spaces, quotes, a backslash, empty and missing texts, and texts that the format cannot carry
    good = [(1, " Ann ", 3), (2, '"Bo"', None), (3, None, 4), (4, "a\\b#", 5), (None, None, None), (1, " Ann ", 3)]
    bad = [(5, "x,y", 1), (6, "line\nbreak", 1), (7, "line\rbreak", 1)]
    path = str(tmp_path / "out.csv")
    assert write_csv_source(spark.createDataFrame(good + bad + [(8, "", 9)], SCHEMA).repartition(2), path) == (7, 3)
    rows = [tuple(r) for r in read_csv_source(spark, path, SCHEMA).collect()]
    assert sorted(map(repr, rows)) == sorted(map(repr, [*good, (8, None, 9)]))
    with pytest.raises(Exception):
        write_csv_source(spark.range(1), path)
