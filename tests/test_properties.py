"""Properties over generated rows: dense keys under any partitioning, validity ranges that tile without
overlap, and a drill-down whose groups add up to the group they split."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.cleanse import close_versions
from strata.operators.drivers import decompose
from strata.operators.keys import with_surrogate_key

SPARK_SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

NULLABLE_TEXT = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


def _null_first(value):
    return (value is not None, value if value is not None else "")


@SPARK_SETTINGS
@given(rows=st.lists(st.tuples(NULLABLE_TEXT, st.integers(-3, 3)), max_size=40),
       parts=st.integers(1, 6), input_parts=st.integers(1, 4))
def test_surrogate_keys_are_one_to_n_in_order_under_any_partitioning(spark, rows, parts, input_parts):
    df = spark.createDataFrame(rows, "g string, v int").repartition(input_parts)
    keyed = with_surrogate_key(df, "k", ["g", "v"], num_partitions=parts).collect()
    assert sorted(r["k"] for r in keyed) == list(range(1, len(rows) + 1))
    in_key_order = [(r["g"], r["v"]) for r in sorted(keyed, key=lambda r: r["k"])]
    assert in_key_order == sorted(rows, key=lambda r: (_null_first(r[0]), r[1]))


@SPARK_SETTINGS
@given(versions=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["K1", "K2"])),
                                   st.one_of(st.none(), st.integers(0, 30)),
                                   st.one_of(st.none(), st.integers(0, 5))), max_size=30))
def test_validity_ranges_equal_a_walk_in_order(spark, versions):
    base = dt.datetime(2010, 1, 1)
    rows = [(i, key, None if day is None else base + dt.timedelta(days=day), tie, None)
            for i, (key, day, tie) in enumerate(versions)]
    df = spark.createDataFrame(rows, "id bigint, k string, start timestamp_ntz, t int, finish timestamp_ntz")

    closed = close_versions(df, ["k"], "start", "finish", ["t", "id"]).collect()
    ordered = sorted(rows, key=lambda r: (_null_first(r[1]), r[2] is not None, r[2] or base,
                                          r[3] is not None, r[3] or 0, r[0]))
    expected = []
    for here, after in zip(ordered, ordered[1:] + [None]):
        nxt = after[2] if after is not None and after[1] == here[1] else None
        expected.append(here[:4] + (None if nxt is None else nxt.date() - dt.timedelta(days=1),))
    assert sorted((tuple(r) for r in closed), key=repr) == sorted(expected, key=repr)


@SPARK_SETTINGS
@given(versions=st.lists(st.tuples(st.sampled_from(["K1", "K2", "K3"]), st.integers(0, 400)), max_size=25,
                         unique=True))
def test_validity_ranges_tile_without_overlap(spark, versions):
    base = dt.datetime(2010, 1, 1)
    rows = [(i, key, base + dt.timedelta(days=d), None) for i, (key, d) in enumerate(versions)]
    df = spark.createDataFrame(rows, "id bigint, k string, start timestamp_ntz, finish timestamp_ntz")
    closed = close_versions(df, ["k"], "start", "finish", ["id"]).collect()
    assert len(closed) == len(rows)
    by_key: dict[str, list] = {}
    for r in closed:
        by_key.setdefault(r["k"], []).append(r)
    for chain in by_key.values():
        chain.sort(key=lambda r: r["start"])
        for earlier, later in zip(chain, chain[1:]):
            assert earlier["finish"] == later["start"].date() - dt.timedelta(days=1)
            assert earlier["start"].date() <= earlier["finish"] < later["start"].date()
        assert chain[-1]["finish"] is None


@SPARK_SETTINGS
@given(rows=st.lists(st.tuples(NULLABLE_TEXT, st.sampled_from(["x", "y"]), st.integers(1, 3), st.booleans()),
                     min_size=1, max_size=40))
def test_drill_down_groups_add_up_to_the_group_they_split(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c int, left_company boolean")
    tree = decompose(df, F.col("left_company"), ["a", "b", "c"], depth=3, min_rows=1).collect()
    levels: dict[int, list] = {}
    for r in tree:
        levels.setdefault(r["level"], []).append(r)
    parent_rows = len(rows)
    for level in sorted(levels):
        per_dimension = Counter()
        for r in levels[level]:
            per_dimension[r["dimension"]] += r["rows"]
        assert set(per_dimension.values()) == {parent_rows}, (level, per_dimension)
        chosen = [r for r in levels[level] if r["chosen"]]
        assert len(chosen) <= 1
        if not chosen:
            break
        parent_rows = chosen[0]["rows"]
