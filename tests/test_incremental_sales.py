"""The incremental sales load: lines are added once, however they arrive and wherever a run stops."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strata.plans.silver import clean_sales
from strata.sources.schemas import CRM_SALES_DETAILS
from strata.streaming.sales import add_new_sales, read_sales

NOON = dt.datetime(2024, 5, 1, 12)
# Made-up lines: a repeated one, a late one with an early date, an impossible date and a missing amount.
LINES = [("SO1", "P1", 1, 20230105, 20230106, 20230110, 10, 1, 10), ("SO1", "P1", 1, 20230105, 20230106, 20230110, 10, 1, 10),
         ("SO2", "P2", 2, 20230231, 20230301, 20230305, None, 2, 7), ("SO3", "P1", -1, 20190101, None, 0, 5, 1, 5),
         ("SO4", "P3", 3, 20231231, 20240101, 20240105, -8, 2, None)]


def _deliver(spark, folder: Path, name: str, lines) -> None:
    pq.write_table(spark.createDataFrame(lines, CRM_SALES_DETAILS).toArrow(), folder / f"{name}.parquet")


def _saved(spark, table: str) -> Counter:
    return Counter(tuple(r) for r in read_sales(spark, table).drop("dwh_create_date").collect())


@pytest.fixture()
def expected(spark):
    return Counter(tuple(r) for r in clean_sales(spark.createDataFrame(LINES, CRM_SALES_DETAILS), NOON).drop("dwh_create_date").collect())


def test_each_delivery_is_added_once_and_keeps_its_load_time(spark, tmp_path, expected):
    folder, table = tmp_path / "deliveries", str(tmp_path / "table")
    folder.mkdir()
    _deliver(spark, folder, "b", LINES[3:])
    assert add_new_sales(spark, str(folder), table, NOON) == 2
    _deliver(spark, folder, "a", LINES[:1])
    _deliver(spark, folder, "c", LINES[1:3])
    before = {p.name: p.stat().st_mtime_ns for p in Path(table, "lines").glob("*.parquet")}
    assert add_new_sales(spark, str(folder), table, NOON + dt.timedelta(days=1), files_per_batch=1) == 3
    assert add_new_sales(spark, str(folder), table, NOON + dt.timedelta(days=2)) == 0
    assert _saved(spark, table) == expected
    assert all(Path(table, "lines", name).stat().st_mtime_ns == at for name, at in before.items())
    stamps = Counter(r[0] for r in read_sales(spark, table).select("dwh_create_date").collect())
    assert stamps == {NOON: 2, NOON + dt.timedelta(days=1): 3}


@pytest.mark.parametrize("logged", [False, True], ids=["before the table's log", "before the stream's"])
def test_a_run_stopped_between_write_and_commit_loses_and_repeats_nothing(spark, tmp_path, expected, logged):
    folder, table = tmp_path / "deliveries", tmp_path / "table"
    folder.mkdir()
    _deliver(spark, folder, "a", LINES[:2])
    add_new_sales(spark, str(folder), str(table), NOON)
    _deliver(spark, folder, "b", LINES[2:])
    add_new_sales(spark, str(folder), str(table), NOON)
    # Put back the state of a run that wrote its files and stopped before one of its two commits.
    stopped = [table / "checkpoint" / "commits" / "1"] + ([] if logged else [table / "lines" / "_spark_metadata" / "1"])
    for commit in stopped:
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
    if not logged:
        assert sum(_saved(spark, str(table)).values()) == 2  # the files of the stopped batch are not seen
    add_new_sales(spark, str(folder), str(table), NOON)
    assert _saved(spark, str(table)) == expected


def test_one_file_among_others_and_csv_deliveries(spark, tmp_path, expected):
    _deliver(spark, tmp_path, "crm_sales_details", LINES)
    pq.write_table(spark.range(3).toArrow(), tmp_path / "other.parquet")
    add_new_sales(spark, str(tmp_path / "crm_sales_details.parquet"), str(tmp_path / "one"), NOON)
    assert _saved(spark, str(tmp_path / "one")) == expected

    csv = tmp_path / "sales.csv"
    csv.write_text("\n".join([",".join(CRM_SALES_DETAILS.names), *[",".join("" if v is None else str(v) for v in row) for row in LINES]]) + "\n")
    add_new_sales(spark, str(csv), str(tmp_path / "two"), NOON)
    assert _saved(spark, str(tmp_path / "two")) == expected
