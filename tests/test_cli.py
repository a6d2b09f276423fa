"""The command line: job discovery and running a job into an output folder."""

from __future__ import annotations

import os

from strata import jobs
from strata.__main__ import main


def test_registry_holds_the_jobs_and_nothing_else():
    names = jobs.registry()
    for name in ["report_customers", "warehouse_refresh", "key_influencers", "csv_ingest", "profile_columns"]:
        assert name in names
    assert "warehouse_root" not in names and "registry" not in names


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(jobs.registry())


def test_run_writes_the_whole_result(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "kpis")
    assert main(["run", "kpi_report", folder, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = jobs.kpi_report(spark, folder)
    assert written.columns == expected.columns
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
