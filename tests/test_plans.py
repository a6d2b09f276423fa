"""Physical plans of every named job: no Python evaluation, and no window without a partition key over
rows that were not aggregated first (such a window runs in one task over its whole input).

Plans are read after the job ran, so adaptive execution has fixed its final plan; query stages are
unwrapped to the plans inside them.
"""

from __future__ import annotations

import os

import pytest

from strata import jobs

PYTHON_NODES = ("Python", "Pandas", "ArrowEval")
AGGREGATES = {"HashAggregate", "ObjectHashAggregate", "SortAggregate"}
WINDOWS = {"Window", "WindowGroupLimit"}


def _children(node):
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    if kind.endswith("QueryStageExec"):
        return [node.plan()]
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def plan_problems(df) -> list[str]:
    """What is wrong with the executed plan of ``df`` (run first); empty when nothing is."""
    problems = []
    for node in _walk(df._jdf.queryExecution().executedPlan()):
        name = node.nodeName()
        if any(p in name for p in PYTHON_NODES):
            problems.append(f"Python evaluation: {name}")
        if name in WINDOWS and node.partitionSpec().isEmpty():
            if not any(n.nodeName() in AGGREGATES for n in _walk(node)):
                problems.append(f"{name} without a partition key over unaggregated rows")
    return problems


def test_the_walker_finds_an_unaggregated_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(20).withColumn("r", F.row_number().over(Window.orderBy("id")))
    df.collect()
    assert plan_problems(df) == ["Window without a partition key over unaggregated rows"]
    grouped = spark.range(20).groupBy((F.col("id") % 3).alias("g")).count()
    ranked = grouped.withColumn("r", F.row_number().over(Window.orderBy("g")))
    ranked.collect()
    assert plan_problems(ranked) == []


@pytest.mark.parametrize("name", sorted(jobs.registry()))
def test_job_plan_stays_on_the_jvm_and_windows_are_partitioned(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, "sf0.001")
    if name == "csv_ingest":
        # this job reads the CSV form of the sales extract, so the test writes one from the Parquet extract
        spark.read.parquet(f"{folder}/crm_sales_details.parquet").write.option("header", True) \
            .csv(str(tmp_path / "crm_sales_details.csv"))
        folder = str(tmp_path)
    df = jobs.registry()[name](spark, folder)
    df.collect()
    assert plan_problems(df) == []
