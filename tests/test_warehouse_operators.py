"""Warehouse operators on small hand-built rows with a hot key, NULL keys and unmatched keys, against
brute-force Python.

The hot key holds a third of the rows. The shuffle path of the lookup join is forced, since at this size
Spark would otherwise broadcast.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import first_per_key
from strata.operators.keys import with_surrogate_key
from strata.plans.gold import fact_sales

SALES_SCHEMA = ("sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, "
                "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")


def _sales_rows(n: int = 300, seed: int = 5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            prd, cust = "HOT-1", 7                       # the hot product and customer: a third of all lines
        else:
            prd = rnd.choice(["P-1", "P-2", "P-3", "GONE", None])
            cust = rnd.choice([1, 2, 3, 4, 999, None])   # 999 has no customer row
        day = dt.date(2012, 1, 1) + dt.timedelta(days=i % 50)
        rows.append((f"SO{i // 2}", prd, cust, day, day + dt.timedelta(days=7), day + dt.timedelta(days=12),
                     10 * (i % 4 + 1), i % 4 + 1, 10))
    return rows


@pytest.fixture()
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _fact_case(spark):
    sales_rows = _sales_rows()
    products = {"HOT-1": 1, "P-1": 2, "P-2": 3, "P-3": 4}
    customers = {7: 10, 1: 11, 2: 12, 3: 13, 4: 14}
    sales = spark.createDataFrame(sales_rows, SALES_SCHEMA)
    prod = spark.createDataFrame(list(products.items()), "product_number string, product_key bigint")
    cust = spark.createDataFrame(list(customers.items()), "customer_id int, customer_key bigint")
    expected = sorted(((r[0], products.get(r[1]), customers.get(r[2])) + tuple(r[3:]) for r in sales_rows), key=repr)
    return sales, prod, cust, expected


def _fact_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fact_keys_by_broadcast_match_brute_force(spark):
    sales, prod, cust, expected = _fact_case(spark)
    fact = fact_sales(sales, prod, cust)
    fact.collect()  # the strategy is chosen while the query runs
    assert "BroadcastHashJoin" in fact._jdf.queryExecution().executedPlan().toString()
    assert _fact_rows(fact) == expected


def test_fact_keys_by_shuffle_match_brute_force(spark, no_broadcast):
    sales, prod, cust, expected = _fact_case(spark)
    fact = fact_sales(sales, prod, cust)
    got = _fact_rows(fact)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert got == expected
    assert sum(1 for r in got if r[2] == 10) == 100


def test_surrogate_keys_follow_the_order_with_a_hot_value_and_nulls(spark):
    rnd = random.Random(11)
    rows = [("hot" if i % 3 == 0 else rnd.choice(["a", "m", "z", None]), i) for i in range(240)]
    df = spark.createDataFrame(rows, "grp string, id int")
    keyed = with_surrogate_key(df, "k", ["grp", "id"], num_partitions=5).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert sorted(r["k"] for r in keyed) == list(range(1, len(rows) + 1))
    by_key = {r["k"]: (r["grp"], r["id"]) for r in keyed}
    assert [by_key[k] for k in range(1, len(rows) + 1)] == expected


def test_first_per_key_on_a_hot_key(spark):
    rnd = random.Random(3)
    rows = [(1 if i % 3 == 0 else rnd.randint(2, 9), rnd.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v int, id int")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], [F.col("v").desc(), F.col("id").asc()]).collect())
    best = {}
    for k, v, i in rows:
        if k not in best or (-v, i) < (-best[k][1], best[k][2]):
            best[k] = (k, v, i)
    assert got == sorted(best.values())


def test_surrogate_keys_over_a_large_group_of_copies(spark):
    rows = [("copy", 1)] * 120 + [(chr(97 + i % 26), i) for i in range(240)]
    df = spark.createDataFrame(rows, "grp string, id int").repartition(6)
    keyed = with_surrogate_key(df, "k", ["grp", "id"], num_partitions=4).collect()
    expected = sorted(rows)
    assert sorted(r["k"] for r in keyed) == list(range(1, len(rows) + 1))
    by_key = {r["k"]: (r["grp"], r["id"]) for r in keyed}
    assert [by_key[k] for k in range(1, len(rows) + 1)] == expected
