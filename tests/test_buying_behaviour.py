"""Margins, baskets, cohorts, customer history and the tie-out of sales, with values worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.plans.gold import Star
from strata.plans.silver import clean_customers, customer_history
from strata.sources.schemas import CRM_CUST_INFO

FACT = "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int"


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def _star(spark, lines) -> Star:
    products = spark.createDataFrame([(k, f"product {k}") for k in range(1, 6)], "product_key bigint, product_name string")
    return Star(customers=None, products=products, sales=spark.createDataFrame(lines, FACT).repartition(3))


def test_customer_periods_have_no_gaps_and_end_with_the_current_row(spark):
    rows = [(1, "AW1", " Ann ", "Lee", "S", "f", day("2020-01-01")), (1, "AW1", "Ann", "Ray", "m ", "F", day("2021-03-01")),
            (1, "AW1", "Zoe", "Ray", "M", "F", day("2021-03-01")), (1, "AW1", "Old", "Lee", None, None, None),
            (2, "AW2", "Bo", None, "x", "M", None), (2, "AW2", "Al", None, "S", "M", None), (None, "AW3", "No", "Id", "S", "M", day("2020-01-01"))]
    info = spark.createDataFrame(rows * 3, CRM_CUST_INFO).repartition(4)
    got = sorted((tuple(r) for r in customer_history(info).collect()), key=lambda r: (r[0], str(r[6])))
    assert got == [(1, "AW1", "Ann", "Lee", "Single", "Female", day("2020-01-01"), day("2021-02-28"), False),
                   (1, "AW1", "Ann", "Ray", "Married", "Female", day("2021-03-01"), None, True),
                   (2, "AW2", "Al", None, "Single", "Male", None, None, True)]
    newest = {tuple(r)[:7] for r in clean_customers(info, dt.datetime(2024, 1, 1)).collect()}
    assert {r[:7] for r in got if r[8]} == newest
