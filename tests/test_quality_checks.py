"""Every data-quality check stays silent on clean hand-built tables and fires on one planted defect.

The clean tables are a two-customer, two-product warehouse made up for the test; each defect changes one
source row (or adds one) and must be reported by its check and counted by the summary report.
"""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import checks
from strata.plans.gold import dim_customers, dim_products, fact_sales
from strata.plans.silver import clean_all
from strata.sources.schemas import WAREHOUSE_SOURCES

AS_OF = dt.date(2024, 1, 1)
LOADED_AT = dt.datetime(2024, 1, 1)
TS = dt.datetime(2011, 1, 1)

CLEAN = {
    "crm_cust_info": [(1, "AW01", " Ann ", "Lee", "M", "F", dt.date(2011, 1, 1)),
                      (2, "AW02", "Bob", "Ray", "S", "M", dt.date(2011, 2, 1))],
    "crm_prd_info": [(10, "CO-RF-FR-R92B-58", "Frame", 100, "R", TS, None),
                     (11, "AC-HE-HL-U509", "Helmet", 20, "S", TS, None)],
    "crm_sales_details": [("SO1", "FR-R92B-58", 1, 20120105, 20120112, 20120117, 100, 1, 100),
                          ("SO2", "HL-U509", 2, 20120106, 20120113, 20120118, 40, 2, 20)],
    "erp_cust_az12": [("NASAW01", dt.date(1980, 5, 1), "F"), ("AW02", dt.date(1975, 3, 3), "Male")],
    "erp_loc_a101": [("AW-01", "DE"), ("AW-02", "US")],
    "erp_px_cat_g1v2": [("CO_RF", "Components", "Road Frames", "Yes"), ("AC_HE", "Accessories", "Helmets", "No")],
}


def _replace(source, index, row):
    return {**CLEAN, source: [row if i == index else r for i, r in enumerate(CLEAN[source])]}


def _add(source, row):
    return {**CLEAN, source: CLEAN[source] + [row]}


# check -> (planted tables, summary rows (check, table) that must count it)
DEFECTS = {
    "check_primary_key": (_add("crm_cust_info", (1, "AW01", "Ann", "Lee", "M", "F", dt.date(2010, 1, 1))),
                          [("check_primary_key", "crm_cust_info")]),
    "check_whitespace": (_replace("erp_px_cat_g1v2", 1, ("AC_HE", " Accessories", "Helmets", "No")),
                         [("check_whitespace", "silver_categories")]),
    "check_non_negative": (_replace("crm_prd_info", 1, (11, "AC-HE-HL-U509", "Helmet", -5, "S", TS, None)),
                           [("check_non_negative", "crm_prd_info")]),
    "check_date_order": (_replace("crm_sales_details", 0,
                                  ("SO1", "FR-R92B-58", 1, 20120120, 20120112, 20120117, 100, 1, 100)),
                         [("check_date_order", "silver_sales")]),
    "check_int_dates": (_replace("crm_sales_details", 1,
                                 ("SO2", "HL-U509", 2, 20120106, 20120113, 2012011, 40, 2, 20)),
                        [("check_int_dates", "crm_sales_details")]),
    "check_amounts": (_replace("crm_sales_details", 1, ("SO2", "HL-U509", 2, 20120106, 20120113, 20120118, 40, 0, 20)),
                      [("check_amounts", "silver_sales")]),
    "check_date_range": (_replace("erp_cust_az12", 1, ("AW02", dt.date(1900, 1, 1), "Male")),
                         [("check_date_range", "silver_demographics")]),
    "check_orphans": (_add("crm_sales_details", ("SO3", "HL-U509", 99, 20120107, 20120114, 20120119, 20, 1, 20)),
                      [("check_orphans", "fact_sales")]),
}


def _warehouse(spark, tables):
    bronze = {name: spark.createDataFrame(tables[name], schema) for name, schema in WAREHOUSE_SOURCES.items()}
    silver = clean_all(bronze, AS_OF, LOADED_AT)
    customers = dim_customers(silver["silver_customers"], silver["silver_demographics"], silver["silver_locations"])
    products = dim_products(silver["silver_products"], silver["silver_categories"])
    sales = fact_sales(silver["silver_sales"], products, customers)
    return bronze, silver, customers, products, sales


def _run(name, bronze, silver, customers, products, sales):
    return {
        "check_primary_key": lambda: checks.check_primary_key(bronze),
        "check_whitespace": lambda: checks.check_whitespace(silver),
        "check_non_negative": lambda: checks.check_non_negative(bronze),
        "check_date_order": lambda: checks.check_date_order(silver),
        "check_int_dates": lambda: checks.check_int_dates(bronze),
        "check_amounts": lambda: checks.check_amounts(silver),
        "check_date_range": lambda: checks.check_date_range(silver, AS_OF),
        "check_orphans": lambda: checks.check_orphans(sales, products, customers),
    }[name]().collect()


@pytest.fixture(scope="module")
def clean(spark):
    return _warehouse(spark, CLEAN)


@pytest.mark.parametrize("name", sorted(DEFECTS))
def test_check_is_silent_on_clean_tables(clean, name):
    assert _run(name, *clean) == []


@pytest.mark.parametrize("name", sorted(DEFECTS))
def test_check_fires_on_its_planted_defect(spark, name):
    tables, summary_rows = DEFECTS[name]
    warehouse = _warehouse(spark, tables)
    assert len(_run(name, *warehouse)) >= 1
    report = {(r["check"], r["table_name"]): r["violations"]
              for r in checks.quality_report(*warehouse[:2], *warehouse[2:], AS_OF).collect()}
    for key in summary_rows:
        assert report[key] >= 1, key
    assert all(v == 0 for k, v in report.items() if k not in summary_rows), report


def test_summary_report_is_all_zero_on_clean_tables(clean):
    report = checks.quality_report(*clean[:2], *clean[2:], AS_OF).collect()
    assert len(report) == 15 and all(r["violations"] == 0 for r in report)


def test_surrogate_check_fires_on_a_repeated_key(clean):
    _, _, customers, products, _ = clean
    assert checks.check_surrogate_unique(customers, products).collect() == []
    repeated = checks.check_surrogate_unique(customers.unionByName(customers.limit(1)), products).collect()
    assert [(r["table_name"], r["duplicate_count"]) for r in repeated] == [("dim_customers", 2)]


def test_domains_list_decoded_values_and_reveal_unknown_codes(spark, clean):
    def values(silver):
        return sorted(r["value"] for r in checks.check_domains(silver).collect()
                      if r["column_name"] == "silver_customers.cst_marital_status")
    assert values(clean[1]) == ["Married", "Single"]
    odd = _warehouse(spark, _replace("crm_cust_info", 1, (2, "AW02", "Bob", "Ray", "X", "M", dt.date(2011, 2, 1))))
    assert values(odd[1]) == ["Married", "n/a"]
