"""The warehouse's data-quality checks, bound to its tables, and a summary report over all of them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import quality as q

EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)


def check_primary_key(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """NULL or repeated ids in the raw customer and product extracts."""
    return q.key_violations(bronze["crm_cust_info"], "cst_id", "crm_cust_info").unionByName(
        q.key_violations(bronze["crm_prd_info"], "prd_id", "crm_prd_info"))


def check_whitespace(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Cleaned text values that still carry surrounding spaces."""
    return (q.untrimmed(silver["silver_customers"], ["cst_key"], "silver_customers")
            .unionByName(q.untrimmed(silver["silver_products"], ["prd_nm"], "silver_products"))
            .unionByName(q.untrimmed(silver["silver_categories"], ["cat", "subcat", "maintenance"], "silver_categories")))


def check_non_negative(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    return q.negative_or_missing(bronze["crm_prd_info"], "prd_cost", ["prd_id", "prd_cost"])


def check_date_order(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Cleaned sales lines ordered after they shipped or fell due."""
    return q.out_of_order(silver["silver_sales"], [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")],
                          ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt"])


def check_int_dates(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Raw due dates that cannot be yyyyMMdd dates in the expected range."""
    return q.bad_int_dates(bronze["crm_sales_details"], "sls_due_dt")


def check_amounts(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct missing, non-positive or inconsistent (sales, quantity, price) after cleaning."""
    return q.inconsistent_amounts(silver["silver_sales"], "sls_sales", "sls_quantity", "sls_price")


def check_date_range(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Distinct birthdates before 1924 or after ``as_of``."""
    return q.outside_dates(silver["silver_demographics"], "bdate", EARLIEST_BIRTHDATE, as_of)


def check_surrogate_unique(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated surrogate keys in the two dimensions (a correct build has none)."""
    return q.key_violations(customers, "customer_key", "dim_customers", "duplicate_count", always_report_null=False) \
        .unionByName(q.key_violations(products, "product_key", "dim_products", "duplicate_count", always_report_null=False))


def check_domains(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values of the coded columns after cleaning."""
    return q.domains([
        (silver["silver_customers"], "cst_marital_status", "silver_customers.cst_marital_status"),
        (silver["silver_products"], "prd_line", "silver_products.prd_line"),
        (silver["silver_demographics"], "gen", "silver_demographics.gen"),
        (silver["silver_locations"], "cntry", "silver_locations.cntry"),
        (silver["silver_categories"], "maintenance", "silver_categories.maintenance"),
    ])


def check_orphans(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact lines whose product or customer key has no dimension row."""
    return q.orphans(sales, [("product_key", products, "product_key"), ("customer_key", customers, "customer_key")])


def quality_report(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], customers: DataFrame,
                   products: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (check, table): how many rows the check returns there; 0 means pass."""

    def count(check: str, table: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(check).alias("check"), F.lit(table).alias("table_name"), "violations")

    def table_part(check: str, df: DataFrame, table: str) -> DataFrame:
        return count(check, table, df.where(F.col("table_name") == table))

    primary = check_primary_key(bronze)
    space = check_whitespace(silver)
    surrogate = check_surrogate_unique(customers, products)
    parts = [
        table_part("check_primary_key", primary, "crm_cust_info"),
        table_part("check_primary_key", primary, "crm_prd_info"),
        table_part("check_whitespace", space, "silver_customers"),
        table_part("check_whitespace", space, "silver_products"),
        table_part("check_whitespace", space, "silver_categories"),
        count("check_non_negative", "crm_prd_info", check_non_negative(bronze)),
        count("check_date_order", "silver_sales", check_date_order(silver)),
        count("check_int_dates", "crm_sales_details", check_int_dates(bronze)),
        count("check_amounts", "silver_sales", check_amounts(silver)),
        count("check_date_range", "silver_demographics", check_date_range(silver, as_of)),
        table_part("check_surrogate_unique", surrogate, "dim_customers"),
        table_part("check_surrogate_unique", surrogate, "dim_products"),
        count("check_orphans", "fact_sales", check_orphans(sales, products, customers)),
        count("natural_key", "silver_demographics", q.repeated_values(silver["silver_demographics"], "cid")),
        count("natural_key", "silver_locations", q.repeated_values(silver["silver_locations"], "cid")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- reference SQL (DuckDB); raw extracts are views under their own names, as_of is 2024-01-01 --------

def _silver_sql(select: str) -> str:
    from strata.plans.silver import SILVER_CTES
    return f"WITH {SILVER_CTES}\n{select}"


def _star_sql(select: str) -> str:
    from strata.plans.gold import star_sql
    return star_sql(select)


CHECK_PRIMARY_KEY_SQL = """
SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, count(*) AS row_count
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', prd_id, count(*) FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"""

CHECK_WHITESPACE_SQL = _silver_sql("""
SELECT 'silver_customers' AS table_name, 'cst_key' AS column_name, cst_key AS value, count(*) AS row_count
FROM silver_customers WHERE cst_key != trim(cst_key, ' ') GROUP BY cst_key
UNION ALL SELECT 'silver_products', 'prd_nm', prd_nm, count(*)
FROM silver_products WHERE prd_nm != trim(prd_nm, ' ') GROUP BY prd_nm
UNION ALL SELECT 'silver_categories', 'cat', cat, count(*)
FROM silver_categories WHERE cat != trim(cat, ' ') GROUP BY cat
UNION ALL SELECT 'silver_categories', 'subcat', subcat, count(*)
FROM silver_categories WHERE subcat != trim(subcat, ' ') GROUP BY subcat
UNION ALL SELECT 'silver_categories', 'maintenance', maintenance, count(*)
FROM silver_categories WHERE maintenance != trim(maintenance, ' ') GROUP BY maintenance""")

CHECK_NON_NEGATIVE_SQL = "SELECT prd_id, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

CHECK_DATE_ORDER_SQL = _silver_sql("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt
FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""")

CHECK_INT_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) != 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"""

CHECK_AMOUNTS_SQL = _silver_sql("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST""")

CHECK_DATE_RANGE_SQL = _silver_sql("""
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2024-01-01'
ORDER BY bdate""")

CHECK_SURROGATE_UNIQUE_SQL = _star_sql("""
SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY product_key HAVING count(*) > 1""")

CHECK_DOMAINS_SQL = _silver_sql("""
SELECT DISTINCT 'silver_customers.cst_marital_status' AS column_name, cst_marital_status AS value FROM silver_customers
UNION SELECT DISTINCT 'silver_products.prd_line', prd_line FROM silver_products
UNION SELECT DISTINCT 'silver_demographics.gen', gen FROM silver_demographics
UNION SELECT DISTINCT 'silver_locations.cntry', cntry FROM silver_locations
UNION SELECT DISTINCT 'silver_categories.maintenance', maintenance FROM silver_categories""")

CHECK_ORPHANS_SQL = _star_sql("""
SELECT f.* FROM fact_sales f
WHERE f.product_key IS NULL OR f.customer_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)""")


def _count_sql(check: str, table: str, sql: str, table_filter: bool = False) -> str:
    where = f" WHERE table_name = '{table}'" if table_filter else ""
    return (f"SELECT '{check}' AS \"check\", '{table}' AS table_name, "
            f"(SELECT count(*) FROM ({sql}) AS x{where}) AS violations")


_NATURAL_KEY_SQL = "SELECT cid FROM {table} GROUP BY cid HAVING count(*) > 1"

QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _count_sql("check_primary_key", "crm_cust_info", CHECK_PRIMARY_KEY_SQL, True),
    _count_sql("check_primary_key", "crm_prd_info", CHECK_PRIMARY_KEY_SQL, True),
    _count_sql("check_whitespace", "silver_customers", CHECK_WHITESPACE_SQL, True),
    _count_sql("check_whitespace", "silver_products", CHECK_WHITESPACE_SQL, True),
    _count_sql("check_whitespace", "silver_categories", CHECK_WHITESPACE_SQL, True),
    _count_sql("check_non_negative", "crm_prd_info", CHECK_NON_NEGATIVE_SQL),
    _count_sql("check_date_order", "silver_sales", CHECK_DATE_ORDER_SQL),
    _count_sql("check_int_dates", "crm_sales_details", CHECK_INT_DATES_SQL),
    _count_sql("check_amounts", "silver_sales", CHECK_AMOUNTS_SQL),
    _count_sql("check_date_range", "silver_demographics", CHECK_DATE_RANGE_SQL),
    _count_sql("check_surrogate_unique", "dim_customers", CHECK_SURROGATE_UNIQUE_SQL, True),
    _count_sql("check_surrogate_unique", "dim_products", CHECK_SURROGATE_UNIQUE_SQL, True),
    _count_sql("check_orphans", "fact_sales", CHECK_ORPHANS_SQL),
    _count_sql("natural_key", "silver_demographics", _silver_sql(_NATURAL_KEY_SQL.format(table="silver_demographics"))),
    _count_sql("natural_key", "silver_locations", _silver_sql(_NATURAL_KEY_SQL.format(table="silver_locations"))),
])
