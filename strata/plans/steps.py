"""Single cleaning and modelling steps over whole raw tables, each runnable and inspectable on its own.

The silver, gold and employee preparations chain these steps; here each one is applied alone to the raw
extract it was made for, so a data team can look at exactly what one step does to every row (and test it)
without the rest of the chain. Each function takes the typed raw tables and returns one DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import date_lit
from strata.operators.cleanse import (close_versions, conform_key, decode_column, drop_constant_columns,
                                      parse_int_dates, repair_amounts, split_key, trim_columns, with_ordinal)
from strata.operators.dedup import distinct_rows, first_per_key, latest_per_key
from strata.operators.joins import lookup_join
from strata.operators.keys import extract_dimension, with_surrogate_key
from strata.plans.gold import first_known
from strata.plans.hr import SALARY_SLABS, keep_order
from strata.plans.silver import COUNTRY, CRM_GENDER, MARITAL_STATUS, SILVER_CTES, UNKNOWN
from strata.session import materialize
from strata.sources.schemas import CRM_SALES_DETAILS, HR_EMPLOYEES


def dedup_latest(crm_cust_info: DataFrame) -> DataFrame:
    """The newest row per customer id; NULL ids are dropped and NULL creation dates lose."""
    return latest_per_key(crm_cust_info, ["cst_id"], "cst_create_date",
                          tie_breakers=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])


def trim_text(crm_cust_info: DataFrame) -> DataFrame:
    """Customer rows with leading and trailing spaces stripped from both names."""
    return trim_columns(crm_cust_info, ["cst_firstname", "cst_lastname"])


def decode_codes(crm_cust_info: DataFrame) -> DataFrame:
    """Customer rows with marital status and gender codes replaced by labels ('n/a' for anything else)."""
    return decode_column(decode_column(crm_cust_info, "cst_marital_status", MARITAL_STATUS, UNKNOWN),
                         "cst_gndr", CRM_GENDER, UNKNOWN)


def normalize_country(erp_loc_a101: DataFrame) -> DataFrame:
    """Location rows with country codes spelled out; blank is 'n/a', other names pass through trimmed."""
    return decode_column(erp_loc_a101, "cntry", COUNTRY, UNKNOWN, keep_unmatched=True)


def split_composite_key(crm_prd_info: DataFrame) -> DataFrame:
    """Product rows with the category id (first five characters, '-' as '_') split from the product number."""
    return split_key(crm_prd_info, "prd_key", head_len=5, head_name="cat_id", tail_from=7)


def conform_keys(erp_cust_az12: DataFrame, erp_loc_a101: DataFrame) -> DataFrame:
    """Every ERP customer id next to its CRM-conformed form: 'NAS' prefix dropped for demographics,
    hyphens removed for locations. Columns: source, cid, conformed_cid."""
    demo = erp_cust_az12.select(F.lit("erp_cust_az12").alias("source"), "cid", F.col("cid").alias("conformed_cid"))
    loc = erp_loc_a101.select(F.lit("erp_loc_a101").alias("source"), "cid", F.col("cid").alias("conformed_cid"))
    return conform_key(demo, "conformed_cid", prefix="NAS").unionByName(conform_key(loc, "conformed_cid", remove="-"))


def validity_ranges(crm_prd_info: DataFrame) -> DataFrame:
    """Product versions with the end date derived as the next version's start minus one day (NULL for the
    last version of a key); the source end date is replaced."""
    return close_versions(crm_prd_info, ["prd_key"], "prd_start_dt", "prd_end_dt", tie_breakers=["prd_id"])


def parse_dates(crm_sales_details: DataFrame) -> DataFrame:
    """Sales lines with the three yyyyMMdd integer dates as dates (impossible ones NULL)."""
    return parse_int_dates(crm_sales_details, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])


def repaired_amounts(crm_sales_details: DataFrame) -> DataFrame:
    """Sales lines with missing, non-positive or inconsistent amounts and prices recomputed."""
    return repair_amounts(crm_sales_details, "sls_sales", "sls_quantity", "sls_price")


def fix_invalid_values(crm_prd_info: DataFrame, erp_cust_az12: DataFrame, as_of: dt.date) -> DataFrame:
    """Every value the invalid-value fixes change: a missing product cost becomes 0, a birthdate after
    ``as_of`` becomes NULL. Columns: table_name, record_id, column_name, original, fixed."""
    costs = crm_prd_info.where(F.col("prd_cost").isNull()).select(
        F.lit("crm_prd_info").alias("table_name"), F.col("prd_id").cast("string").alias("record_id"),
        F.lit("prd_cost").alias("column_name"), F.lit(None).cast("string").alias("original"),
        F.lit("0").alias("fixed"))
    births = erp_cust_az12.where(F.col("bdate") > date_lit(as_of)).select(
        F.lit("erp_cust_az12").alias("table_name"), F.col("cid").alias("record_id"),
        F.lit("bdate").alias("column_name"), F.col("bdate").cast("string").alias("original"),
        F.lit(None).cast("string").alias("fixed"))
    return costs.unionByName(births)


def surrogate_keys(crm_sales_details: DataFrame) -> DataFrame:
    """Every sales line numbered 1..N in the order of all its columns (NULLs first), as ``line_key``.

    Numbered in parallel: equal to a global ``row_number`` without sorting all lines in one task.
    """
    return with_surrogate_key(crm_sales_details, "line_key", [f.name for f in CRM_SALES_DETAILS.fields])


def source_precedence(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Gender by source precedence per CRM customer: the CRM value unless it is 'n/a', then the ERP value,
    then 'n/a'. Columns: cst_id, cst_key, crm_gender, erp_gender, gender."""
    erp = silver_demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = lookup_join(silver_customers, erp, F.col("cst_key") == F.col("_cid"), "left")
    return joined.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"), "erp_gender",
                         first_known(["cst_gndr", "erp_gender"]).alias("gender"))


# -- employee preparation steps ---------------------------------------------------------------------

def dedup_rows(hr_employees: DataFrame) -> DataFrame:
    """The employee extract without exact copies."""
    return distinct_rows(hr_employees)


def dedup_by_key(hr_employees: DataFrame) -> DataFrame:
    """One row per employee id among the distinct rows: lowest income, lowest daily rate, then table order."""
    return first_per_key(distinct_rows(hr_employees), ["emp_id"], keep_order(hr_employees.columns))


def without_constant_columns(hr_employees: DataFrame) -> DataFrame:
    """The deduplicated employees without the columns that hold a single value."""
    return drop_constant_columns(materialize(dedup_by_key(hr_employees)))[0]


def ordinal_key(hr_employees: DataFrame) -> DataFrame:
    """Employee rows with ``salary_slab_key``: the bracket's position in ascending order, else NULL."""
    return with_ordinal(hr_employees, "salary_slab", SALARY_SLABS, "salary_slab_key")


def extract_dimensions(hr_employees: DataFrame) -> DataFrame:
    """The department and job-role dimensions of the deduplicated employees, stacked.
    Columns: dimension, key (dense, ascending binary order), name."""
    employees = materialize(dedup_by_key(hr_employees).select("department", "job_role").distinct())
    parts = []
    for col in ("department", "job_role"):
        dim, _ = extract_dimension(employees, col, "key")
        parts.append(dim.select(F.lit(col).alias("dimension"), "key", F.col(col).alias("name")))
    return parts[0].unionByName(parts[1])


# -- reference SQL (DuckDB) over views named like the raw extracts ----------------------------------

_HR_COLUMNS = [f.name for f in HR_EMPLOYEES.fields]
_SALES_COLUMNS = [f.name for f in CRM_SALES_DETAILS.fields]


def _decode_sql(col: str, mapping: dict[str, str], default: str = "'n/a'") -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE upper(trim({col}, ' ')) {whens} ELSE {default} END"


DEDUP_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
              PARTITION BY cst_id
              ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                       cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1"""

TRIM_TEXT_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       cst_marital_status, cst_gndr, cst_create_date
FROM crm_cust_info"""

DECODE_CODES_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname,
       {_decode_sql("cst_marital_status", MARITAL_STATUS)} AS cst_marital_status,
       {_decode_sql("cst_gndr", CRM_GENDER)} AS cst_gndr, cst_create_date
FROM crm_cust_info"""

NORMALIZE_COUNTRY_SQL = """
SELECT cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101"""

SPLIT_COMPOSITE_KEY_SQL = """
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
       prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM crm_prd_info"""

CONFORM_KEYS_SQL = """
SELECT 'erp_cust_az12' AS source, cid, CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END
       AS conformed_cid FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101', cid, replace(cid, '-', '') FROM erp_loc_a101"""

VALIDITY_RANGES_SQL = """
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST)
            AS DATE) - 1 AS prd_end_dt
FROM crm_prd_info"""


def _int_date_sql(col: str) -> str:
    return (f"CASE WHEN {col} > 0 AND length(CAST({col} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END AS {col}")


PARSE_INT_DATES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, {_int_date_sql("sls_order_dt")}, {_int_date_sql("sls_ship_dt")},
       {_int_date_sql("sls_due_dt")}, sls_sales, sls_quantity, sls_price
FROM crm_sales_details"""

REPAIR_AMOUNTS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                      OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CASE WHEN sls_quantity != 0 THEN CAST(sls_sales AS BIGINT) // sls_quantity END
                 ELSE sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details"""

FIX_INVALID_VALUES_SQL = """
SELECT 'crm_prd_info' AS table_name, CAST(prd_id AS VARCHAR) AS record_id, 'prd_cost' AS column_name,
       CAST(NULL AS VARCHAR) AS original, '0' AS fixed
FROM crm_prd_info WHERE prd_cost IS NULL
UNION ALL
SELECT 'erp_cust_az12', cid, 'bdate', CAST(bdate AS VARCHAR), CAST(NULL AS VARCHAR)
FROM erp_cust_az12 WHERE bdate > DATE '2024-01-01'"""

SURROGATE_KEYS_SQL = (
    "SELECT row_number() OVER (ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in _SALES_COLUMNS)
    + ") AS line_key, * FROM crm_sales_details")

SOURCE_PRECEDENCE_SQL = f"""WITH {SILVER_CTES}
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid"""

_HR_KEEP_ORDER = ", ".join(["monthly_income ASC NULLS LAST", "daily_rate ASC NULLS LAST"]
                           + [f"{c} ASC NULLS LAST" for c in _HR_COLUMNS])
_HR_DEDUP = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY {_HR_KEEP_ORDER}) AS rn
  FROM (SELECT DISTINCT * FROM hr_employees)) WHERE rn = 1"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM hr_employees"
DEDUP_BY_KEY_SQL = _HR_DEDUP
DROP_CONSTANT_COLUMNS_SQL = f"SELECT * EXCLUDE (employee_count, standard_hours, over18) FROM ({_HR_DEDUP})"
ORDINAL_KEY_SQL = """
SELECT *, CAST(CASE salary_slab WHEN 'Upto 5k' THEN 1 WHEN '5k-10k' THEN 2 WHEN '10k-15k' THEN 3
                                WHEN '15k+' THEN 4 END AS INTEGER) AS salary_slab_key
FROM hr_employees"""
EXTRACT_DIMENSIONS_SQL = f"""WITH employees AS ({_HR_DEDUP})
SELECT 'department' AS dimension, dense_rank() OVER (ORDER BY department) AS key, department AS name
FROM (SELECT DISTINCT department FROM employees WHERE department IS NOT NULL)
UNION ALL
SELECT 'job_role', dense_rank() OVER (ORDER BY job_role), job_role
FROM (SELECT DISTINCT job_role FROM employees WHERE job_role IS NOT NULL)"""
FULL_REFRESH_SQL = "SELECT * FROM crm_sales_details"
