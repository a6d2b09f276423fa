"""Silver layer: the six cleaners that turn bronze extracts into conformed tables.

Each cleaner is a ``DataFrame -> DataFrame`` function. All but the customer and product cleaners are
single projections with no shuffle; customers shuffle once by id (newest row per id), products once by key
(validity end dates).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import decode, trim_spaces
from strata.operators.cleanse import (close_versions, conform_key, fill_defaults, null_after, parse_int_dates,
                                      repair_amounts, split_key, stamp_load_time, to_date_columns)
from strata.operators.dedup import first_per_key, latest_per_key
from strata.sources.readers import LazyFrames

# Code tables of the source systems: upper-case code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "n/a"


# Among rows of one customer and date, the smallest by these columns counts.
CUSTOMER_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def _decoded_customers(rows: DataFrame, *more: str) -> DataFrame:
    """Customer rows with trimmed names and decoded marital status and gender."""
    return rows.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS, UNKNOWN).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER, UNKNOWN).alias("cst_gndr"), *more)


def clean_customers(crm_cust_info: DataFrame, loaded_at) -> DataFrame:
    """Newest row per customer id (NULL ids dropped, NULL dates lose), names trimmed, codes decoded."""
    latest = latest_per_key(crm_cust_info, ["cst_id"], "cst_create_date", tie_breakers=CUSTOMER_TIES)
    return stamp_load_time(_decoded_customers(latest, "cst_create_date"), loaded_at)


def customer_history(crm_cust_info: DataFrame) -> DataFrame:
    """Every version of each customer with the days it was valid: from its creation date to the day before the next version.

    There is one version for each date; undated rows count only for a customer without any dated one. The last version is
    current and equals the row that ``clean_customers`` keeps. Rows are reduced to one for each id and date before a customer's
    versions meet, so an id that is repeated without end brings no more rows than it has dates.
    """
    versions = first_per_key(crm_cust_info, ["cst_id", "cst_create_date"], [F.col(c).asc_nulls_first() for c in CUSTOMER_TIES]).where(
        "cst_id IS NOT NULL")
    of_customer = Window.partitionBy("cst_id")
    following = F.lead("cst_create_date").over(of_customer.orderBy("cst_create_date"))
    dated = versions.withColumns({"__dated": F.max("cst_create_date").over(of_customer), "__next": following}).where(
        "cst_create_date IS NOT NULL OR __dated IS NULL")
    return _decoded_customers(dated, "cst_create_date", "__next").select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", F.col("cst_create_date").alias("valid_from"),
        F.date_sub("__next", 1).alias("valid_to"), F.col("__next").isNull().alias("is_current"))


def clean_products(crm_prd_info: DataFrame, loaded_at) -> DataFrame:
    """Split the composite key, default a missing cost to 0, decode the line, and derive validity ends.

    End dates come from the next version of the same full source key (so they are computed before the key
    is split); the source end dates are discarded.
    """
    closed = close_versions(crm_prd_info, ["prd_key"], "prd_start_dt", "prd_end_dt", tie_breakers=["prd_id"])
    typed = to_date_columns(closed, ["prd_start_dt"])
    split = split_key(typed, "prd_key", head_len=5, head_name="cat_id", tail_from=7)
    cleaned = fill_defaults(split, {"prd_cost": 0}).withColumn(
        "prd_line", decode("prd_line", PRODUCT_LINE, UNKNOWN))
    return stamp_load_time(cleaned.select("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                                          "prd_start_dt", "prd_end_dt"), loaded_at)


def clean_sales(crm_sales_details: DataFrame, loaded_at) -> DataFrame:
    """Parse the three integer dates and repair amounts and prices; every line is kept."""
    dated = parse_int_dates(crm_sales_details, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    return stamp_load_time(repair_amounts(dated, "sls_sales", "sls_quantity", "sls_price"), loaded_at)


def clean_demographics(erp_cust_az12: DataFrame, as_of: dt.date, loaded_at) -> DataFrame:
    """Strip the ``NAS`` id prefix, NULL future birthdates, and normalise gender spellings."""
    conformed = conform_key(erp_cust_az12, "cid", prefix="NAS")
    cleaned = null_after(conformed, "bdate", as_of).withColumn("gen", decode("gen", ERP_GENDER, UNKNOWN))
    return stamp_load_time(cleaned, loaded_at)


def clean_locations(erp_loc_a101: DataFrame, loaded_at) -> DataFrame:
    """Remove hyphens from the id and normalise country codes; other countries pass through trimmed."""
    conformed = conform_key(erp_loc_a101, "cid", remove="-")
    cleaned = conformed.withColumn("cntry", decode("cntry", COUNTRY, UNKNOWN, keep_unmatched=True))
    return stamp_load_time(cleaned, loaded_at)


def clean_categories(erp_px_cat_g1v2: DataFrame, loaded_at) -> DataFrame:
    """Copy the category lookup unchanged."""
    return stamp_load_time(erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance"), loaded_at)


# Silver table name -> (bronze source it cleans, whether the cleaner takes ``as_of``).
SILVER_TABLES = {
    "silver_customers": ("crm_cust_info", clean_customers, False),
    "silver_products": ("crm_prd_info", clean_products, False),
    "silver_sales": ("crm_sales_details", clean_sales, False),
    "silver_demographics": ("erp_cust_az12", clean_demographics, True),
    "silver_locations": ("erp_loc_a101", clean_locations, False),
    "silver_categories": ("erp_px_cat_g1v2", clean_categories, False),
}


def clean_all(bronze: Mapping[str, DataFrame], as_of: dt.date, loaded_at) -> LazyFrames:
    """All six silver tables from the six bronze tables, keyed by silver name; each bronze table is read
    only when a silver table that needs it is used."""
    def build(source, cleaner, takes_as_of):
        return cleaner(bronze[source], as_of, loaded_at) if takes_as_of else cleaner(bronze[source], loaded_at)
    return LazyFrames({name: (lambda spec=spec: build(*spec)) for name, spec in SILVER_TABLES.items()})


# Reference SQL (DuckDB, over views named like the raw extracts) for the six silver tables, with
# as_of 2024-01-01 and loaded_at 2024-01-01 00:00:00. Tests compare the cleaners with it.
SILVER_CTES = """
silver_customers AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date,
         TIMESTAMP '2024-01-01 00:00:00' AS dwh_create_date
  FROM (SELECT *, row_number() OVER (
                    PARTITION BY cst_id
                    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
                  ) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
  WHERE rn = 1
),
silver_products AS (
  SELECT prd_id,
         replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
         substr(prd_key, 7) AS prd_key,
         prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
              WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         next_start - 1 AS prd_end_dt,
         TIMESTAMP '2024-01-01 00:00:00' AS dwh_create_date
  FROM (SELECT *, CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS DATE) AS next_start
        FROM crm_prd_info) versions
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                        OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                   THEN CASE WHEN sls_quantity != 0 THEN CAST(sls_sales AS BIGINT) // sls_quantity END
                   ELSE sls_price END AS INTEGER) AS sls_price,
         TIMESTAMP '2024-01-01 00:00:00' AS dwh_create_date
  FROM crm_sales_details
),
silver_demographics AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= DATE '2024-01-01' THEN bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
         TIMESTAMP '2024-01-01 00:00:00' AS dwh_create_date
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
              ELSE trim(cntry, ' ') END AS cntry,
         TIMESTAMP '2024-01-01 00:00:00' AS dwh_create_date
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2024-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
)"""

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_products"
SILVER_SALES_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_sales"
SILVER_DEMOGRAPHICS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_demographics"
SILVER_LOCATIONS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_locations"
SILVER_CATEGORIES_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_categories"
CUSTOMER_HISTORY_SQL = """
WITH versions AS (
  SELECT *, max(cst_create_date) OVER (PARTITION BY cst_id) AS newest
  FROM (SELECT *, row_number() OVER (
                    PARTITION BY cst_id, cst_create_date
                    ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST,
                             cst_gndr NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
  WHERE rn = 1)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
FROM versions WHERE cst_create_date IS NOT NULL OR newest IS NULL"""
