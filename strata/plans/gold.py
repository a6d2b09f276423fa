"""Gold layer: the star schema (customer and product dimensions, sales fact) built from silver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.keys import with_surrogate_key

CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country", "marital_status",
                    "gender", "birthdate", "create_date"]
PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category", "subcategory",
                   "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price"]


def first_known(columns, unknown: str = "n/a"):
    """The first value that is neither NULL nor ``unknown``, else ``unknown`` (source precedence)."""
    return F.coalesce(*[F.nullif(F.col(c) if isinstance(c, str) else c, F.lit(unknown)) for c in columns],
                      F.lit(unknown))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP birthdate, gender and country.

    Both lookups join on the same customer number, so the second join reuses the first join's
    partitioning. A repeated ERP id repeats the customer, as the source systems dictate.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = (customers
              .join(demo, F.col("cst_key") == F.col("_demo_cid"), "left")
              .join(loc, F.col("cst_key") == F.col("_loc_cid"), "left"))
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known(["cst_gndr", "_erp_gen"]).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    return with_surrogate_key(rows, "customer_key", CUSTOMER_COLUMNS)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) with their category, keyed by start date and number."""
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    current = products.where(F.col("prd_end_dt").isNull())
    joined = lookup_join(current, cats, F.col("cat_id") == F.col("_cat_id"), "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    keyed = with_surrogate_key(rows, "product_key", ["start_date", "product_number", "product_id"])
    return keyed.select("product_key", *PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with surrogate keys in place of source ids; unmatched lines keep NULL keys.

    Adaptive execution broadcasts the product catalogue once it has measured it to be small, so the hot product never
    shuffles. The customer dimension grows with the data; that join shuffles on the customer id, and the partitions of heavy
    customers are split.
    """
    prod = products.select(F.col("product_number").alias("_pn"), "product_key")
    cust = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    with_prod = lookup_join(sales, prod, F.col("sls_prd_key") == F.col("_pn"), "left")
    with_cust = lookup_join(with_prod, cust, F.col("sls_cust_id") == F.col("_cid"), "left")
    return with_cust.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


@dataclass(frozen=True)
class Star:
    """The three gold tables."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Gold star from the six silver tables (keyed by silver name)."""
    cust = dim_customers(silver["silver_customers"], silver["silver_demographics"], silver["silver_locations"])
    prod = dim_products(silver["silver_products"], silver["silver_categories"])
    return Star(customers=cust, products=prod, sales=fact_sales(silver["silver_sales"], prod, cust))


# Reference SQL (DuckDB) for the star, built on the silver reference CTEs. Keys are a global row_number
# in the documented order, which the parallel numbering must reproduce exactly.
def _star_ctes() -> str:
    from strata.plans.silver import SILVER_CTES
    return SILVER_CTES + """,
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                                     last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
                                     gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS customer_key,
         *
  FROM (SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, ci.cst_firstname AS first_name,
               ci.cst_lastname AS last_name, la.cntry AS country, ci.cst_marital_status AS marital_status,
               coalesce(nullif(ci.cst_gndr, 'n/a'), nullif(ca.gen, 'n/a'), 'n/a') AS gender,
               ca.bdate AS birthdate, ci.cst_create_date AS create_date
        FROM silver_customers ci
        LEFT JOIN silver_demographics ca ON ci.cst_key = ca.cid
        LEFT JOIN silver_locations la ON ci.cst_key = la.cid) joined
),
dim_products AS (
  SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST)
           AS product_key,
         *
  FROM (SELECT pn.prd_id AS product_id, pn.prd_key AS product_number, pn.prd_nm AS product_name,
               pn.cat_id AS category_id, pc.cat AS category, pc.subcat AS subcategory, pc.maintenance,
               pn.prd_cost AS cost, pn.prd_line AS product_line, pn.prd_start_dt AS start_date
        FROM silver_products pn LEFT JOIN silver_categories pc ON pn.cat_id = pc.id
        WHERE pn.prd_end_dt IS NULL) current_versions
),
fact_sales AS (
  SELECT sd.sls_ord_num AS order_number, pr.product_key, cu.customer_key, sd.sls_order_dt AS order_date,
         sd.sls_ship_dt AS shipping_date, sd.sls_due_dt AS due_date, sd.sls_sales AS sales_amount,
         sd.sls_quantity AS quantity, sd.sls_price AS price
  FROM silver_sales sd
  LEFT JOIN dim_products pr ON sd.sls_prd_key = pr.product_number
  LEFT JOIN dim_customers cu ON sd.sls_cust_id = cu.customer_id
)"""


STAR_CTES = _star_ctes()


def star_sql(select: str) -> str:
    """A reference query over the star: the star CTEs followed by ``select``."""
    return f"WITH {STAR_CTES}\n{select}"


DIM_CUSTOMERS_SQL = star_sql("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = star_sql("SELECT * FROM dim_products")
FACT_SALES_SQL = star_sql("SELECT * FROM fact_sales")
