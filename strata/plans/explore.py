"""Exploratory queries over the gold star: dimensions, date ranges, measures, magnitudes, rankings,
trends, cumulative and period analysis, segmentation and part-to-whole.

Queries that need attributes of products or customers aggregate the fact by key first and join the much
smaller aggregate to the dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import date_lit, month_boundaries, year_boundaries
from strata.functions.numbers import rounded_percentage, truncated_mean
from strata.operators.analytics import (band, breakdown, by_measure_desc, compare_periods, previous_in_order,
                                        rank_at_most, running_totals, top_n, with_share_of_total)
from strata.operators.joins import lookup_join
from strata.plans.gold import Star


def _asc(c: str):
    return F.col(c).asc_nulls_first()


def _long_sum(c: str):
    return F.sum(F.col(c).cast("bigint"))


def _revenue_with_products(star: Star, product_cols: list[str]) -> DataFrame:
    """Revenue per product key with product attributes: lines are summed before the join, so few rows reach it."""
    revenue = star.sales.groupBy("product_key").agg(_long_sum("sales_amount").alias("sales_amount"))
    prod = star.products.select(F.col("product_key").alias("_pk"), *product_cols)
    return revenue.join(prod, F.col("product_key") == F.col("_pk"), "left")


def _per_customer(star: Star, measures: dict) -> DataFrame:
    """Fact aggregated per customer key (NULL key is one group), then joined to customer names."""
    agg = star.sales.groupBy("customer_key").agg(*[m.alias(n) for n, m in measures.items()])
    names = star.customers.select("customer_key", "first_name", "last_name")
    return agg.join(names, "customer_key", "left")


def _named_customers(star: Star, winners: DataFrame) -> DataFrame:
    """The few rows of ``winners`` with first and last name, NULL if unknown; only those rows are sent to the customers."""
    names = star.customers.select("customer_key", "first_name", "last_name")
    found = names.join(F.broadcast(winners.select("customer_key")), "customer_key")
    return winners.join(F.broadcast(found), "customer_key", "left")


# -- dimensions and ranges ------------------------------------------------------------------------

def distinct_countries(star: Star) -> DataFrame:
    return star.customers.select("country").distinct().orderBy(_asc("country"))


def product_hierarchy(star: Star) -> DataFrame:
    cols = ["category", "subcategory", "product_name"]
    return star.products.select(*cols).distinct().orderBy(*[_asc(c) for c in cols])


def order_date_range(star: Star) -> DataFrame:
    agg = star.sales.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return agg.withColumn("order_range_months", month_boundaries("first_order_date", "last_order_date"))


def customer_age_range(star: Star, as_of: dt.date) -> DataFrame:
    agg = star.customers.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    ref = date_lit(as_of)
    return agg.select("oldest_birthdate", year_boundaries("oldest_birthdate", ref).alias("oldest_age"),
                      "youngest_birthdate", year_boundaries("youngest_birthdate", ref).alias("youngest_age"))


# -- measures ------------------------------------------------------------------------------------

def sales_totals(star: Star) -> DataFrame:
    return star.sales.agg(_long_sum("sales_amount").alias("total_sales"),
                          _long_sum("quantity").alias("total_quantity"),
                          truncated_mean("price").alias("avg_price"))


def order_counts(star: Star) -> DataFrame:
    return star.sales.agg(F.count("order_number").alias("order_lines"),
                          F.count_distinct("order_number").alias("total_orders"))


def entity_counts(star: Star) -> DataFrame:
    """Three counts from three tables in one aggregation over their union (one row out)."""
    u = (star.products.select(F.lit(0).alias("_src"), F.col("product_name").alias("_name"), F.lit(None).cast("bigint").alias("_ck"))
         .unionByName(star.customers.select(F.lit(1).alias("_src"), F.lit(None).cast("string").alias("_name"), F.lit(None).cast("bigint").alias("_ck")))
         .unionByName(star.sales.select(F.lit(2).alias("_src"), F.lit(None).cast("string").alias("_name"), F.col("customer_key").alias("_ck"))))
    return u.agg(F.count_if((F.col("_src") == 0) & F.col("_name").isNotNull()).alias("total_products"),
                 F.count_if(F.col("_src") == 1).alias("total_customers"),
                 F.count_distinct("_ck").alias("ordering_customers"))


def kpi_report(star: Star) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows: one aggregation per table, unpivoted."""
    fact = star.sales.agg(_long_sum("sales_amount").alias("Total Sales"),
                          _long_sum("quantity").alias("Total Quantity"),
                          truncated_mean("price").alias("Average Price"),
                          F.count_distinct("order_number").alias("Total Orders"))
    prod = star.products.agg(F.count_distinct("product_name").alias("Total Products"))
    cust = star.customers.agg(F.count(F.lit(1)).alias("Total Customers"))

    def rows(df: DataFrame) -> DataFrame:
        return df.select([F.col(f"`{c}`").cast("bigint").alias(c) for c in df.columns]).unpivot(
            [], df.columns, "measure_name", "measure_value")

    return rows(fact).unionByName(rows(prod)).unionByName(rows(cust))


# -- magnitude -----------------------------------------------------------------------------------

def customers_by(star: Star, col: str) -> DataFrame:
    return breakdown(star.customers, [col], {"total_customers": F.count(F.lit(1))},
                     by_measure_desc("total_customers", [col]))


def products_by_category(star: Star) -> DataFrame:
    return breakdown(star.products, ["category"], {"total_products": F.count(F.lit(1))},
                     by_measure_desc("total_products", ["category"]))


def avg_cost_by_category(star: Star) -> DataFrame:
    return breakdown(star.products, ["category"], {"avg_cost": truncated_mean("cost")},
                     by_measure_desc("avg_cost", ["category"]))


def revenue_by_category(star: Star) -> DataFrame:
    return breakdown(_revenue_with_products(star, ["category"]), ["category"],
                     {"total_revenue": _long_sum("sales_amount")}, by_measure_desc("total_revenue", ["category"]))


def revenue_by_customer(star: Star) -> DataFrame:
    df = _per_customer(star, {"total_revenue": _long_sum("sales_amount")})
    return df.select("customer_key", "first_name", "last_name", "total_revenue") \
        .orderBy(*by_measure_desc("total_revenue", ["customer_key"]))


def items_by_country(star: Star) -> DataFrame:
    per_customer = star.sales.groupBy("customer_key").agg(_long_sum("quantity").alias("_qty"))
    countries = star.customers.select("customer_key", "country")
    joined = per_customer.join(countries, "customer_key", "left")
    return breakdown(joined, ["country"], {"total_sold_items": F.sum("_qty").cast("bigint")},
                     by_measure_desc("total_sold_items", ["country"]))


# -- ranking -------------------------------------------------------------------------------------

def revenue_by_product_name(star: Star) -> DataFrame:
    return breakdown(_revenue_with_products(star, ["product_name"]), ["product_name"],
                     {"total_revenue": _long_sum("sales_amount")})


def top_products(star: Star, n: int = 5) -> DataFrame:
    return top_n(revenue_by_product_name(star), n, by_measure_desc("total_revenue", ["product_name"]))


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    return top_n(revenue_by_product_name(star), n, [F.col("total_revenue").asc_nulls_first(), _asc("product_name")])


def ranked_products(star: Star, n: int = 5) -> DataFrame:
    return rank_at_most(revenue_by_product_name(star), "total_revenue", n, "rank_products") \
        .orderBy("rank_products", _asc("product_name"))


def ranked_products_by_category(star: Star, n: int = 5) -> DataFrame:
    revenue = breakdown(_revenue_with_products(star, ["category", "product_name"]), ["category", "product_name"],
                        {"total_revenue": _long_sum("sales_amount")})
    return rank_at_most(revenue, "total_revenue", n, "rank_products", within=["category"]) \
        .orderBy(_asc("category"), "rank_products", _asc("product_name"))


def top_customers(star: Star, n: int = 10) -> DataFrame:
    per_customer = star.sales.groupBy("customer_key").agg(_long_sum("sales_amount").alias("total_revenue"))
    best = top_n(per_customer, n, by_measure_desc("total_revenue", ["customer_key"]))
    return _named_customers(star, best) \
        .select("customer_key", "first_name", "last_name", "total_revenue") \
        .orderBy(*by_measure_desc("total_revenue", ["customer_key"]))


def least_active_customers(star: Star, n: int = 3) -> DataFrame:
    per_customer = star.sales.groupBy("customer_key").agg(F.count_distinct("order_number").alias("total_orders"))
    fewest = top_n(per_customer, n, [F.col("total_orders").asc(), _asc("customer_key")])
    return _named_customers(star, fewest) \
        .select("customer_key", "first_name", "last_name", "total_orders") \
        .orderBy(F.col("total_orders").asc(), _asc("customer_key"))


# -- change over time ----------------------------------------------------------------------------

def _trend_measures() -> dict:
    return {
        "total_sales": _long_sum("sales_amount"),
        "total_customers": F.count_distinct("customer_key"),
        "total_quantity": _long_sum("quantity"),
    }


def _dated(star: Star) -> DataFrame:
    return star.sales.where(F.col("order_date").isNotNull())


def trend_year_month(star: Star) -> DataFrame:
    keyed = _dated(star).withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    return breakdown(keyed, ["order_year", "order_month"], _trend_measures(), [F.col("order_year"), F.col("order_month")])


def trend_month_start(star: Star) -> DataFrame:
    keyed = _dated(star).withColumn("order_date", F.trunc("order_date", "month"))
    return breakdown(keyed, ["order_date"], _trend_measures(), [F.col("order_date")])


def trend_month_label(star: Star) -> DataFrame:
    keyed = _dated(star).withColumn("order_date", F.date_format("order_date", "yyyy-MMM"))
    return breakdown(keyed, ["order_date"], _trend_measures(), [F.col("order_date")])


def cumulative_sales(star: Star) -> DataFrame:
    yearly = breakdown(_dated(star).withColumn("order_date", F.trunc("order_date", "year")), ["order_date"],
                       {"total_sales": _long_sum("sales_amount"), "_avg_price": truncated_mean("price")})
    out = running_totals(yearly, "order_date", {"running_total_sales": "total_sales"},
                         {"moving_average_price": "_avg_price"})
    return out.select("order_date", "total_sales", "running_total_sales", "moving_average_price").orderBy("order_date")


def product_performance(star: Star) -> DataFrame:
    by_key = _dated(star).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(_long_sum("sales_amount").alias("sales_amount"))
    named = by_key.join(star.products.select("product_key", "product_name"), "product_key", "left")
    yearly = breakdown(named, ["order_year", "product_name"], {"current_sales": _long_sum("sales_amount")})
    out = compare_periods(yearly, "product_name", "order_year", "current_sales")
    return out.select("order_year", "product_name", "current_sales", "avg_sales", "diff_avg", "avg_change",
                      "py_sales", "diff_py", "py_change").orderBy(_asc("product_name"), "order_year")


def yearly_growth(star: Star) -> DataFrame:
    yearly = breakdown(_dated(star).withColumn("order_year", F.year("order_date")), ["order_year"],
                       {"total_sales": _long_sum("sales_amount")})
    out = previous_in_order(yearly, "total_sales", "order_year", "previous_sales")
    growth = F.when(F.col("previous_sales") != 0,
                    ((F.col("total_sales") - F.col("previous_sales")) * 100).cast("double") / F.col("previous_sales").cast("double"))
    return out.withColumn("growth_pct", growth).orderBy("order_year")


# -- segmentation and part-to-whole --------------------------------------------------------------

def cost_bands(star: Star) -> DataFrame:
    cost = F.col("cost")
    label = band(cost, [(cost < 100, "Below 100"), (cost.between(100, 500), "100-500"),
                        ((cost > 500) & (cost <= 1000), "500-1000")], "Above 1000")
    return breakdown(star.products.withColumn("cost_range", label), ["cost_range"],
                     {"total_products": F.count(F.lit(1))}, by_measure_desc("total_products", ["cost_range"]))


def segment_label(lifespan, spend, min_months: int, vip_spend: int):
    """VIP / Regular / New by purchase lifespan in months and total spend."""
    lifespan, spend = F.col(lifespan), F.col(spend)
    long_enough = lifespan >= min_months
    return band(lifespan, [(long_enough & (spend > vip_spend), "VIP"), (long_enough & (spend <= vip_spend), "Regular")], "New")


def customer_segments(star: Star, min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    per_customer = star.sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        _long_sum("sales_amount").alias("_spend"),
        month_boundaries(F.min("order_date"), F.max("order_date")).alias("_lifespan"))
    labelled = per_customer.withColumn("customer_segment", segment_label("_lifespan", "_spend", min_months, vip_spend))
    return breakdown(labelled, ["customer_segment"], {"total_customers": F.count(F.lit(1))},
                     by_measure_desc("total_customers", ["customer_segment"]))


def category_share(star: Star) -> DataFrame:
    per_category = breakdown(_revenue_with_products(star, ["category"]), ["category"],
                             {"total_sales": _long_sum("sales_amount")})
    out = with_share_of_total(per_category, "total_sales", "overall_sales")
    return out.withColumn("percentage_of_total", rounded_percentage("total_sales", "overall_sales")) \
        .orderBy(*by_measure_desc("total_sales", ["category"]))


def unsold_categories(star: Star) -> DataFrame:
    """(category, subcategory) groups none of whose products appears on a fact line."""
    sold = star.sales.where(F.col("product_key").isNotNull()).select(F.col("product_key").alias("_sold_key")).distinct() \
        .withColumn("_sold", F.lit(True))
    flagged = lookup_join(star.products, sold, F.col("product_key") == F.col("_sold_key"), "left")
    groups = flagged.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("total_products"), F.max(F.coalesce("_sold", F.lit(False))).alias("_any_sold"))
    return groups.where(~F.col("_any_sold")).drop("_any_sold").orderBy(_asc("category"), _asc("subcategory"))



# -- reference SQL (DuckDB) ----------------------------------------------------------------------
# Each constant states what one query above returns, independently of the DataFrame code; tests compare
# the two. Integer sums are cast back to BIGINT because DuckDB widens them.

def _sql(select: str) -> str:
    from strata.plans.gold import star_sql
    return star_sql(select)


DISTINCT_COUNTRIES_SQL = _sql("SELECT DISTINCT country FROM dim_customers ORDER BY country NULLS FIRST")

PRODUCT_HIERARCHY_SQL = _sql(
    "SELECT DISTINCT category, subcategory, product_name FROM dim_products "
    "ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST")

ORDER_DATE_RANGE_SQL = _sql("""
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS order_range_months
FROM fact_sales""")

CUSTOMER_AGE_RANGE_SQL = _sql("""
SELECT min(birthdate) AS oldest_birthdate, CAST(2024 - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_birthdate, CAST(2024 - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers""")

SALES_TOTALS_SQL = _sql("""
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price) // count(price) AS BIGINT) AS avg_price
FROM fact_sales""")

ORDER_COUNTS_SQL = _sql(
    "SELECT count(order_number) AS order_lines, count(DISTINCT order_number) AS total_orders FROM fact_sales")

ENTITY_COUNTS_SQL = _sql("""
SELECT (SELECT count(product_name) FROM dim_products) AS total_products,
       (SELECT count(*) FROM dim_customers) AS total_customers,
       (SELECT count(DISTINCT customer_key) FROM fact_sales) AS ordering_customers""")

KPI_REPORT_SQL = _sql("""
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(sum(price) // count(price) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Products', count(DISTINCT product_name) FROM dim_products
UNION ALL SELECT 'Total Customers', count(*) FROM dim_customers""")

CUSTOMERS_BY_COUNTRY_SQL = _sql(
    "SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country "
    "ORDER BY total_customers DESC, country NULLS FIRST")

CUSTOMERS_BY_GENDER_SQL = _sql(
    "SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender "
    "ORDER BY total_customers DESC, gender NULLS FIRST")

PRODUCTS_BY_CATEGORY_SQL = _sql(
    "SELECT category, count(*) AS total_products FROM dim_products GROUP BY category "
    "ORDER BY total_products DESC, category NULLS FIRST")

AVG_COST_BY_CATEGORY_SQL = _sql(
    "SELECT category, CAST(sum(cost) // count(cost) AS BIGINT) AS avg_cost FROM dim_products GROUP BY category "
    "ORDER BY avg_cost DESC NULLS LAST, category NULLS FIRST")

REVENUE_BY_CATEGORY_SQL = _sql("""
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST, p.category NULLS FIRST""")

REVENUE_BY_CUSTOMER_SQL = _sql("""
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, f.customer_key NULLS FIRST""")

ITEMS_BY_COUNTRY_SQL = _sql("""
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_sold_items DESC NULLS LAST, c.country NULLS FIRST""")

_PRODUCT_REVENUE = """
product_revenue AS (
  SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_name)"""

TOP_PRODUCTS_SQL = _sql(f""", {_PRODUCT_REVENUE}
SELECT * FROM product_revenue ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST LIMIT 5""")

BOTTOM_PRODUCTS_SQL = _sql(f""", {_PRODUCT_REVENUE}
SELECT * FROM product_revenue ORDER BY total_revenue ASC NULLS FIRST, product_name NULLS FIRST LIMIT 5""")

RANKED_PRODUCTS_SQL = _sql(f""", {_PRODUCT_REVENUE}
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_products
               FROM product_revenue) ranked
WHERE rank_products <= 5 ORDER BY rank_products, product_name NULLS FIRST""")

RANKED_PRODUCTS_BY_CATEGORY_SQL = _sql("""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_products
  FROM (SELECT p.category, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
        FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
        GROUP BY p.category, p.product_name) revenue) ranked
WHERE rank_products <= 5 ORDER BY category NULLS FIRST, rank_products, product_name NULLS FIRST""")

TOP_CUSTOMERS_SQL = _sql("""
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, f.customer_key NULLS FIRST LIMIT 10""")

LEAST_ACTIVE_CUSTOMERS_SQL = _sql("""
SELECT f.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_orders, f.customer_key NULLS FIRST LIMIT 3""")

_TREND_MEASURES_SQL = ("CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers, "
                       "CAST(sum(quantity) AS BIGINT) AS total_quantity")

TREND_YEAR_MONTH_SQL = _sql(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       {_TREND_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")

TREND_MONTH_START_SQL = _sql(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, {_TREND_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")

TREND_MONTH_LABEL_SQL = _sql(f"""
SELECT strftime(order_date, '%Y-%b') AS order_date, {_TREND_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")

CUMULATIVE_SALES_SQL = _sql("""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(sum(avg_price) OVER (ORDER BY order_date) // count(avg_price) OVER (ORDER BY order_date) AS BIGINT)
         AS moving_average_price
FROM (SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(price) // count(price) AS BIGINT) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) yearly
ORDER BY order_date""")

PRODUCT_PERFORMANCE_SQL = _sql("""
SELECT order_year, product_name, current_sales, avg_sales, diff_avg,
       CASE WHEN diff_avg > 0 THEN 'Above Avg' WHEN diff_avg < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       py_sales, diff_py,
       CASE WHEN diff_py > 0 THEN 'Increase' WHEN diff_py < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM (SELECT *, current_sales - avg_sales AS diff_avg, current_sales - py_sales AS diff_py
      FROM (SELECT *,
                   CAST(sum(current_sales) OVER (PARTITION BY product_name) // count(*) OVER (PARTITION BY product_name)
                        AS BIGINT) AS avg_sales,
                   lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
            FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
                         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
                  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
                  WHERE f.order_date IS NOT NULL GROUP BY 1, 2) yearly) windowed) diffs
ORDER BY product_name NULLS FIRST, order_year""")

YEARLY_GROWTH_SQL = _sql("""
SELECT order_year, total_sales, previous_sales,
       CASE WHEN previous_sales != 0
            THEN CAST((total_sales - previous_sales) * 100 AS DOUBLE) / CAST(previous_sales AS DOUBLE) END AS growth_pct
FROM (SELECT *, lag(total_sales) OVER (ORDER BY order_year) AS previous_sales
      FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales
            FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) yearly) growth
ORDER BY order_year""")

COST_BANDS_SQL = _sql("""
SELECT cost_range, count(*) AS total_products
FROM (SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
                  WHEN cost > 500 AND cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range
      FROM dim_products) banded
GROUP BY cost_range ORDER BY total_products DESC, cost_range""")

CUSTOMER_SEGMENTS_SQL = _sql("""
SELECT customer_segment, count(*) AS total_customers
FROM (SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP'
                  WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
      FROM (SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS spend,
                   date_diff('month', min(order_date), max(order_date)) AS lifespan
            FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) per_customer) labelled
GROUP BY customer_segment ORDER BY total_customers DESC, customer_segment""")

CATEGORY_SHARE_SQL = _sql("""
SELECT category, total_sales, overall_sales,
       CASE WHEN overall_sales != 0 THEN
         CAST(sign(total_sales) * sign(overall_sales)
              * ((abs(CAST(total_sales AS HUGEINT)) * 20000 + abs(overall_sales)) // (abs(overall_sales) * 2)) AS DOUBLE) / 100
       END AS percentage_of_total
FROM (SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
      FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
            GROUP BY p.category) per_category) shares
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST""")

UNSOLD_CATEGORIES_SQL = _sql("""
SELECT p.category, p.subcategory, count(*) AS total_products
FROM dim_products p
GROUP BY p.category, p.subcategory
HAVING NOT bool_or(p.product_key IN (SELECT product_key FROM fact_sales WHERE product_key IS NOT NULL))
ORDER BY p.category NULLS FIRST, p.subcategory NULLS FIRST""")
