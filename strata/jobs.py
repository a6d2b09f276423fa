"""Named jobs: each reads the raw extracts in ``source_dir`` and returns one query's result.

Jobs over the star share one materialized build of it per session (see ``strata.plans.model``). Report
jobs also register their result as a temporary view under the report's name for SQL users.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import columns_profile
from strata.plans import behaviour, checks, explore, hr, reports, steps
from strata.plans import warehouse as wh
from strata.plans.model import employees_from_sources, load_time, reference_date, silver_from_sources, star_from_sources
from strata.plans.silver import customer_history as every_version
from strata.session import require_shared
from strata.sources.readers import read_csv_source, read_named_source, read_sources, source_path, source_state
from strata.sources.schemas import ALL_SOURCES
from strata.sources.store import TableStore
from strata.streaming.sales import add_new_sales, read_sales


def _star(spark: SparkSession, source_dir: str):
    return star_from_sources(spark, source_dir, reference_date(spark), load_time(spark))


def _silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return silver_from_sources(spark, source_dir, reference_date(spark), load_time(spark))[name]


# -- silver ----------------------------------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_customers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_products")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_sales")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_demographics")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_locations")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_categories")


# -- gold ------------------------------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).sales


# -- exploration -----------------------------------------------------------------------------------

def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_countries(_star(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_hierarchy(_star(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_date_range(_star(spark, source_dir))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customer_age_range(_star(spark, source_dir), reference_date(spark))


def sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.sales_totals(_star(spark, source_dir))


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_counts(_star(spark, source_dir))


def entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.entity_counts(_star(spark, source_dir))


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.kpi_report(_star(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by(_star(spark, source_dir), "country")


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by(_star(spark, source_dir), "gender")


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.products_by_category(_star(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.avg_cost_by_category(_star(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_by_category(_star(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_by_customer(_star(spark, source_dir))


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.items_by_country(_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.top_products(_star(spark, source_dir))


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.ranked_products(_star(spark, source_dir))


def ranked_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.ranked_products_by_category(_star(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.bottom_products(_star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.top_customers(_star(spark, source_dir))


def least_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.least_active_customers(_star(spark, source_dir))


def trend_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.trend_year_month(_star(spark, source_dir))


def trend_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.trend_month_start(_star(spark, source_dir))


def trend_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.trend_month_label(_star(spark, source_dir))


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.cumulative_sales(_star(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_performance(_star(spark, source_dir))


def yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.yearly_growth(_star(spark, source_dir))


def cost_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.cost_bands(_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customer_segments(_star(spark, source_dir))


def customer_segments_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segments with stricter limits: two years of history and 20,000 spent."""
    return explore.customer_segments(_star(spark, source_dir), min_months=24, vip_spend=20_000)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.category_share(_star(spark, source_dir))


def unsold_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.unsold_categories(_star(spark, source_dir))


# -- reports ---------------------------------------------------------------------------------------

def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    df = reports.report_customers(_star(spark, source_dir), reference_date(spark))
    df.createOrReplaceTempView("report_customers")
    return df


def report_customers_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer report as of the last order date, so that ages and recency fit historical sales."""
    last = _silver(spark, source_dir, "silver_sales").agg(F.max("sls_order_dt")).first()[0] or reference_date(spark)
    return reports.report_customers(star_from_sources(spark, source_dir, last, load_time(spark)), last)


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    df = reports.report_products(_star(spark, source_dir), reference_date(spark))
    df.createOrReplaceTempView("report_products")
    return df


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segment_summary(_star(spark, source_dir), reference_date(spark))


def product_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_segment_summary(_star(spark, source_dir), reference_date(spark))


# -- buying behaviour ------------------------------------------------------------------------------

def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per product at the unit cost that was valid when each order was placed."""
    silver = _all_silver(spark, source_dir)
    return behaviour.product_margin(silver["silver_sales"], silver["silver_products"])


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance."""
    return behaviour.bought_together(_star(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of customers who order again in each month after their first order."""
    return behaviour.cohort_retention(_star(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, orders and customers for every mix of year, country and category, with all subtotals."""
    return behaviour.sales_cube(_star(spark, source_dir))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each CRM customer with the days it was valid."""
    return every_version(_raw(spark, source_dir, "crm_cust_info"))


# -- data quality ----------------------------------------------------------------------------------

def _bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from strata.plans.model import bronze_from_sources
    return bronze_from_sources(spark, source_dir)


def _all_silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return silver_from_sources(spark, source_dir, reference_date(spark), load_time(spark))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_primary_key(_bronze(spark, source_dir))


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_whitespace(_all_silver(spark, source_dir))


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_non_negative(_bronze(spark, source_dir))


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_date_order(_all_silver(spark, source_dir))


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_int_dates(_bronze(spark, source_dir))


def check_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_amounts(_all_silver(spark, source_dir))


def check_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_date_range(_all_silver(spark, source_dir), reference_date(spark))


def check_surrogate_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return checks.check_surrogate_unique(star.customers, star.products)


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_domains(_all_silver(spark, source_dir))


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return checks.check_orphans(star.sales, star.products, star.customers)


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines or sales differ between the cleaned sales and the sales fact."""
    return behaviour.reconcile_sales(_silver(spark, source_dir, "silver_sales"), _star(spark, source_dir).sales)


# -- loads, catalog and profiles -------------------------------------------------------------------

def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Where the warehouse built from ``source_dir`` lives: inside the session's warehouse location."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return require_shared(spark, f"{base}/strata/{hashlib.sha1(source_dir.encode()).hexdigest()[:12]}",
                          "the warehouse location")


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, warehouse_root(spark, source_dir))


def _params(spark: SparkSession, source_dir: str) -> wh.LoadParams:
    return wh.LoadParams(source_dir, reference_date(spark), load_time(spark))


def _audit(spark: SparkSession, store: TableStore, rows) -> DataFrame:
    return wh.record_audit(spark, store, rows).select("layer", "table_name", "rows", "status")


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the six extracts as bronze tables (always reloads)."""
    store = _store(spark, source_dir)
    return _audit(spark, store, wh.load_bronze(spark, store, _params(spark, source_dir)))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean bronze into silver (bronze is landed first unless already current)."""
    store, params = _store(spark, source_dir), _params(spark, source_dir)
    wh.load_bronze(spark, store, params, resume=True)
    return _audit(spark, store, wh.load_silver(spark, store, params))


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the star and register the reports (earlier layers are brought up to date first)."""
    store, params = _store(spark, source_dir), _params(spark, source_dir)
    wh.load_bronze(spark, store, params, resume=True)
    wh.load_silver(spark, store, params, resume=True)
    return _audit(spark, store, wh.publish_gold(spark, store, params))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load, resumable: tables already current for these inputs are kept."""
    store = _store(spark, source_dir)
    return _audit(spark, store, wh.warehouse_refresh(spark, store, _params(spark, source_dir), resume=True))


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the sales lines that arrived since the last run to the saved table, and read all of it."""
    table = f"{warehouse_root(spark, source_dir)}/incremental/crm_sales_details"
    add_new_sales(spark, source_path(spark, source_dir, "crm_sales_details"), table)
    return read_sales(spark, table)


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the customer and product reports as gold tables that later sessions read by name."""
    store, params = _store(spark, source_dir), _params(spark, source_dir)
    wh.warehouse_refresh(spark, store, params, resume=True)
    return _audit(spark, store, wh.save_reports(store, params.as_of))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The check summary, saved as a table and read back from it."""
    store, params = _store(spark, source_dir), _params(spark, source_dir)
    star = _star(spark, source_dir)
    summary = checks.quality_report(_bronze(spark, source_dir), _all_silver(spark, source_dir), star.customers,
                                    star.products, star.sales, reference_date(spark))
    store.write(summary, "audit", "quality_report", params.fingerprint("audit", "quality_report"))
    return store.read("audit", "quality_report")


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every warehouse table with its row count (the warehouse is refreshed first if needed)."""
    store = _store(spark, source_dir)
    wh.warehouse_refresh(spark, store, _params(spark, source_dir), resume=True)
    return wh.profile_tables(spark, store)


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, NULL count and longest text of every column of the seven raw extracts."""
    tables = read_sources(spark, source_dir)
    return columns_profile([(name, tables[name]) for name in ALL_SOURCES])


# -- employee attrition ----------------------------------------------------------------------------

def hr_prepare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the employee extract and save the fact, both dimensions and the removal report as tables."""
    store, params = _store(spark, source_dir), _params(spark, source_dir)
    prepared = hr.prepare_employees(read_named_source(spark, source_dir, "hr_employees"))
    for name, df in [("employees", prepared.employees), ("dim_department", prepared.departments),
                     ("dim_job_role", prepared.job_roles), ("prepare_report", prepared.removal_report())]:
        store.write(df, "hr", name, params.fingerprint("hr", name))
    return store.read("hr", "employees")


def _employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return employees_from_sources(spark, source_dir)


def conditional_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.conditional_rate(_employees(spark, source_dir))


def hr_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.hr_kpis(_employees(spark, source_dir))


def hr_kpis_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline measures of the Sales department only, as a report filter would show them."""
    return hr.hr_kpis(_employees(spark, source_dir), where={"department": "Sales"})


def rate_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.rate_by_age_group(_employees(spark, source_dir))


def measures_by_selector(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.measures_by_selector(_employees(spark, source_dir))


def measures_by_selector_single(spark: SparkSession, source_dir: str) -> DataFrame:
    """The selector breakdown with job level selected: one row per job level."""
    return hr.measures_by_selector(_employees(spark, source_dir), selected="job_level")


def level_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.level_anomalies(_employees(spark, source_dir))


def key_influencers(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.key_influencers(_employees(spark, source_dir))


def key_influencers_min_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key influencers under the stricter qualification: at least 100 employees inside and outside."""
    return hr.key_influencers(_employees(spark, source_dir), min_rows=hr.STRICT_MIN_ROWS)


def top_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.top_segments(_employees(spark, source_dir))


def decomposition_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.decomposition_tree(_employees(spark, source_dir))


def decomposition_tree_fixed_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drill-down down department, job role, then overtime, following the highest-rate member."""
    return hr.decomposition_tree(_employees(spark, source_dir), fixed_order=True)


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.segment_profile(_employees(spark, source_dir))


def segment_profile_other(spark: SparkSession, source_dir: str) -> DataFrame:
    """How attributes are spread among sales representatives on overtime and in the whole population."""
    return hr.segment_profile(_employees(spark, source_dir), hr.SALES_OVERTIME_SEGMENT)


def attrition_influence_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return hr.attrition_influence_model(_employees(spark, source_dir))


# -- single steps over whole raw tables ------------------------------------------------------------

def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_named_source(spark, source_dir, name)


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales extract read from ``source_dir/crm_sales_details.csv`` (header skipped, bound by position)."""
    return read_csv_source(spark, f"{source_dir.rstrip('/')}/crm_sales_details.csv", ALL_SOURCES["crm_sales_details"])


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the bronze sales table twice with the extract and return what readers see: the same rows."""
    store, params = _store(spark, source_dir), _params(spark, source_dir)
    sales = _raw(spark, source_dir, "crm_sales_details")
    current = params.fingerprint("bronze", "crm_sales_details", source_state(spark, source_dir, "crm_sales_details"))
    for _ in range(2):
        store.write(sales, "bronze", "crm_sales_details", current)
    return store.read("bronze", "crm_sales_details")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audited table write of this warehouse (after a resumable refresh): layer, table, rows, seconds,
    status, error and when it was logged."""
    store = _store(spark, source_dir)
    _audit(spark, store, wh.warehouse_refresh(spark, store, _params(spark, source_dir), resume=True))
    return store.read_log("audit", "load_audit", wh.LOG_SCHEMA)


def dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.dedup_latest(_raw(spark, source_dir, "crm_cust_info"))


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.trim_text(_raw(spark, source_dir, "crm_cust_info"))


def decode_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.decode_codes(_raw(spark, source_dir, "crm_cust_info"))


def normalize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.normalize_country(_raw(spark, source_dir, "erp_loc_a101"))


def split_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.split_composite_key(_raw(spark, source_dir, "crm_prd_info"))


def conform_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.conform_keys(_raw(spark, source_dir, "erp_cust_az12"), _raw(spark, source_dir, "erp_loc_a101"))


def validity_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.validity_ranges(_raw(spark, source_dir, "crm_prd_info"))


def parse_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.parse_dates(_raw(spark, source_dir, "crm_sales_details"))


def repair_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.repaired_amounts(_raw(spark, source_dir, "crm_sales_details"))


def fix_invalid_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.fix_invalid_values(_raw(spark, source_dir, "crm_prd_info"), _raw(spark, source_dir, "erp_cust_az12"),
                                    reference_date(spark))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.surrogate_keys(_raw(spark, source_dir, "crm_sales_details"))


def source_precedence(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _all_silver(spark, source_dir)
    return steps.source_precedence(silver["silver_customers"], silver["silver_demographics"])


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.dedup_rows(_raw(spark, source_dir, "hr_employees"))


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.dedup_by_key(_raw(spark, source_dir, "hr_employees"))


def drop_constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.without_constant_columns(_raw(spark, source_dir, "hr_employees"))


def ordinal_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.ordinal_key(_raw(spark, source_dir, "hr_employees"))


def extract_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.extract_dimensions(_raw(spark, source_dir, "hr_employees"))


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every named job of this module: public functions of ``(spark, source_dir)`` returning a DataFrame."""
    out = {}
    for name, fn in globals().items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != __name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters) == ["spark", "source_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
            out[name] = fn
    return out
