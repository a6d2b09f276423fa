"""From a folder of raw extracts to the silver tables and the gold star, and to the prepared employee
rows, for jobs that read them.

The star is materialized once per (session, source folder, parameters): its surrogate keys are fixed by
the build, and every later query of the same load reads the saved star instead of re-running the joins.
The fact is keyed against the saved dimensions, so their plans run once.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from strata.plans.gold import Star, dim_customers, dim_products, fact_sales
from strata.plans.hr import prepare_employees
from strata.plans.silver import clean_all
from strata.session import materialize_result, remove_copies
from strata.sources.readers import read_named_source, read_sources, source_state
from strata.sources.schemas import WAREHOUSE_SOURCES

# Reference date for ages, recency and "future" birthdates, and the load stamp, used when a job is not
# given its own: the day after the last order in the extracts, so results do not move with the clock.
DEFAULT_AS_OF = dt.date(2024, 1, 1)
DEFAULT_LOADED_AT = dt.datetime(2024, 1, 1, 0, 0, 0)


def reference_date(spark: SparkSession) -> dt.date:
    """The date for ages, recency and future birthdates: the session's ``strata.asOf`` (ISO date), else ``DEFAULT_AS_OF``."""
    given = spark.conf.get("strata.asOf", None)
    return dt.date.fromisoformat(given) if given else DEFAULT_AS_OF


def load_time(spark: SparkSession) -> dt.datetime:
    """The load stamp of cleaned rows: the session's ``strata.loadedAt`` (ISO time), else ``DEFAULT_LOADED_AT``."""
    given = spark.conf.get("strata.loadedAt", None)
    return dt.datetime.fromisoformat(given) if given else DEFAULT_LOADED_AT


_lock = threading.Lock()
_stars: dict[tuple, Star] = {}
_employees: dict[tuple, DataFrame] = {}


def bronze_from_sources(spark: SparkSession, source_dir: str) -> Mapping[str, DataFrame]:
    """The six typed warehouse extracts of ``source_dir`` (each read when first used)."""
    return read_sources(spark, source_dir, WAREHOUSE_SOURCES)


def silver_from_sources(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> Mapping[str, DataFrame]:
    """The six silver tables (lazy) computed from the extracts of ``source_dir``."""
    return clean_all(bronze_from_sources(spark, source_dir), as_of, loaded_at)


def star_from_sources(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> Star:
    """The gold star of ``source_dir``, built and saved once per session, parameters and state of the extracts."""
    state = tuple(source_state(spark, source_dir, name) for name in WAREHOUSE_SOURCES)
    key = (spark.sparkContext.applicationId, source_dir, as_of, loaded_at, state)
    with _lock:
        star = _stars.get(key)
        if star is None:
            silver = silver_from_sources(spark, source_dir, as_of, loaded_at)
            customers = materialize_result(spark, lambda: dim_customers(silver["silver_customers"], silver["silver_demographics"],
                                                                        silver["silver_locations"]))
            products = materialize_result(spark, lambda: dim_products(silver["silver_products"], silver["silver_categories"]))
            sales = materialize_result(spark, lambda: fact_sales(silver["silver_sales"], products, customers))
            star = Star(customers=customers, products=products, sales=sales)
            _stars[key] = star
    return star


def employees_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared employee rows of ``source_dir`` with all columns, saved once per session and state of the extract."""
    key = (spark.sparkContext.applicationId, source_dir, source_state(spark, source_dir, "hr_employees"))
    with _lock:
        employees = _employees.get(key)
        if employees is None:
            employees = materialize_result(
                spark, lambda: prepare_employees(read_named_source(spark, source_dir, "hr_employees")).complete)
            _employees[key] = employees
    return employees


def free_copies(spark: SparkSession) -> int:
    """Remove every stored copy of this run, the saved stars and employees included; they are built again when next used.

    For long sessions, once the results of earlier jobs are read. Returns the number of copies removed.
    """
    with _lock:
        _stars.clear()
        _employees.clear()
        return remove_copies(spark)
