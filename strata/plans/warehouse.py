"""Loading the warehouse: bronze landing, silver cleaning, gold publishing, and the quality report.

Every load replaces whole tables through ``TableStore``: a table's new version becomes visible only once it
is completely written, so readers never see a partial table. Each table's write is audited (rows, seconds,
status, error); a failed table is reported and does not stop the others of its layer.

A refresh is resumable: every commit carries a fingerprint of the table, the sources and the load
parameters, and a rerun with the same inputs skips tables whose current version already has that
fingerprint. Stopping a refresh anywhere and rerunning it therefore converges to the tables of an
uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import __version__
from strata.operators.keys import with_surrogate_key
from strata.plans import checks
from strata.plans.gold import FACT_COLUMNS, Star, dim_customers, dim_products, fact_sales
from strata.plans.reports import report_customers, report_products
from strata.plans.silver import SILVER_TABLES, clean_all
from strata.session import temporary_copies
from strata.sources.readers import LazyFrames, read_named_source, source_state
from strata.sources.schemas import WAREHOUSE_SOURCES
from strata.sources.store import TableStore

GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

# The load log: the audit rows of every load, each with when it was logged.
LOG_SCHEMA = T.StructType(AUDIT_SCHEMA.fields + [T.StructField("logged_at", T.TimestampType())])


@dataclass(frozen=True)
class LoadParams:
    """What a load depends on besides the code: the source folder, the reference date and the load stamp."""

    source_dir: str
    as_of: dt.date
    loaded_at: dt.datetime

    def fingerprint(self, layer: str, table: str, inputs: str = "") -> str:
        """Names the table built from ``inputs``: the state of its source files or the versions of its upstream tables."""
        text = f"{__version__}|{layer}|{table}|{self.source_dir}|{self.as_of}|{self.loaded_at}|{inputs}"
        return hashlib.sha256(text.encode()).hexdigest()[:32]


@dataclass
class AuditRow:
    layer: str
    table_name: str
    rows: int | None
    seconds: float
    status: str
    error: str | None = None


def _save(store: TableStore, df_factory, layer: str, table: str, params: LoadParams, resume: bool,
          inputs: Callable[[], str] = str) -> AuditRow:
    """Write one table (or skip it when resuming and already current) and audit the attempt."""
    start = time.monotonic()
    try:
        fingerprint = params.fingerprint(layer, table, inputs())
        if resume:
            current = store.latest(layer, table)
            if current is not None and current.fingerprint == fingerprint:
                store.register(layer, table, current)
                return AuditRow(layer, table, current.rows, time.monotonic() - start, "ok")
        with temporary_copies(store.spark):
            commit = store.write(df_factory(), layer, table, fingerprint)
        return AuditRow(layer, table, commit.rows, time.monotonic() - start, "ok")
    except Exception as exc:  # audited and reported; the caller decides whether to go on
        return AuditRow(layer, table, None, time.monotonic() - start, "failed", f"{type(exc).__name__}: {exc}")


def load_bronze(spark: SparkSession, store: TableStore, params: LoadParams, resume: bool = False) -> list[AuditRow]:
    """Create the layers and land each source as an untouched typed copy."""
    store.ensure_layers()
    return [_save(store, lambda n=name: read_named_source(spark, params.source_dir, n), "bronze", name, params, resume,
                  inputs=lambda n=name: source_state(spark, params.source_dir, n)) for name in WAREHOUSE_SOURCES]


@dataclass(frozen=True)
class Delivery:
    """What became of one delivered extract; ``reason`` is 'columns' or 'rows' if it was refused."""

    table_name: str
    delivered_rows: int
    status: str
    reason: str | None
    table_rows: int


def load_guarded(store: TableStore, deliveries: Mapping[str, DataFrame], least_share: float = 0.5) -> list[Delivery]:
    """Replace bronze tables by the delivered extracts, but keep the table where an extract looks faulty.

    An extract is refused if its columns differ from the declared schema in name, order or type, or if it has less than
    ``least_share`` of the rows that its table holds, as a file that was cut off would. A refused extract does not stop the others.
    """
    out = []
    for name, df in deliveries.items():
        declared = [(f.name, f.dataType) for f in WAREHOUSE_SOURCES[name].fields]
        current, rows = store.latest("bronze", name), df.count()
        held = current.rows if current else 0
        reason = "columns" if [(f.name, f.dataType) for f in df.schema.fields] != declared else "rows" if rows < least_share * held else None
        if reason is None:
            held = store.write(df, "bronze", name).rows
        out.append(Delivery(name, rows, "refused" if reason else "loaded", reason, held))
    return out


def assign_lasting_keys(store: TableStore, ids: DataFrame, load: int, layer: str = "gold", table: str = "customer_keys") -> DataFrame:
    """Give every id of ``ids`` (one column) that has none a surrogate key that no later load changes; returns the saved key table.

    New keys follow the highest so far, in ascending order of id. Keys are never given again, even if their id is missing
    from later loads. ``first_load`` holds the ``load`` that gave a key. Without new ids the saved table stays as it is.
    """
    name = ids.columns[0]
    new = ids.where(F.col(name).isNotNull()).distinct()
    saved = store.read(layer, table) if store.latest(layer, table) else None
    if saved is not None:
        new = new.join(saved.select(name), name, "left_anti")
    with temporary_copies(store.spark):
        numbered = with_surrogate_key(new, "customer_key", [name])
        if saved is None or numbered.take(1):
            highest = 0 if saved is None else saved.agg(F.max("customer_key")).first()[0] or 0
            added = numbered.select(name, (F.col("customer_key") + highest).alias("customer_key"), F.lit(load).alias("first_load"))
            store.write(added if saved is None else saved.unionByName(added), layer, table)
    return store.read(layer, table)


def read_layer(store: TableStore, layer: str, names) -> LazyFrames:
    """The current tables of a layer, each read when first used, so a missing one fails only where it is needed."""
    return LazyFrames({name: (lambda n=name: store.read(layer, n)) for name in names})


def _current_bronze(spark: SparkSession, store: TableStore, params: LoadParams, source: str) -> str:
    """What a bronze table holds; fails if that is not the extract as it is now, as after a failed reload.

    Tables are compared by fingerprint, so one that was written again from the same input leaves later layers current.
    """
    commit = store.latest("bronze", source)
    expected = params.fingerprint("bronze", source, source_state(spark, params.source_dir, source))
    if commit is None or commit.fingerprint != expected:
        raise RuntimeError(f"bronze.{source} does not hold the current extract")
    return expected


def _current_silver(spark: SparkSession, store: TableStore, params: LoadParams, sources: list[str]) -> str:
    """What the silver tables of ``sources`` hold; fails if one was not cleaned from the current bronze table."""
    found = []
    for source in sources:
        commit = store.latest("silver", source)
        expected = params.fingerprint("silver", source, _current_bronze(spark, store, params, source))
        if commit is None or commit.fingerprint != expected:
            raise RuntimeError(f"silver.{source} is not cleaned from the current bronze table")
        found.append(expected)
    return "|".join(found)


def _contents(store: TableStore, layer: str, names) -> str:
    """What the saved tables hold, as one text."""
    return "|".join(f"{name}={commit.fingerprint or commit.version}" for name in names if (commit := store.latest(layer, name)))


def load_silver(spark: SparkSession, store: TableStore, params: LoadParams, resume: bool = False) -> list[AuditRow]:
    """Clean the current bronze tables into silver tables named like their sources."""
    bronze = read_layer(store, "bronze", WAREHOUSE_SOURCES)
    silver = clean_all(bronze, params.as_of, params.loaded_at)
    return [_save(store, lambda n=silver_name: silver[n], "silver", source, params, resume,
                  inputs=lambda s=source: _current_bronze(spark, store, params, s))
            for silver_name, (source, _cleaner, _as_of) in SILVER_TABLES.items()]


def current_silver(store: TableStore) -> LazyFrames:
    """The current silver tables, keyed by their cleaner names (silver_customers, ...), each read when first used."""
    return LazyFrames({name: (lambda s=source: store.read("silver", s)) for name, (source, _c, _a) in SILVER_TABLES.items()})


def current_star(store: TableStore) -> Star:
    """The current gold star."""
    return Star(customers=store.read("gold", "dim_customers"), products=store.read("gold", "dim_products"),
                sales=store.read("gold", "fact_sales").select(*FACT_COLUMNS))


def publish_gold(spark: SparkSession, store: TableStore, params: LoadParams, resume: bool = False) -> list[AuditRow]:
    """Save the two dimensions, then the fact keyed against the saved dimensions, and expose the reports.

    A table whose silver tables are outdated fails and keeps its earlier version.

    The fact's files are sorted by order date, so date-bounded queries skip most of them by their statistics.
    """
    silver = current_silver(store)

    def cleaned(*sources: str) -> Callable[[], str]:
        return lambda: _current_silver(spark, store, params, list(sources))

    audit = [
        _save(store, lambda: dim_customers(silver["silver_customers"], silver["silver_demographics"], silver["silver_locations"]),
              "gold", "dim_customers", params, resume, inputs=cleaned("crm_cust_info", "erp_cust_az12", "erp_loc_a101")),
        _save(store, lambda: dim_products(silver["silver_products"], silver["silver_categories"]),
              "gold", "dim_products", params, resume, inputs=cleaned("crm_prd_info", "erp_px_cat_g1v2")),
    ]
    if all(a.status == "ok" for a in audit):
        audit.append(_save(
            store,
            lambda: fact_sales(silver["silver_sales"], store.read("gold", "dim_products"),
                               store.read("gold", "dim_customers")).sortWithinPartitions("order_date"),
            "gold", "fact_sales", params, resume,
            inputs=lambda: f"{cleaned('crm_sales_details')()}|{_contents(store, 'gold', ['dim_customers', 'dim_products'])}"))
        if audit[-1].status == "ok":
            register_reports(store, params.as_of)
    else:
        audit.append(AuditRow("gold", "fact_sales", None, 0.0, "failed", "a dimension failed to load"))
    return audit


def register_reports(store: TableStore, as_of: dt.date) -> None:
    """Expose the customer and product reports over the current star as SQL views."""
    star = current_star(store)
    report_customers(star, as_of).createOrReplaceTempView("report_customers")
    report_products(star, as_of).createOrReplaceTempView("report_products")


def quality_report_from_store(store: TableStore, as_of: dt.date) -> DataFrame:
    """The check summary over the current bronze, silver and gold tables."""
    bronze = read_layer(store, "bronze", WAREHOUSE_SOURCES)
    star = current_star(store)
    return checks.quality_report(bronze, current_silver(store), star.customers, star.products, star.sales, as_of)


def audit_frame(spark: SparkSession, rows: list[AuditRow]) -> DataFrame:
    return spark.createDataFrame([(r.layer, r.table_name, r.rows, float(r.seconds), r.status, r.error) for r in rows],
                                 AUDIT_SCHEMA)


def record_audit(spark: SparkSession, store: TableStore, rows: list[AuditRow]) -> DataFrame:
    """Append the audit rows (with durations and errors) to the load log and return them."""
    frame = audit_frame(spark, rows)
    store.append(frame.withColumn("logged_at", F.current_timestamp()), "audit", "load_audit")
    return frame


def warehouse_refresh(spark: SparkSession, store: TableStore, params: LoadParams, resume: bool = True) -> list[AuditRow]:
    """Bronze, silver, gold in order, then the saved quality report. A layer with a failed table stops
    the refresh after its audit, so later layers never build on a stale table."""
    audit: list[AuditRow] = []
    for step in (load_bronze, load_silver, publish_gold):
        rows = step(spark, store, params, resume=resume)
        audit += rows
        if any(r.status != "ok" for r in rows):
            return audit
    fingerprint = params.fingerprint("audit", "quality_report", "|".join(
        _contents(store, layer, names) for layer, names in (("bronze", WAREHOUSE_SOURCES), ("silver", WAREHOUSE_SOURCES), ("gold", GOLD_TABLES))))
    current = store.latest("audit", "quality_report") if resume else None
    if current is None or current.fingerprint != fingerprint:
        store.write(quality_report_from_store(store, params.as_of), "audit", "quality_report", fingerprint)
    return audit


def save_reports(store: TableStore, as_of: dt.date) -> list[AuditRow]:
    """Save the customer and product reports over the saved star as ``gold.report_customers`` and ``gold.report_products``.

    They outlive the session: a later one reads them by name after ``TableStore.attach("gold")``, or by ``TableStore.read``.
    Readers see the earlier report whole until the new one is complete. A failed report does not stop the other.
    """
    params = LoadParams(store.root, as_of, dt.datetime.min)
    return [_save(store, lambda build=build: build(current_star(store), as_of), "gold", name, params, resume=False,
                  inputs=lambda: _contents(store, "gold", GOLD_TABLES))
            for name, build in (("report_customers", report_customers), ("report_products", report_products))]


def remove_old_versions(store: TableStore) -> list[tuple[str, str, int, int]]:
    """Delete the replaced versions that this run has written of all warehouse tables: (layer, table, rows, versions left)."""
    out = []
    for layer, names in (("bronze", WAREHOUSE_SOURCES), ("silver", WAREHOUSE_SOURCES), ("gold", GOLD_TABLES)):
        for name in names:
            store.remove_old_versions(layer, name)
            out.append((layer, name, store.read(layer, name).count(), len(store.versions(layer, name))))
    return out


def profile_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Every bronze, silver and gold table with its layer, type and row count."""
    from strata.operators.profile import table_profile
    names = ([("bronze", n) for n in WAREHOUSE_SOURCES] + [("silver", n) for n in WAREHOUSE_SOURCES]
             + [("gold", n) for n in GOLD_TABLES])
    return table_profile([(layer, name, store.read(layer, name)) for layer, name in names])


# -- reference SQL (DuckDB) for row counts written by each load, and for the column profile -----------

def _counts_sql(layer: str, tables: list[tuple[str, str]]) -> str:
    """``tables`` holds (output table name, SQL relation counted)."""
    return "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS rows, 'ok' AS status FROM {relation}"
        for name, relation in tables)


def _with_star(select: str) -> str:
    from strata.plans.gold import star_sql
    return star_sql(select)


LOAD_BRONZE_SQL = _counts_sql("bronze", [(n, n) for n in WAREHOUSE_SOURCES])
LOAD_SILVER_SQL = _with_star(_counts_sql("silver", [(src, silver_name) for silver_name, (src, _c, _a) in SILVER_TABLES.items()]))
PUBLISH_GOLD_SQL = _with_star(_counts_sql("gold", [(n, n) for n in GOLD_TABLES]))
WAREHOUSE_REFRESH_SQL = _with_star("\nUNION ALL\n".join([
    _counts_sql("bronze", [(n, n) for n in WAREHOUSE_SOURCES]),
    _counts_sql("silver", [(src, silver_name) for silver_name, (src, _c, _a) in SILVER_TABLES.items()]),
    _counts_sql("gold", [(n, n) for n in GOLD_TABLES])]))
PROFILE_TABLES_SQL = (
    "SELECT layer AS table_schema, table_name, 'TABLE' AS table_type, rows FROM (" + WAREHOUSE_REFRESH_SQL + ") t")


def _profile_columns_sql() -> str:
    from strata.sources.schemas import ALL_SOURCES
    parts = []
    for table, schema in ALL_SOURCES.items():
        for field in schema.fields:
            is_text = isinstance(field.dataType, T.StringType)
            length = f"CAST(max(length({field.name})) AS INTEGER)" if is_text else "CAST(NULL AS INTEGER)"
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                         f"'{field.dataType.simpleString()}' AS data_type, "
                         f"count(*) - count({field.name}) AS nulls, {length} AS max_length FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_columns_sql()
