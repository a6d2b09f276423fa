"""The versioned table store: commits, atomic replacement, partitioned tables and resumable loads."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators.keys import with_surrogate_key
from strata.plans import warehouse as wh
from strata.session import checkpoint_dir, materialize_result, remove_copies, require_shared
from strata.sources.schemas import WAREHOUSE_SOURCES
from strata.sources.store import TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_write_then_read_round_trip(spark, store):
    df = spark.createDataFrame([(1, "a", dt.date(2020, 1, 1)), (2, None, None), (2, None, None)],
                               "id int, name string, day date")
    commit = store.write(df, "bronze", "things", "fp1")
    assert commit.rows == 3
    back = store.read("bronze", "things")
    assert back.schema.names == ["id", "name", "day"]
    assert _rows(back, "id", "name", "day") == _rows(df, "id", "name", "day")
    latest = store.latest("bronze", "things")
    assert (latest.version, latest.rows, latest.fingerprint) == (commit.version, 3, "fp1")


def test_unwritten_table_has_no_commit(store):
    assert store.latest("bronze", "never") is None
    with pytest.raises(FileNotFoundError):
        store.read("bronze", "never")


def test_newest_version_wins_and_is_queryable_by_name(spark, store):
    store.write(spark.range(5), "silver", "numbers")
    store.write(spark.range(7), "silver", "numbers")
    assert store.read("silver", "numbers").count() == 7
    assert store.latest("silver", "numbers").rows == 7
    assert spark.sql("SELECT count(*) AS n FROM silver.numbers").first()["n"] == 7


def test_failed_write_keeps_previous_version(spark, store):
    store.write(spark.range(4), "gold", "facts", "good")
    failing = spark.range(10).select(
        F.when(F.col("id") == 9, F.raise_error(F.lit("stopped half-way"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write(failing, "gold", "facts", "bad")
    assert store.latest("gold", "facts").fingerprint == "good"
    assert sorted(r["id"] for r in store.read("gold", "facts").collect()) == [0, 1, 2, 3]


def test_partitioned_table_prunes_and_keeps_all_rows(spark, store):
    df = spark.createDataFrame([(1, 2011), (2, 2012), (3, 2012), (4, None)], "id int, year int")
    commit = store.write(df, "gold", "by_year", partition_by=["year"])
    assert commit.rows == 4
    back = store.read("gold", "by_year")
    assert back.schema.names == ["id", "year"]
    assert _rows(back, "id", "year") == [(1, 2011), (2, 2012), (3, 2012), (4, None)]
    only = back.where(F.col("year") == 2012)
    assert "PartitionFilters: [isnotnull(year" in only._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["id"] for r in only.collect()) == [2, 3]


def test_resumed_save_skips_a_current_table(spark, store):
    params = wh.LoadParams("/extracts", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))
    built = []

    def factory():
        built.append(1)
        return spark.range(3)

    first = wh._save(store, factory, "bronze", "t", params, resume=True)
    second = wh._save(store, factory, "bronze", "t", params, resume=True)
    assert (first.status, first.rows, second.status, second.rows) == ("ok", 3, "ok", 3)
    assert len(built) == 1
    changed = wh.LoadParams("/other", params.as_of, params.loaded_at)
    assert wh._save(store, factory, "bronze", "t", changed, resume=True).rows == 3
    assert len(built) == 2


def test_failed_table_is_audited_not_raised(spark, store):
    params = wh.LoadParams("/extracts", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))

    def factory():
        return spark.range(3).select(F.raise_error(F.lit("bad row")).alias("x"))

    row = wh._save(store, factory, "bronze", "broken", params, resume=False)
    assert row.status == "failed" and row.rows is None and "bad row" in row.error
    assert store.latest("bronze", "broken") is None


def _table_rows(store, layer, name):
    df = store.read(layer, name)
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stopped_refresh_rerun_matches_uninterrupted_run(spark, tmp_path, data_dir):
    source_dir = f"{data_dir}/sf0.001"
    params = wh.LoadParams(source_dir, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))
    whole = TableStore(spark, str(tmp_path / "whole"))
    wh.warehouse_refresh(spark, whole, params)

    stopped = TableStore(spark, str(tmp_path / "stopped"))
    wh.load_bronze(spark, stopped, params)
    wh.load_silver(spark, stopped, params)
    rerun = wh.warehouse_refresh(spark, stopped, params)

    assert len(rerun) == 15 and all(r.status == "ok" for r in rerun)
    for layer, name in [("silver", "crm_sales_details"), ("gold", "dim_customers"), ("gold", "dim_products"),
                        ("gold", "fact_sales"), ("audit", "quality_report")]:
        assert _table_rows(stopped, layer, name) == _table_rows(whole, layer, name), (layer, name)
    silver_commit = stopped.latest("silver", "crm_sales_details")
    wh.warehouse_refresh(spark, stopped, params)
    assert stopped.latest("silver", "crm_sales_details").version == silver_commit.version


class _ClusterView:
    """The test session seen as if its master were a cluster manager; tasks write to ``their_disk`` if it is given."""

    def __init__(self, spark, their_disk=None):
        self._spark = spark
        self._their_disk = their_disk
        self.sparkContext = SimpleNamespace(master="spark://cluster:7077", applicationId=f"app-{their_disk}", defaultParallelism=4)
        self._jvm = spark._jvm
        self._jsc = spark._jsc
        self.read = spark.read

    def range(self, *args):
        rows = self._spark.range(*args)
        if self._their_disk is None:
            return rows

        def write(path):
            rows.write.parquet(f"{self._their_disk}/{path.rsplit('/', 1)[1]}")
            rows.limit(0).write.parquet(path)  # the driver's own folder gets no rows

        return SimpleNamespace(write=SimpleNamespace(parquet=write))


def test_local_disk_is_refused_on_a_cluster(spark, tmp_path):
    assert require_shared(spark, str(tmp_path), "scratch") == str(tmp_path)
    apart = _ClusterView(spark, their_disk=tmp_path / "other_machine")
    with pytest.raises(ValueError, match="shared storage"):
        require_shared(apart, f"file:{tmp_path}", "the checkpoint folder")
    with pytest.raises(ValueError, match="shared storage"):
        require_shared(apart, str(tmp_path), "the warehouse location")


def test_a_mounted_folder_that_all_machines_share_is_accepted_on_a_cluster(spark, tmp_path):
    for path in (f"file:{tmp_path}", str(tmp_path)):
        assert require_shared(_ClusterView(spark), path, "the checkpoint folder") == path
    assert not list(tmp_path.iterdir())


def test_load_log_records_every_table_write_and_failures(spark, tmp_path, data_dir):
    source_dir = f"{data_dir}/sf0.001"
    params = wh.LoadParams(source_dir, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))
    store = TableStore(spark, str(tmp_path / "logged"))
    for _ in range(2):
        wh.record_audit(spark, store, wh.warehouse_refresh(spark, store, params))
    log = store.read_log("audit", "load_audit", wh.LOG_SCHEMA).collect()
    assert len(log) == 30 and all(r["status"] == "ok" and r["error"] is None for r in log)
    assert all(r["seconds"] >= 0 and r["logged_at"] is not None for r in log)
    for r in log:
        assert r["rows"] == store.read(r["layer"], r["table_name"]).count(), (r["layer"], r["table_name"])

    partial = tmp_path / "partial"
    partial.mkdir()
    for name in ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101"]:
        shutil.copyfile(f"{source_dir}/{name}.parquet", partial / f"{name}.parquet")
    broken = TableStore(spark, str(tmp_path / "broken"))
    rows = wh.warehouse_refresh(spark, broken, wh.LoadParams(str(partial), params.as_of, params.loaded_at))
    wh.record_audit(spark, broken, rows)
    assert [r.layer for r in rows] == ["bronze"] * 6
    failed = [r for r in broken.read_log("audit", "load_audit", wh.LOG_SCHEMA).collect() if r["status"] == "failed"]
    assert [r["table_name"] for r in failed] == ["erp_px_cat_g1v2"] and failed[0]["error"]
    assert broken.latest("silver", "crm_cust_info") is None


def test_refresh_notices_a_replaced_extract_and_isolates_a_missing_one(spark, tmp_path, data_dir):
    extracts = tmp_path / "extracts"
    extracts.mkdir()
    for name in WAREHOUSE_SOURCES:
        shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", extracts / f"{name}.parquet")
    store = TableStore(spark, str(tmp_path / "changing"))
    params = wh.LoadParams(str(extracts), dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))
    wh.load_bronze(spark, store, params, resume=True)
    before = {r.table_name: r.rows for r in wh.load_silver(spark, store, params, resume=True)}
    half = spark.read.parquet(str(extracts / "crm_sales_details.parquet")).limit(100).toPandas()
    half.to_parquet(extracts / "crm_sales_details.parquet")
    wh.load_bronze(spark, store, params, resume=True)
    after = {r.table_name: r.rows for r in wh.load_silver(spark, store, params, resume=True)}
    assert after["crm_sales_details"] == 100 < before["crm_sales_details"]
    assert after["crm_cust_info"] == before["crm_cust_info"]

    (extracts / "erp_loc_a101.parquet").rename(extracts / "moved")
    assert [r.status for r in wh.load_bronze(spark, store, params, resume=True)].count("failed") == 1
    silver = {r.table_name: r for r in wh.load_silver(spark, store, params, resume=True)}
    assert silver["erp_loc_a101"].status == "failed" and "erp_loc_a101" in silver["erp_loc_a101"].error
    assert [r.status for r in silver.values()].count("ok") == 5


def _extracts(tmp_path, data_dir):
    folder = tmp_path / "own_extracts"
    folder.mkdir()
    for name in WAREHOUSE_SOURCES:
        shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    return folder


def _files(path) -> dict[str, int]:
    return {str(p.relative_to(path)): p.stat().st_size for p in path.rglob("*") if p.is_file()}


def test_refresh_updates_the_quality_report_and_gold_refuses_outdated_silver(spark, tmp_path, data_dir):
    extracts, store = _extracts(tmp_path, data_dir), TableStore(spark, str(tmp_path / "current"))
    params = wh.LoadParams(str(extracts), dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))

    def wrong_orders() -> int:
        return store.read("audit", "quality_report").where("`check` = 'check_date_order'").first()["violations"]

    wh.warehouse_refresh(spark, store, params)
    assert wrong_orders() > 0
    sales = spark.read.parquet(str(extracts / "crm_sales_details.parquet")).limit(50).withColumn("sls_order_dt", F.lit(20200101)).withColumn(
        "sls_ship_dt", F.lit(20200102)).withColumn("sls_due_dt", F.lit(20200103))
    pq.write_table(sales.toArrow(), extracts / "crm_sales_details.parquet")
    wh.warehouse_refresh(spark, store, params)
    assert wrong_orders() == 0

    (extracts / "erp_loc_a101.parquet").rename(extracts / "missing")
    wh.load_bronze(spark, store, params, resume=True)
    wh.load_silver(spark, store, params, resume=True)
    before = store.latest("gold", "dim_customers").version
    gold = {r.table_name: r for r in wh.publish_gold(spark, store, params)}
    assert [gold[t].status for t in ("dim_customers", "dim_products", "fact_sales")] == ["failed", "ok", "failed"]
    assert "erp_loc_a101" in gold["dim_customers"].error and store.latest("gold", "dim_customers").version == before


def test_tables_written_again_from_the_same_extract_leave_later_layers_current(spark, tmp_path, data_dir):
    store = TableStore(spark, str(tmp_path / "same"))
    params = wh.LoadParams(f"{data_dir}/sf0.001", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))
    wh.warehouse_refresh(spark, store, params)
    before = store.latest("gold", "fact_sales").version
    wh.load_bronze(spark, store, params)
    wh.warehouse_refresh(spark, store, params)
    assert store.latest("gold", "fact_sales").version == before


def test_removal_keeps_current_tables_and_disk_use_level(spark, tmp_path):
    store, root = TableStore(spark, str(tmp_path / "rounds")), tmp_path / "rounds"
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    sizes = []
    for n in range(3):
        store.write(spark.range(100 + n), "silver", "things")
        store.write(spark.range(200), "silver", "things")
        with pytest.raises(Exception):
            store.write(failing, "silver", "things")
        assert store.remove_old_versions("silver", "things") == (2 if n == 0 else 3)
        assert store.remove_old_versions("silver", "things") == 0
        assert store.read("silver", "things").count() == 200 and len(store.versions("silver", "things")) == 1
        sizes.append((len(_files(root)), sum(_files(root).values()) // 1000))
    assert len(set(sizes)) == 1


def test_versions_of_an_earlier_run_are_never_deleted(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "earlier"))
    store.write(spark.range(1), "silver", "things")
    monkeypatch.setattr("strata.sources.store._written", {})  # as a new process sees it
    store.write(spark.range(2), "silver", "things")
    store.write(spark.range(3), "silver", "things")
    assert store.remove_old_versions("silver", "things") == 1
    assert len(store.versions("silver", "things")) == 2 and store.read("silver", "things").count() == 3


def test_saved_reports_are_read_by_name_in_a_new_session(spark, tmp_path, data_dir):
    store = TableStore(spark, str(tmp_path / "reports"))
    params = wh.LoadParams(f"{data_dir}/sf0.001", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))
    wh.warehouse_refresh(spark, store, params)
    saved = {r.table_name: r for r in wh.save_reports(store, params.as_of)}
    later = spark.newSession()
    for name in ("report_customers", "report_products"):
        later.sql(f"DROP TABLE gold.{name}")  # a new process starts with an empty catalog
    assert {"report_customers", "report_products"} <= set(TableStore(later, store.root).attach("gold"))
    for name, build in (("report_customers", wh.report_customers), ("report_products", wh.report_products)):
        got = later.sql(f"SELECT * FROM gold.{name}")
        want = build(wh.current_star(store), params.as_of)
        assert got.columns == want.columns and saved[name].status == "ok"
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) and got.count() == saved[name].rows


def test_copies_are_removed_after_use(spark, tmp_path):
    folder = checkpoint_dir(spark).removeprefix("file:")

    def stored() -> int:
        return len(list(Path(folder, "tables").glob("*")))

    remove_copies(spark)
    before, store = stored(), TableStore(spark, str(tmp_path / "keyed"))
    params = wh.LoadParams("/extracts", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))
    for n in range(2):
        assert wh._save(store, lambda: with_surrogate_key(spark.range(20 + n), "key", ["id"]), "gold", "keyed", params, resume=False).status == "ok"
        assert stored() == before
    kept = materialize_result(spark, lambda: with_surrogate_key(spark.range(5), "key", ["id"]))
    assert stored() == before + 1 and kept.count() == 5
    assert remove_copies(spark) == 1 and stored() == before


def test_faulty_deliveries_leave_their_tables(spark, store):
    categories = spark.createDataFrame([(str(k), "c", "s", "Yes") for k in range(10)], WAREHOUSE_SOURCES["erp_px_cat_g1v2"])
    places = spark.createDataFrame([("a", "DE")] * 4, WAREHOUSE_SOURCES["erp_loc_a101"])

    def deliver(**extracts):
        return {d.table_name: (d.delivered_rows, d.status, d.reason, d.table_rows) for d in wh.load_guarded(store, extracts)}

    assert deliver(erp_px_cat_g1v2=categories, erp_loc_a101=places) == {
        "erp_px_cat_g1v2": (10, "loaded", None, 10), "erp_loc_a101": (4, "loaded", None, 4)}
    assert deliver(erp_px_cat_g1v2=categories.limit(4), erp_loc_a101=places.limit(2)) == {
        "erp_px_cat_g1v2": (4, "refused", "rows", 10), "erp_loc_a101": (2, "loaded", None, 2)}
    assert deliver(erp_px_cat_g1v2=categories.select("cat", "id", "subcat", "maintenance"), erp_loc_a101=places.withColumn("cntry", F.lit(1))) == {
        "erp_px_cat_g1v2": (10, "refused", "columns", 10), "erp_loc_a101": (4, "refused", "columns", 2)}
    assert store.read("bronze", "erp_px_cat_g1v2").count() == 10


def test_keys_survive_reloads_and_are_never_given_again(spark, store):
    def load(number: int, ids: list) -> dict:
        table = wh.assign_lasting_keys(store, spark.createDataFrame([(i,) for i in ids], "customer_id bigint"), number)
        return {r["customer_id"]: (r["customer_key"], r["first_load"]) for r in table.collect()}

    first = load(1, [30, 10, None, 10])
    assert first == {10: (1, 1), 30: (2, 1)}
    second = load(2, [20, 10, 5])  # 30 is missing now and keeps its key
    assert second == first | {5: (3, 2), 20: (4, 2)}
    version = store.latest("gold", "customer_keys").version
    assert load(3, [10, 30]) == second and store.latest("gold", "customer_keys").version == version
