"""Session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings a job on this library wants; each is applied only where the session does not set it already.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = "local[*]", app_name: str = "strata", shuffle_partitions: int | None = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off.

    ``master=None`` keeps the master given by ``spark-submit``; ``shuffle_partitions=None`` keeps the
    cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key not in (extra or {}) and not given.contains(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``, else a folder inside the session's
    warehouse location, and registers it with the context so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return require_shared(spark, current, "the checkpoint folder")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_strata_checkpoints"
    require_shared(spark, configured, "the checkpoint folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def require_shared(spark: SparkSession, path: str, what: str) -> str:
    """``path``, after making sure every executor can reach it.

    In local mode all tasks share the driver's disk. Otherwise a folder on the local filesystem may be a network mount, which
    all machines share, or a different folder on every machine, so that files written by one could not be read by another.
    Which of them it is shows once for each application and folder: tasks write a few rows that the driver reads back.
    """
    sc = spark.sparkContext
    if sc.master == "local" or sc.master.startswith("local["):
        return path
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getScheme() != "file" or (sc.applicationId, path) in _SHARED:
        return path
    trial = f"{path.rstrip('/')}/{scratch_name('shared')}"
    rows = max(2, sc.defaultParallelism)
    try:
        spark.range(0, rows, 1, rows).write.parquet(trial)
        found = spark.read.schema("id bigint").parquet(trial).count()
    finally:
        remove_folders(spark, [trial])
    if found < rows:
        raise ValueError(f"{what} {path} is on the local disk of one machine; on a cluster set "
                         "spark.checkpoint.dir and spark.sql.warehouse.dir to shared storage")
    _SHARED.add((sc.applicationId, path))
    return path


# (application, folder) of local paths that executors were seen to share with the driver.
_SHARED: set[tuple[str, str]] = set()


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return a DataFrame reading it back.

    The copy has no lineage behind it, so a lost executor only re-reads files. Unlike an RDD checkpoint it
    is columnar: later queries prune columns and push filters into the scan, and stay in generated code.
    The copy is read with the known schema (every column nullable, as Parquet reads it), so no pass over
    the files infers it. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = _new_copy(spark)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return _read_copy(df, path)


def materialize_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """``materialize`` for what ``build`` returns; the copies that its building makes are removed once it is written."""
    path = _new_copy(spark)
    with temporary_copies(spark):
        df = build()
        df.write.mode("errorifexists").parquet(path)
    return _read_copy(df, path)


def _new_copy(spark: SparkSession) -> str:
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    _copies.get().append(path)
    return path


def _read_copy(df: DataFrame, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    return df.sparkSession.read.schema(schema).parquet(path)


# Copies that ``materialize`` has made in this run and nobody has removed.
_copies: ContextVar[list[str]] = ContextVar("copies", default=[])


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the copies that ``materialize`` makes inside it.

    For work that ends with its result written elsewhere. A DataFrame built inside must not be used afterwards.
    """
    made: list[str] = []
    token = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(token)
        remove_folders(spark, made)


@contextmanager
def noted_copies() -> Iterator[list[str]]:
    """The copies that ``materialize`` makes inside it and that are left at its end; they stay until ``remove_noted`` gets them."""
    made: list[str] = []
    outside = _copies.get()
    token = _copies.set(made)
    try:
        yield made
    finally:
        _copies.reset(token)
        outside.extend(made)


def remove_noted(df: DataFrame, noted: list[str]) -> None:
    """Remove the copies in a list from ``noted_copies``, but for those that ``df`` still reads."""
    made, files = _copies.get(), df.inputFiles()
    for path in [p for p in noted if p in made and not any(p.rsplit("/", 1)[1] in f for f in files)]:
        made.remove(path)
        remove_folders(df.sparkSession, [path])


def remove_copies(spark: SparkSession) -> int:
    """Remove all copies that ``materialize`` has made in this run, once their results are read; returns their number."""
    made = _copies.get()
    paths = made[:]
    made.clear()
    remove_folders(spark, paths)
    return len(paths)


def remove_copy(df: DataFrame) -> None:
    """Remove the copy that ``materialize`` returned as ``df``, once nothing reads it any more."""
    made, files = _copies.get(), df.inputFiles()
    for path in [p for p in made if files and p.rsplit("/", 1)[1] in files[0]]:
        made.remove(path)
        remove_folders(df.sparkSession, [path])


def remove_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders or files that the caller has made in this run."""
    for path in paths:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def scratch_name(prefix: str) -> str:
    """A unique, readable name for a run-scoped object."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once for each application.

    Functions that run in Python tasks import their module there, so it must exist on every machine.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="strata-")) / "strata_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


_SHIPPED: set[str] = set()
