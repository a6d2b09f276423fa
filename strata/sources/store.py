"""Warehouse tables as versioned Parquet folders with a commit log.

Each write goes to a fresh version folder under ``<root>/<layer>/<table>/data/``. Only after the data
write has completed is a commit record ``<root>/<layer>/<table>/commits/<version>.json`` published (written
under a temporary name, then renamed, so it appears whole or not at all); readers take the newest committed
version. A write that stops half-way therefore leaves no commit, and the previous version stays the
readable one. ``remove_old_versions`` frees what the loads of this run have replaced; versions that an earlier run has
written are never deleted.

The commit record carries the row count (observed while writing, so the table is not read again) and the
schema (so readers need no inference pass over the files). Finding and reading it is one directory listing
and one small file read on the driver, with no Spark job.

Tables are also registered in the session catalog as ``<layer>.<table>`` pointing at their current
version, so SQL users can query them by name.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import remove_folders

COMMIT_SUFFIX = ".json"

# Versions that this run has begun to write, by table folder.
_written: dict[str, list[str]] = {}


@dataclass(frozen=True)
class Commit:
    version: str
    location: str
    rows: int
    fingerprint: str | None
    schema: T.StructType | None = None


def stored_schema(schema: T.StructType, partition_by: list[str] | None = None) -> T.StructType:
    """The schema a Parquet reader sees for ``schema`` written with ``partition_by``: every column nullable,
    partition columns last."""
    parts = list(partition_by or [])
    data = [f for f in schema.fields if f.name not in parts]
    tail = [schema[p] for p in parts]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in data + tail])


class TableStore:
    """Versioned tables under ``root`` (any filesystem Spark can write)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _base(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path):
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def ensure_layers(self, layers=("bronze", "silver", "gold")) -> None:
        """Create the catalog databases of the layers if absent."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def versions(self, layer: str, name: str) -> list[str]:
        """All committed versions of a table, the newest last."""
        folder = self._path(f"{self._base(layer, name)}/commits")
        fs = self._fs(folder)
        if not fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return sorted(n.removesuffix(COMMIT_SUFFIX) for n in names if n.endswith(COMMIT_SUFFIX) and not n.startswith(("_", ".")))

    def remove_old_versions(self, layer: str, name: str) -> int:
        """Delete what this run has written for a table and is not its current version, unfinished writes included.

        The commit record goes first, so a version without all its files is never listed. Returns the number removed. Do not
        call it while a query still reads an older version or another load of the table is writing.
        """
        base, current = self._base(layer, name), self.latest(layer, name)
        old = [v for v in _written.get(base, []) if current is None or v != current.version]
        for v in old:
            remove_folders(self.spark, [f"{base}/commits/{v}{COMMIT_SUFFIX}", f"{base}/commits/_pending-{v}{COMMIT_SUFFIX}",
                                        f"{base}/data/version={v}"])
            _written[base].remove(v)
        return len(old)

    def latest(self, layer: str, name: str) -> Commit | None:
        """The newest commit of a table, or None if it was never committed."""
        versions = self.versions(layer, name)
        if not versions:
            return None
        record = self._path(f"{self._base(layer, name)}/commits/{versions[-1]}{COMMIT_SUFFIX}")
        stream = self._fs(record).open(record)
        try:
            raw = bytes(self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        record = json.loads(raw.decode("utf-8"))
        schema = T.StructType.fromJson(json.loads(record["schema"])) if record.get("schema") else None
        return Commit(record["version"], record["location"], record["rows"], record["fingerprint"], schema)

    def write(self, df: DataFrame, layer: str, name: str, fingerprint: str | None = None,
              partition_by: list[str] | None = None) -> Commit:
        """Write ``df`` as a new version, then commit it and point the catalog at it."""
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        location = f"{self._base(layer, name)}/data/version={version}"
        _written.setdefault(self._base(layer, name), []).append(version)
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        rows = int(observed.get["rows"])
        commit = Commit(version, location, rows, fingerprint, stored_schema(df.schema, partition_by))
        self._publish(layer, name, commit)
        self.register(layer, name, commit)
        return commit

    def _publish(self, layer: str, name: str, commit: Commit) -> None:
        """Write the commit record under a temporary name, then rename it into place."""
        record = {"version": commit.version, "location": commit.location, "rows": commit.rows,
                  "fingerprint": commit.fingerprint, "schema": commit.schema.json() if commit.schema else None,
                  "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        folder = f"{self._base(layer, name)}/commits"
        pending = self._path(f"{folder}/_pending-{commit.version}{COMMIT_SUFFIX}")
        final = self._path(f"{folder}/{commit.version}{COMMIT_SUFFIX}")
        fs = self._fs(pending)
        stream = fs.create(pending, False)
        try:
            stream.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            stream.close()
        if not fs.rename(pending, final):
            raise OSError(f"could not publish the commit record {final.toString()}")

    def tables(self, layer: str) -> list[str]:
        """Names of the committed tables of a layer."""
        folder = self._path(f"{self.root}/{layer}")
        fs = self._fs(folder)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if self.versions(layer, n))

    def attach(self, layer: str) -> list[str]:
        """Make every saved table of a layer known to this session's catalog as ``layer.table``, without any load."""
        names = self.tables(layer)
        for name in names:
            self.register(layer, name, self.latest(layer, name))
        return names

    def register(self, layer: str, name: str, commit: Commit) -> None:
        """Point catalog table ``layer.name`` at a committed version."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        table = f"{layer}.{name}"
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{commit.location}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        elif commit.schema is not None:
            self.spark.catalog.createTable(table, path=commit.location, source="parquet", schema=commit.schema)
        else:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{commit.location}'")

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version of a table."""
        commit = self.latest(layer, name)
        if commit is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version under {self.root}")
        reader = self.spark.read if commit.schema is None else self.spark.read.schema(commit.schema)
        return reader.parquet(commit.location)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows to a log table (no versions: every appended batch is kept)."""
        df.write.mode("append").parquet(f"{self._base(layer, name)}/log")

    def read_log(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self._base(layer, name)}/log")
