"""Versioned Parquet tables with atomic publication.

Parquet folders cannot be updated in place, so every write of a table goes to
a new folder ``<root>/<table>/v=<n>-<attempt>``.  A version becomes visible
only when its commit marker ``<root>/<table>/_commits/<n>.json`` exists and
names the folder of the attempt that finished; the marker is written after the
data, so readers never see a half-written version, and a replayed batch finds
its commit and is skipped.  Nothing is overwritten or deleted: a failed
attempt leaves an orphan folder that no marker names.  The marker also
records the change-feed position the version reflects and when it was
committed (the audit stamp of every row in that version).

Paths go through the Hadoop FileSystem API, so the same code works on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import datetime
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep state and checkpoints there because every executor can reach
    it; a machine-local temporary folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    return root.rstrip("/")


#: Changes when the tables in a store change their layout, so that stores of an older one are not gone on with.
LAYOUT = 2


def job_root(spark: SparkSession, job: str, snapshot: str) -> str:
    """The lasting folder of ``job`` for one snapshot of its sources, under the work root."""
    return f"{work_root(spark)}/dutyroll-{LAYOUT}/{job}/{snapshot}"


#: Versions whose plan and metadata a store keeps at hand.
CACHED_VERSIONS = 256


def _remember(cache: dict, key, value):
    """Put a value into a cache that forgets its oldest entry when full."""
    if len(cache) >= CACHED_VERSIONS:
        cache.pop(next(iter(cache)))
    cache[key] = value
    return value


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Committed versions never change, so their metadata can be kept.
        self._meta: dict[tuple[str, int], dict] = {}
        self._plans: dict[tuple[str, int], DataFrame] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _commit_dir(self, table: str) -> str:
        return f"{self.root}/{table}/_commits"

    def version_path(self, table: str, version: int) -> str:
        """Data folder of a committed version."""
        return self.metadata(table, version)["path"]

    def committed_versions(self, table: str) -> list[int]:
        path, fs = self._fs(self._commit_dir(table))
        if not fs.exists(path):
            return []
        versions = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.endswith(".json"):
                versions.append(int(name[: -len(".json")]))
        return sorted(versions)

    def latest_version(self, table: str) -> int | None:
        versions = self.committed_versions(table)
        return versions[-1] if versions else None

    def is_committed(self, table: str, version: int) -> bool:
        path, fs = self._fs(f"{self._commit_dir(table)}/{version}.json")
        return bool(fs.exists(path))

    def metadata(self, table: str, version: int | None = None) -> dict:
        version = self.latest_version(table) if version is None else version
        if version is None:
            return {}
        if (table, version) in self._meta:
            return self._meta[(table, version)]
        return _remember(self._meta, (table, version), self._read_marker(table, version))

    def _read_marker(self, table: str, version: int) -> dict:
        path, fs = self._fs(f"{self._commit_dir(table)}/{version}.json")
        stream = fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = []
            line = reader.readLine()
            while line is not None:
                text.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("".join(text))

    def write(self, table: str, df: DataFrame, version: int, meta: dict | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as ``version`` of ``table`` and commit it."""
        if self.is_committed(table, version):
            raise FileExistsError(f"{table} version {version} is already committed")
        attempt = uuid.uuid4().hex[:12]
        target = f"{self.root}/{table}/v={version}-{attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._commit(table, version, attempt, {"path": target, "schema": df.schema.jsonValue(), **(meta or {})})
        return target

    def replace(self, table: str, df: DataFrame, meta: dict | None = None) -> int:
        """Write ``df`` as the next version of ``table``, which readers then get instead of the last one."""
        latest = self.latest_version(table)
        version = 0 if latest is None else latest + 1
        self.write(table, df, version, meta)
        return version

    def link(self, table: str, version: int, path: str, meta: dict | None = None) -> None:
        """Commit existing data at ``path`` as ``version`` of ``table`` without copying it."""
        self._commit(table, version, "linked", {"path": path, **(meta or {})})

    def carry(self, table: str, version: int) -> None:
        """Commit ``version`` of ``table`` as unchanged from the previous version."""
        if not self.is_committed(table, version):
            meta = {k: v for k, v in self.metadata(table, version - 1).items()
                    if k not in ("version", "committed_at")}
            self._commit(table, version, "carried", meta)

    def _commit(self, table: str, version: int, attempt: str, meta: dict) -> None:
        stamp = datetime.datetime.now(datetime.timezone.utc).isoformat(timespec="seconds")
        body = json.dumps({"version": version, "committed_at": stamp, **meta}, default=str)
        final, fs = self._fs(f"{self._commit_dir(table)}/{version}.json")
        staging, _ = self._fs(f"{self._commit_dir(table)}/.{version}-{attempt}.json.tmp")
        out = fs.create(staging, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        # rename() does not replace an existing marker, so two attempts cannot
        # both commit one version.
        if not fs.rename(staging, final):
            raise FileExistsError(f"could not commit {table} version {version}")

    def read(self, table: str, version: int | None = None) -> DataFrame:
        version = self.latest_version(table) if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        if (table, version) in self._plans:
            return self._plans[(table, version)]
        return _remember(self._plans, (table, version), self._reader(table, version).parquet(self.version_path(table, version)))

    def _reader(self, table: str, version: int):
        """A reader that knows the columns of a version, which a table without rows may not tell by its files."""
        schema = self.metadata(table, version).get("schema")
        return self.spark.read.schema(StructType.fromJson(schema)) if schema else self.spark.read

    def read_all(self, table: str) -> DataFrame:
        """The rows of all versions of ``table`` together."""
        versions = self.committed_versions(table)
        return self._reader(table, versions[-1]).parquet(*[self.version_path(table, v) for v in versions])

    def exists(self, table: str) -> bool:
        return self.latest_version(table) is not None
