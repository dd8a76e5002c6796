"""The source tables of a run and the lasting store of its job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from dutyroll.plans.store import TableStore, job_root
from dutyroll.sources.files import files_digest
from dutyroll.sources.readers import table_path
from dutyroll.sources.schemas import LOOKUPS
from dutyroll.sources.tables import SourceTables


@dataclass
class Run:
    spark: SparkSession
    tables: SourceTables
    store: TableStore


def snapshot_digest(spark: SparkSession, source_dir: str) -> str:
    """Identifies the snapshot in ``source_dir``; the change feeds may grow without changing it."""
    return files_digest(spark, [table_path(source_dir, t) for t in ("applications", "users", *LOOKUPS.values())])


def start_run(spark: SparkSession, source_dir: str, job: str, root: str | None = None) -> Run:
    """Open ``source_dir`` and the job's store, which later runs of the job go on with.

    By default the store lies under the work root, one for each snapshot: a new
    export starts a new chain of versions.
    """
    root = root or job_root(spark, job, snapshot_digest(spark, source_dir))
    return Run(spark=spark, tables=SourceTables(spark, source_dir), store=TableStore(spark, root))
