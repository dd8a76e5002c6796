"""One place to load the source tables of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutyroll.sources.readers import read_table
from dutyroll.sources.schemas import LOOKUPS


class SourceTables:
    """Lazily loaded, typed source tables under one folder.

    Every table is a plain scan: no data is cached, so Catalyst keeps pruning
    columns and pushing filters into the Parquet reader per query.  Only the
    typed plan of each table is kept, so its file schema is checked once.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._plans: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        if table not in self._plans:
            self._plans[table] = read_table(self.spark, self.source_dir, table)
        return self._plans[table]

    @property
    def applications(self) -> DataFrame:
        return self.read("applications")

    @property
    def users(self) -> DataFrame:
        return self.read("users")

    @property
    def application_changes(self) -> DataFrame:
        return self.read("application_changes")

    @property
    def user_changes(self) -> DataFrame:
        return self.read("user_changes")

    def lookup(self, name: str) -> DataFrame:
        """The lookup ``name`` ('sector', 'status', ...) as ``(id, name)``.

        No broadcast hint is given: labels are joined after aggregation, and
        the planner broadcasts a lookup only when its measured size is under
        ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
        the size at run time), so a mis-bound large table is never shipped
        to every executor.
        """
        return self.read(LOOKUPS[name])
