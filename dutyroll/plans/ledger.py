"""A ledger of the feed files that a store has applied, so that each run reads only new ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyroll.plans.store import TableStore
from dutyroll.sources.files import FILE_COLUMNS, list_files, read_files
from dutyroll.sources.readers import table_path

FEED_FILES = "feed_files"
FEED_TABLES = {"applications": "application_changes", "users": "user_changes"}


class FeedLedger:
    """Tells for each version of a store which feed files it is made of.

    The files are written down before a version is computed, so a version that was
    stopped midway is computed again from the same files.
    """

    def __init__(self, store: TableStore, source_dir: str, sources: set[str]):
        self.store, self.source_dir, self.sources = store, source_dir, sorted(sources)

    def is_planned(self, version: int) -> bool:
        return self.store.is_committed(FEED_FILES, version)

    def plan(self, version: int) -> bool:
        """Make ``version`` of all files that no earlier version was made of; False if there are none."""
        found = reduce(DataFrame.unionByName, [
            list_files(self.store.spark, [table_path(self.source_dir, FEED_TABLES[source])]).select(
                F.lit(source).alias("source"), *FILE_COLUMNS)
            for source in self.sources])
        if self.store.exists(FEED_FILES):
            applied = self.store.read_all(FEED_FILES)
            found = found.join(applied, ["source", *FILE_COLUMNS], "left_anti")
        if found.isEmpty():
            return False
        self.store.write(FEED_FILES, found, version)
        return True

    def read(self, source: str, version: int) -> DataFrame | None:
        """The changes of ``source`` in the files of ``version``, None if it has none."""
        files = self.store.read(FEED_FILES, version).where(F.col("source") == source)
        return read_files(self.store.spark, FEED_TABLES[source], files)
