"""Keep facts and rollups current from streamed change feeds.

Both feeds are read with their explicit nested schemas and unioned into one
stream of a common layout, so one query (one checkpoint) serves both.  Each
micro-batch goes through ``foreachBatch`` to
:meth:`~dutyroll.plans.maintain.RollupMaintainer.apply_batch` as version
``batch_id + 1``:

* replays: a re-run micro-batch has the same id, finds its versions
  committed and is skipped, so nothing is counted twice;
* re-deliveries and out-of-order changes: a change applies only if its seq
  is higher than the one that wrote the stored row, also across batches;
* late changes: there is no watermark and no time window; a change of any
  age amends its own filing day, and the state grows with days x members.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.plans.maintain import RollupMaintainer
from dutyroll.sources.schemas import APPLICATION_CHANGE_SCHEMA, USER_CHANGE_SCHEMA

FEED_SCHEMAS = {"applications": APPLICATION_CHANGE_SCHEMA, "users": USER_CHANGE_SCHEMA}


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob for one file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        # A glob that matches exactly this file.
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, path: str, source: str, max_files: int | None = None) -> DataFrame:
    """Stream a change feed of ``source`` ('applications' or 'users') in a common layout.

    Files are found in sub-folders too, so each delivery can land in its own folder.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[source]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    feed = reader.parquet(stream_path(spark, path))
    images = {"applications": ("a_before", "a_after"), "users": ("u_before", "u_after")}
    cols = [F.lit(source).alias("feed"), "seq", "op", "changed_at"]
    for name, (before, after) in images.items():
        schema = FEED_SCHEMAS[name]
        if name == source:
            cols += [F.col("before").alias(before), F.col("after").alias(after)]
        else:
            cols += [F.lit(None).cast(schema["before"].dataType).alias(before),
                     F.lit(None).cast(schema["after"].dataType).alias(after)]
    return feed.select(*cols)


def _feed_part(batch: DataFrame, source: str) -> DataFrame:
    before, after = ("a_before", "a_after") if source == "applications" else ("u_before", "u_after")
    return batch.where(F.col("feed") == source).select(
        "seq", "op", "changed_at", F.col(before).alias("before"), F.col(after).alias("after")
    )


class StreamingMaintainer:
    """Runs a :class:`RollupMaintainer` over streamed feeds.

    ``after_batch(version)`` is called after each applied micro-batch, e.g. to
    publish dashboard figures from the new versions.
    """

    def __init__(self, maintainer: RollupMaintainer, checkpoint: str,
                 after_batch: Callable[[int], None] | None = None):
        self.maintainer = maintainer
        self.checkpoint = checkpoint
        self.after_batch = after_batch

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch = batch.persist()
        try:
            present = {row["feed"] for row in batch.select("feed").distinct().collect()}
            feeds = {
                source: (_feed_part(batch, source) if source in present else None)
                for source in ("applications", "users")
            }
            self.maintainer.apply_batch(version, feeds["applications"], feeds["users"])
            if self.after_batch is not None:
                self.after_batch(version)
        finally:
            batch.unpersist()

    def start(self, feeds: dict[str, str], trigger: dict | None = None,
              max_files: int | None = None, query_name: str | None = None):
        """Start the query over ``feeds`` ({source: path}); returns the StreamingQuery.

        ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
        ``{"processingTime": "15 seconds"}`` or ``{"availableNow": True}``.
        """
        self.maintainer.backfill()
        spark = self.maintainer.spark
        stream = None
        for source, path in feeds.items():
            part = read_feed(spark, path, source, max_files)
            stream = part if stream is None else stream.unionByName(part)
        writer = (
            stream.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
        )
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    def run_available(self, feeds: dict[str, str], max_files: int | None = None) -> None:
        """Process everything available now, then stop."""
        query = self.start(feeds, {"availableNow": True}, max_files)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
