"""Streaming jobs over a folder of source tables.

Each job backfills from the snapshots, streams the change feed files of the
folder through a :class:`~dutyroll.streaming.runner.StreamingMaintainer` and
returns the final state.  They process what is available and stop
(``availableNow``); a later run resumes from the job's lasting store with what is
new.  The same runner takes a ``processingTime`` trigger to run
continuously against a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.operators import reports
from dutyroll.operators.rollups import ROLLUPS
from dutyroll.plans.context import Run, start_run
from dutyroll.plans.ledger import FEED_TABLES
from dutyroll.plans.maintain import RollupMaintainer
from dutyroll.plans.report_jobs import REPORT_NAMES
from dutyroll.plans.store import TableStore
from dutyroll.sources.readers import table_path
from dutyroll.sources.schemas import MONEY_TOTAL
from dutyroll.streaming.runner import StreamingMaintainer



def run_stream(run: Run, source_dir: str, specs: list[str], sources: tuple[str, ...],
               trigger: dict | None = None, after_batch=None) -> RollupMaintainer:
    maintainer = RollupMaintainer(run.store, run.tables, [ROLLUPS[n] for n in specs], sources, by_id=True)
    runner = StreamingMaintainer(maintainer, f"{run.store.root}/_checkpoint", after_batch)
    feeds = {s: table_path(source_dir, FEED_TABLES[s]) for s in sources}
    query = runner.start(feeds, trigger or {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return maintainer


def _stream_rollup(spark: SparkSession, source_dir: str, name: str, root: str | None) -> DataFrame:
    run = start_run(spark, source_dir, f"stream_{name}", root)
    spec = ROLLUPS[name]
    maintainer = run_stream(run, source_dir, [name], (spec.source,))
    return maintainer.rollup(name)


def stream_sector_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stream_rollup(spark, source_dir, "sector_daily", root)


def stream_status_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stream_rollup(spark, source_dir, "status_daily", root)


def stream_sector_approved_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stream_rollup(spark, source_dir, "sector_approved_daily", root)


def stream_registered_users_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stream_rollup(spark, source_dir, "registered_users_daily", root)


def stream_all_rollups(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One streaming query over both feeds keeping all six rollups current."""
    run = start_run(spark, source_dir, "stream_all_rollups", root)
    maintainer = run_stream(run, source_dir, list(ROLLUPS), ("applications", "users"))
    return maintainer.row_counts()


def stream_merge_applications(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current applications kept up to date from the streamed feed."""
    run = start_run(spark, source_dir, "stream_merge_applications", root)
    maintainer = run_stream(run, source_dir, [], ("applications",))
    return maintainer.current("applications")


LONG_FORM = {
    "report_status_counts": ("status_counts", "application_status", ["status_counter"]),
    "report_top_approved_sectors": ("top_approved_sectors", "sector_with_approved_applications", ["total_waiver"]),
    "report_waiver_by_sector": ("waiver_by_sector", "sector", ["total_waiver"]),
    "report_waiver_by_user_type": ("waiver_by_user_type", "user_category", ["total_waiver"]),
    "report_registered_users": ("registered_users", None, ["total_registered_users"]),
    "report_shipping_and_waiver": ("shipping_and_waiver", None, ["total_waiver", "total_shipping"]),
}


def long_form(figures: dict[str, DataFrame]) -> DataFrame:
    """All figures as ``(report, label, measure, value)`` rows."""
    out = None
    for name, (report, label, measures) in LONG_FORM.items():
        for measure in measures:
            part = figures[name].select(
                F.lit(report).alias("report"),
                (F.col(label) if label else F.lit(None).cast("string")).alias("label"),
                F.lit(measure).alias("measure"),
                F.col(measure).cast(MONEY_TOTAL).alias("value"),
            )
            out = part if out is None else out.unionByName(part)
    return out


def stream_dashboard_feed(spark: SparkSession, source_dir: str, every: str = "15 seconds",
                          continuous: bool = False, root: str | None = None):
    """Dashboard figures refreshed from streamed changes after every micro-batch.

    With ``continuous`` the query triggers every ``every`` and keeps running;
    the StreamingQuery is returned and the caller stops it, while the figures
    are published as versioned tables under ``root``.  Otherwise it processes
    what is available and returns the final figures in long form.
    """
    run = start_run(spark, source_dir, "stream_dashboard_feed", root)
    holder: dict[str, RollupMaintainer] = {}

    def publish(version: int) -> None:
        maintainer = holder["m"]
        figures = {
            name: figure(maintainer.rollup(rollup, version))
            for name, (rollup, figure) in reports.REPORTS.items()
        }
        figures["report_registered_users"] = reports.registered_users(
            maintainer.current("users", version)
        )
        for name in REPORT_NAMES:
            if not run.store.is_committed(name, version):
                run.store.write(name, figures[name], version)

    maintainer = RollupMaintainer(run.store, run.tables, list(ROLLUPS.values()), ("applications", "users"), by_id=True)
    holder["m"] = maintainer
    maintainer.backfill()
    publish(0)
    runner = StreamingMaintainer(maintainer, f"{run.store.root}/_checkpoint", publish)
    feeds = {s: table_path(source_dir, FEED_TABLES[s]) for s in ("applications", "users")}
    trigger = {"processingTime": every} if continuous else {"availableNow": True}
    query = runner.start(feeds, trigger)
    if continuous:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return long_form({name: run.store.read(name) for name in REPORT_NAMES})


def dashboard_feed_figures(spark: SparkSession, root: str) -> DataFrame:
    """Latest published figures of a dashboard feed under ``root``, in long form."""
    store = TableStore(spark, root)
    return long_form({name: store.read(name) for name in REPORT_NAMES})
