"""Streaming maintenance: batch splits, re-deliveries, restarts and replays.

The feed is a made-up history over the six-application data set, written as
several files so that each micro-batch takes one file.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from golden import USERS, app_by_id, app_row, delete, insert, ts, update, write_folder
from dutyroll.operators import changes as ch
from dutyroll.operators.rollups import ROLLUPS, build
from dutyroll.plans import maintain
from dutyroll.plans.maintain import RollupMaintainer
from dutyroll.plans.store import TableStore
from dutyroll.sources.schemas import APPLICATION_CHANGE_SCHEMA, APPLICATION_COLUMNS, USER_CHANGE_SCHEMA, USER_COLUMNS
from dutyroll.sources.tables import SourceTables
from dutyroll.streaming.runner import StreamingMaintainer

NEW = app_row((7, 2, 2, 3, 1, 250, 25, "2022-10-05 08:00:00", "2022-10-05 08:00:00"))
HISTORY = [
    [update(10, app_by_id(5), app_by_id(5, status_id=5)), insert(11, NEW)],
    # A re-delivery of seq 10 and an out-of-order stale change of app 7.
    [update(10, app_by_id(5), app_by_id(5, status_id=5)),
     update(13, NEW, NEW[:4] + (5,) + NEW[5:]), update(12, NEW, NEW[:3] + (2,) + NEW[4:])],
    [delete(14, app_by_id(1)), update(15, app_by_id(4), app_by_id(4, sector_id=1, status_id=3)),
     (16, None, ts("2024-07-05 00:00:00"), None, None)],
    [update(17, app_by_id(2), app_by_id(2, actual_waiver_amount=90))],
]
USER_HISTORY = [
    [(20, "I", ts("2024-07-03 00:00:00"), None, (4, 2, ts("2024-07-03 00:00:00"), None))],
    [(21, "D", ts("2024-07-04 00:00:00"), USERS[1], None)],
]


def _landing(spark, scratch, batches, schema, name):
    folder = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def _rebuilt(spark, source, app_feed_rows, user_feed_rows):
    tables = SourceTables(spark, source)
    app_feed = spark.createDataFrame(app_feed_rows, APPLICATION_CHANGE_SCHEMA)
    user_feed = spark.createDataFrame(user_feed_rows, USER_CHANGE_SCHEMA)
    apps = ch.current_rows(tables.applications, app_feed, APPLICATION_COLUMNS)
    users = ch.current_rows(tables.users, user_feed, USER_COLUMNS)
    out = {}
    for name, spec in ROLLUPS.items():
        lookup = tables.lookup(spec.lookup) if spec.lookup else None
        facts = apps if spec.source == "applications" else users
        out[name] = build(spec, facts, lookup, tables.users)
    return out, apps


def _stream(spark, scratch, source, root, app_files, user_files):
    tables = SourceTables(spark, source)
    maintainer = RollupMaintainer(TableStore(spark, root), tables)
    runner = StreamingMaintainer(maintainer, f"{root}/_checkpoint")
    feeds = {"applications": app_files, "users": user_files}
    runner.run_available(feeds, max_files=1)
    return maintainer


@pytest.fixture(scope="module")
def source(spark, scratch):
    return write_folder(spark, scratch)


def test_stream_equals_rebuild(spark, scratch, source):
    # An empty delivery between batches gives a micro-batch with no changes.
    apps = _landing(spark, scratch, HISTORY[:2] + [[]] + HISTORY[2:], APPLICATION_CHANGE_SCHEMA, "apps")
    users = _landing(spark, scratch, USER_HISTORY, USER_CHANGE_SCHEMA, "users")
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    maintainer = _stream(spark, scratch, source, root, apps, users)
    assert maintainer.latest_version() >= 2
    expected, current = _rebuilt(spark, source, sum(HISTORY, []), sum(USER_HISTORY, []))
    for name in ROLLUPS:
        ok, msg = same_rows([tuple(r) for r in maintainer.rollup(name).collect()],
                            [tuple(r) for r in expected[name].collect()])
        assert ok, f"{name}: {msg}"
    ok, msg = same_rows([tuple(r) for r in maintainer.current("applications").collect()],
                        [tuple(r) for r in current.collect()])
    assert ok, msg
    # The stale seq 12 lost to seq 13: application 7 ends approved.
    row = maintainer.current("applications").where(F.col("id") == 7).first()
    assert row.status_id == 5


def test_restart_resumes_without_double_count(spark, scratch, source):
    folder = os.path.join(scratch, f"apps-{uuid.uuid4().hex[:8]}")
    users = _landing(spark, scratch, USER_HISTORY, USER_CHANGE_SCHEMA, "users")
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    schema = APPLICATION_CHANGE_SCHEMA
    for i, rows in enumerate(HISTORY[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    first = _stream(spark, scratch, source, root, folder, users)
    done = first.latest_version()
    for i, rows in enumerate(HISTORY[2:], start=2):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    second = _stream(spark, scratch, source, root, folder, users)
    assert second.latest_version() > done
    expected, _ = _rebuilt(spark, source, sum(HISTORY, []), sum(USER_HISTORY, []))
    for name in ("sector_daily", "status_daily", "sector_approved_daily", "registered_users_daily"):
        ok, msg = same_rows([tuple(r) for r in second.rollup(name).collect()],
                            [tuple(r) for r in expected[name].collect()])
        assert ok, f"{name}: {msg}"


def test_replayed_batch_is_a_no_op(spark, scratch, source):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    tables = SourceTables(spark, source)
    maintainer = RollupMaintainer(TableStore(spark, root), tables)
    maintainer.backfill()
    feed = spark.createDataFrame(HISTORY[0], APPLICATION_CHANGE_SCHEMA)
    maintainer.apply_batch(1, feed, None)
    before = sorted(tuple(r) for r in maintainer.rollup("sector_approved_daily", 1).collect())
    maintainer.apply_batch(1, feed, None)
    # The same changes again as a new batch: their seqs are not newer, nothing moves.
    maintainer.apply_batch(2, feed, None)
    after = sorted(tuple(r) for r in maintainer.rollup("sector_approved_daily", 2).collect())
    assert before == after
    assert maintainer.store.committed_versions("rollup_state") == [0, 1, 2]


def test_quarantine_reasons(spark, scratch):
    made_up = [
        (1, None, ts("2024-07-01 00:00:00"), None, None),
        (2, "X", ts("2024-07-01 00:00:00"), None, None),
        (3, "I", ts("2024-07-01 00:00:00"), None, None),
        (4, "U", ts("2024-07-01 00:00:00"), app_by_id(1), app_by_id(2)),
        (5, "D", ts("2024-07-01 00:00:00"), (None,) + app_by_id(1)[1:], None),
        (5, "D", ts("2024-07-01 00:00:00"), (None,) + app_by_id(1)[1:], None),
        (6, "i", ts("2024-07-01 00:00:00"), None, app_by_id(1)),
        (7, "U", ts("2024-07-01 00:00:00"), app_by_id(1), app_by_id(1)),
    ]
    feed = spark.createDataFrame(made_up, APPLICATION_CHANGE_SCHEMA)
    got = {r.seq: r.reason for r in ch.quarantine(feed).collect()}
    assert got == {1: "bad_op", 2: "bad_op", 3: "missing_image", 4: "id_mismatch",
                   5: "missing_id", 6: "bad_op"}
    assert [r.seq for r in ch.valid_changes(feed).collect()] == [7]



def test_compaction_keeps_facts_and_rollups(spark, scratch, source):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    tables = SourceTables(spark, source)
    maintainer = RollupMaintainer(TableStore(spark, root), tables, compact_every=2)
    maintainer.backfill()
    for version, rows in enumerate(HISTORY, start=1):
        users = USER_HISTORY[version - 1] if version <= len(USER_HISTORY) else None
        maintainer.apply_batch(
            version, spark.createDataFrame(rows, APPLICATION_CHANGE_SCHEMA),
            spark.createDataFrame(users, USER_CHANGE_SCHEMA) if users is not None else None)
    # Versions 1 and 2 are folded into one layer, and later versions 1 to 4.
    assert [len(maintainer._layers("applications", version)) for version in range(5)] == [1, 2, 2, 3, 2]
    expected, current = _rebuilt(spark, source, sum(HISTORY, []), sum(USER_HISTORY, []))
    ok, msg = same_rows([tuple(r) for r in maintainer.current("applications").collect()],
                        [tuple(r) for r in current.collect()])
    assert ok, msg
    for name in ROLLUPS:
        ok, msg = same_rows([tuple(r) for r in maintainer.rollup(name).collect()],
                            [tuple(r) for r in expected[name].collect()])
        assert ok, f"{name}: {msg}"


def test_feed_position_is_recorded(spark, scratch, source):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    maintainer = RollupMaintainer(TableStore(spark, root), SourceTables(spark, source))
    maintainer.backfill()
    maintainer.apply_batch(1, spark.createDataFrame(HISTORY[0], APPLICATION_CHANGE_SCHEMA),
                           spark.createDataFrame(USER_HISTORY[0], USER_CHANGE_SCHEMA))
    maintainer.apply_batch(2, spark.createDataFrame(HISTORY[1], APPLICATION_CHANGE_SCHEMA), None)
    assert maintainer.feed_position(1) == {"applications": 11, "users": 20}
    assert maintainer.feed_position(2) == {"applications": 13, "users": 20}


def test_dashboard_feed_on_a_processing_time_trigger(spark, scratch, source):
    from dutyroll.plans import stream_jobs

    folder = write_folder(spark, scratch, app_changes=HISTORY[0])
    root = os.path.join(scratch, f"feed-{uuid.uuid4().hex[:8]}")
    query = stream_jobs.stream_dashboard_feed(spark, folder, every="1 second", continuous=True, root=root)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    figures = {(r.report, r.label, r.measure): r.value
               for r in stream_jobs.dashboard_feed_figures(spark, root).collect()}
    # Application 5 is approved by the feed and application 7 is filed as pending.
    assert figures[("status_counts", "Approved", "status_counter")] == 5
    assert figures[("status_counts", "Pending", "status_counter")] == 2
    assert figures[("top_approved_sectors", "Manufacturing", "total_waiver")] == 130


def test_small_batch_reads_a_small_part_of_the_facts(spark, scratch, monkeypatch):
    monkeypatch.setattr(maintain, "FOLDER_ROWS", 50)
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    tables = SourceTables(spark, data_dir("sf0.001"))
    maintainer = RollupMaintainer(TableStore(spark, root), tables, [ROLLUPS["sector_daily"]], compact_every=2, by_id=True)
    maintainer.backfill()
    feed = tables.application_changes
    changed = ch.valid_rows(feed).where("id < 100")
    for version in (1, 2, 3):
        batch = feed.join(changed.where(F.col("seq") % 3 == version - 1).select("seq"), "seq", "left_semi")
        latest = ch.latest_changes(batch)
        near = maintainer.rows_near("applications", version - 1, latest)
        files = near.select(F.input_file_name()).distinct().count()
        assert near.count() <= 400 < tables.applications.count() and files <= 12
        assert latest.join(near, "id", "left_semi").count() == maintainer.touched_rows(
            "applications", version - 1, latest).select("id").distinct().count()
        maintainer.apply_batch(version, batch, None)
    expected = ch.current_rows(tables.applications, feed.join(changed.select("seq"), "seq", "left_semi"), APPLICATION_COLUMNS)
    assert same_rows([tuple(r) for r in maintainer.current().collect()], [tuple(r) for r in expected.collect()])[0]
    rebuilt = build(ROLLUPS["sector_daily"], expected, tables.lookup("sector"))
    assert same_rows([tuple(r) for r in maintainer.rollup("sector_daily").collect()], [tuple(r) for r in rebuilt.collect()])[0]
