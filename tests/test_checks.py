"""Ingestion checks, label folding, the forecast and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from golden import write_folder
from dutyroll.functions.labels import fold_label, fold_label_py
from dutyroll.operators.changes import current_rows
from dutyroll.operators.forecast import waiver_cost_forecast
from dutyroll.operators import rollups
from dutyroll.operators.rollups import APPLICATION_ROLLUPS, rollups_delta, signed
from dutyroll.plans import analysis_jobs as aj
from dutyroll.plans import change_jobs, ingest
from dutyroll.sources.readers import SchemaMismatch, conform, read_table
from dutyroll.sources.schemas import APPLICATION_COLUMNS, APPLICATION_SCHEMA
from dutyroll.sources.tables import SourceTables


def test_ingest_keeps_every_row(spark):
    source = data_dir("odd")
    got = ingest.ingest_applications(spark, source)
    raw = spark.read.parquet(f"{source}/applications.parquet")
    assert got.schema == APPLICATION_SCHEMA or [f.dataType for f in got.schema] == [
        f.dataType for f in APPLICATION_SCHEMA]
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0


def test_ingest_fails_on_repeated_or_null_id(spark, scratch):
    rows = [(1, None, None, None, None, None, None, None, None)] * 2
    folder = os.path.join(scratch, f"dup-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame(rows, APPLICATION_SCHEMA).write.parquet(f"{folder}/applications.parquet")
    with pytest.raises(ingest.InvalidKeys):
        ingest.ingest_applications(spark, folder)
    folder2 = os.path.join(scratch, f"null-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([(None,) + rows[0][1:]], APPLICATION_SCHEMA).write.parquet(
        f"{folder2}/applications.parquet")
    with pytest.raises(ingest.InvalidKeys):
        ingest.ingest_applications(spark, folder2)


def test_schema_check_rejects_missing_and_lossy_columns(spark):
    narrow = spark.createDataFrame([(1, 2.5)], "id bigint, total_shipping_amount double")
    with pytest.raises(SchemaMismatch):
        conform(narrow, APPLICATION_SCHEMA, "applications")
    widened = spark.createDataFrame([(1,)], "id int")
    assert conform(widened, T.StructType([T.StructField("id", T.LongType())])).schema["id"].dataType == T.LongType()
    zoned = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "created_at timestamp")
    with pytest.raises(SchemaMismatch):
        conform(zoned, T.StructType([T.StructField("created_at", T.TimestampNTZType())]))


def test_fold_label_matches_unicode_rule(spark):
    # Made-up labels with case, accents, trailing and inner spaces.
    names = ["Renewable Energy", "Renewable Énergy", "SOLID MINERALS ", "Solid Minerals", " Mining",
             "Mi ning", "Çà et là", "ca ET LA  ", "Straße", "naïvé", "Ångström"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(fold_label("name")).collect()]
    assert got == [fold_label_py(n) for n in names]
    assert got[0] == got[1] and got[2] == got[3] and got[4] != got[5] and got[6] == got[7]


def test_label_collation_groups_on_data(spark):
    groups = {(r.lookup, r.label): r.ids for r in aj.label_collation_groups(spark, data_dir("sf0.01")).collect()}
    assert groups[("sector", "Renewable Energy")] == [5, 12]
    assert groups[("sector", "SOLID MINERALS ")] == [3, 11]
    assert groups[("user_type", "Company")] == [1, 6]


def test_forecast_against_brute_force(spark):
    source = data_dir("sf0.01")
    got = {r.sector_id: r for r in aj.waiver_cost_forecast(spark, source).collect()}
    tables = SourceTables(spark, source)
    facts = current_rows(tables.applications, tables.application_changes, APPLICATION_COLUMNS).toPandas()
    facts = facts[facts.created_at.notna()]
    facts["q"] = facts.created_at.dt.year * 4 + facts.created_at.dt.quarter - 1
    next_q = facts.q.max() + 1
    for sector, part in facts.groupby("sector_id", dropna=False):
        key = None if pd.isna(sector) else int(sector)
        row = got[key]
        decided = part.status_id.isin([3, 5, 6]).sum()
        rate = (part.status_id == 5).sum() / decided if decided else 0.0
        share = part.status_id.map(lambda status: 1.0 if status == 5 else rate if status in (1, 2, 4) else 0.0)
        cost = part.actual_waiver_amount.astype(float).fillna(0.0) * share
        quarterly = cost.groupby(part.q).sum()
        if len(quarterly) >= 2:
            slope, intercept = np.polyfit(quarterly.index.astype(float), quarterly.values, 1)
            trend = max(intercept + slope * next_q, 0.0)
        else:
            trend = float(quarterly.iloc[0])
        open_waiver = float(part[part.status_id.isin([1, 2, 4])].actual_waiver_amount.dropna().sum())
        assert row.trend_waiver == row.forecast_waiver == pytest.approx(trend, rel=1e-6, abs=1e-3)
        assert row.pipeline_waiver == pytest.approx(open_waiver * rate, rel=1e-9, abs=1e-6)


def test_forecast_of_a_past_quarter(spark):
    """Steady filings, of which recent ones are mostly undecided, are forecast at their settled cost."""
    rows = []
    for quarter in range(6):
        undecided = {4: 30, 5: 60}.get(quarter, 0)
        for i in range(90):
            status = 1 if i < undecided else 5 if i % 3 else 3
            rows.append((dt.datetime(2023 + quarter // 4, quarter % 4 * 3 + 2, 1), 1, status, Decimal(10)))
    filed = spark.createDataFrame(rows, "created_at timestamp_ntz, sector_id int, status_id int, actual_waiver_amount decimal(18,4)")
    sectors = spark.createDataFrame([(1, "Mining")], "id int, name string")
    (row,) = waiver_cost_forecast(filed, sectors).collect()
    assert row.forecast_waiver == pytest.approx(600, rel=0.01)


def test_forecast_leaves_out_an_unfinished_quarter(spark):
    """Filings that stop in the first month of a quarter say little about its cost."""
    days = [dt.datetime(2023 + q // 4, q % 4 * 3 + 1 + month, 28) for q in range(5) for month in range(3)]
    rows = [(day, 1, 5, Decimal(10)) for day in [*days, dt.datetime(2024, 4, 2)]]
    filed = spark.createDataFrame(rows, "created_at timestamp_ntz, sector_id int, status_id int, actual_waiver_amount decimal(18,4)")
    (row,) = waiver_cost_forecast(filed, spark.createDataFrame([(1, "Mining")], "id int, name string")).collect()
    assert (row.forecast_quarter_start, row.quarters_observed) == (dt.date(2024, 4, 1), 5)
    assert row.forecast_waiver == pytest.approx(30)


def test_rerating_reads_applications_once(spark):
    plan = change_jobs.rerate_propagation(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and plan.count("lk_sectors.parquet") == 1


def test_backfill_scans_applications_once_and_prunes(spark):
    source = data_dir("sf0.01")
    tables = SourceTables(spark, source)
    direct = [s for s in APPLICATION_ROLLUPS if not s.via_user]
    state = rollups_delta(direct, signed(tables.applications, 1))
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "updated_at" not in scan and " id#" not in scan


def test_approved_filter_reaches_parquet(spark):
    source = data_dir("sf0.01")
    df = read_table(spark, source, "applications").where(F.col("status_id") == 5).select("sector_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status_id), EqualTo(status_id,5)]" in plan
    assert "ReadSchema: struct<sector_id:int,status_id:int>" in plan


def test_empty_inputs(spark, scratch):
    folder = write_folder(spark, scratch, applications=[], users=[])
    assert [tuple(r) for r in aj.shipping_total(spark, folder).collect()] == [(None,)]
    assert [tuple(r) for r in aj.fast_turnaround_share(spark, folder).collect()] == [(None,)]
    assert [tuple(r) for r in aj.repeat_applicant_volume(spark, folder).collect()] == [(0,)]
    assert [tuple(r) for r in aj.shipping_avg(spark, folder).collect()] == [(None,)]


def test_small_batch_scans_facts_without_shuffling_them(spark, scratch):
    from golden import app_by_id, update
    from dutyroll.operators import changes as ch
    from dutyroll.plans.maintain import RollupMaintainer
    from dutyroll.plans.store import TableStore
    from dutyroll.sources.schemas import APPLICATION_CHANGE_SCHEMA

    source = data_dir("sf0.01")
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    maintainer = RollupMaintainer(TableStore(spark, root), SourceTables(spark, source))
    maintainer.backfill()
    feed = spark.createDataFrame([update(1, app_by_id(1), app_by_id(1, status_id=5))],
                                 APPLICATION_CHANGE_SCHEMA)
    touched = maintainer.touched_rows("applications", 0, ch.latest_changes(feed))
    touched.collect()
    plan = touched._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final and "LeftSemi" in final
    assert "SortMergeJoin" not in final
    # The only shuffle is the de-duplication of the batch's ids, not the facts.
    assert final.count("Exchange hashpartitioning") == 1


def test_large_filers_are_joined_apart(spark, monkeypatch):
    tables = SourceTables(spark, data_dir("sf0.001"))
    plain = rollups.with_user_types(tables.applications, tables.users)
    monkeypatch.setattr(rollups, "LARGE_FILER", 10)
    assert not tables.applications.groupBy("user_id").count().where("count > 10").isEmpty()
    apart = rollups.with_user_types_of_all(tables.applications, tables.users)
    assert apart.columns == plain.columns
    assert apart.exceptAll(plain).isEmpty() and plain.exceptAll(apart).isEmpty()
