"""Jobs on the six-application data set against answers worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import APPLICATIONS, app_by_id, app_row, delete, insert, update, write_folder
from dutyroll.plans import analysis_jobs as aj
from dutyroll.plans import change_jobs as cj
from dutyroll.plans import report_jobs as rp
from dutyroll.plans import rollup_jobs as rj

D = Decimal
DAY = dt.date(2022, 10, 3)


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return write_folder(spark, scratch)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_application_type_daily(spark, golden):
    got = {(r.application_type, r.daily_application_type_count, r.daily_waiver_value)
           for r in rj.application_type_daily(spark, golden).collect() if r.created_date == DAY}
    assert got == {("New", 3, D("240")), ("Renewal", 1, None)}


def test_sector_daily_and_calendar(spark, golden):
    got = {r.sector: (r.daily_count, r.daily_shipping_value, r.daily_waiver_value, r.day, r.dayname,
                      r.quarter, r.year)
           for r in rj.sector_daily(spark, golden).collect() if r.created_date == DAY}
    assert got == {
        "Agriculture": (2, D("1500"), D("100"), 3, "Monday", 4, 2022),
        "Manufacturing": (1, D("2000"), D("100"), 3, "Monday", 4, 2022),
        "Mining": (1, D("400"), D("40"), 3, "Monday", 4, 2022),
    }


def test_registered_users_daily(spark, golden):
    got = {(r.created_date, r.user_daily_count) for r in rj.registered_users_daily(spark, golden).collect()}
    assert got == {(dt.date(2022, 9, 30), 2), (dt.date(2022, 10, 1), 1)}


def test_reports_in_order(spark, golden):
    assert rows(rp.report_status_counts(spark, golden)) == [("Approved", 4), ("Pending", 1), ("Rejected", 1)]
    assert rows(rp.report_top_approved_sectors(spark, golden)) == [
        ("Agriculture", D("160")), ("Manufacturing", D("100")), ("Mining", D("40"))]
    assert rows(rp.report_waiver_by_sector(spark, golden)) == [
        ("Agriculture", D("160")), ("Manufacturing", D("130")), ("Mining", D("40"))]
    assert rows(rp.report_waiver_by_user_type(spark, golden)) == [("Company", D("230")), ("Individual", D("100"))]
    assert rows(rp.report_registered_users(spark, golden)) == [(3,)]
    assert rows(rp.report_shipping_and_waiver(spark, golden)) == [(D("330"), D("7700"))]


def test_shipping_figures(spark, golden):
    assert rows(aj.shipping_total(spark, golden)) == [(D("7700"),)]
    assert rows(aj.shipping_max(spark, golden)) == [(D("3000"),)]
    assert round(rows(aj.shipping_avg(spark, golden))[0][0], 4) == 1283.3333


def test_daily_windows(spark, golden):
    peaks = sorted(rows(aj.daily_peak_waiver(spark, golden)))
    assert peaks == [(DAY, D("100"))] * 3 + [(dt.date(2023, 1, 9), D("60"))]
    ranks = {r.sector: (r.rnk, r.drnk, r.rn) for r in aj.daily_sector_ranking(spark, golden).collect()
             if r.created_date == DAY}
    assert ranks == {"Agriculture": (1, 1, 1), "Manufacturing": (1, 1, 2), "Mining": (3, 2, 3)}
    neighbors = sorted(rows(aj.daily_waiver_neighbors(spark, golden)))
    assert neighbors == [(DAY, D("240"), None, D("60")), (dt.date(2023, 1, 9), D("60"), D("240"), None)]


def test_turnaround(spark, golden):
    assert rows(aj.fast_turnaround_share(spark, golden)) == [(0.5,)]
    minutes = dict((r.id, r.minutes) for r in aj.turnaround_minutes(spark, golden).collect())
    assert [minutes[i] for i in range(1, 7)] == [26, 27, 0, 1505, 87840, 10]


def test_repeat_activity(spark, golden):
    assert [r.id for r in aj.consecutive_month_activity(spark, golden).collect()] == [5]
    assert rows(aj.repeat_applicant_volume(spark, golden)) == [(8,)]
    assert sorted(r.month for r in aj.active_months(spark, golden).collect()) == [1, 10, 11]


def approved_totals(df):
    return {r[0]: r[1] for r in df.collect()}


def test_late_first_approval(spark, scratch):
    folder = write_folder(spark, scratch, app_changes=[
        update(10, app_by_id(5), app_by_id(5, status_id=5))])
    approved = {(r.created_date, r.sector): r.daily_waiver_value
                for r in rj.incr_sector_approved_update(spark, folder).collect()}
    assert approved[(dt.date(2022, 11, 15), "Manufacturing")] == D("30")
    net_status = {(r.created_date, r.application_status): r.status_counter
                  for r in rj.incr_status_transition(spark, folder).collect()}
    assert (dt.date(2022, 11, 15), "Rejected") not in net_status
    posted_status = {(r.created_date, r.application_status): r.status_counter
                     for r in rj.posted_status_daily(spark, folder).collect()}
    assert posted_status[(dt.date(2022, 11, 15), "Rejected")] == 0
    assert posted_status[(dt.date(2022, 11, 15), "Approved")] == 1


def _by_sector(df):
    out = {}
    for r in df.collect():
        out[r.sector] = out.get(r.sector, D(0)) + (r.daily_waiver_value or D(0))
    return out


def test_repeat_edit_counts_again_only_under_posted(spark, scratch):
    folder = write_folder(spark, scratch, app_changes=[update(10, app_by_id(1), app_by_id(1))])
    assert _by_sector(rj.incr_sector_approved_update(spark, folder))["Agriculture"] == D("160")
    assert _by_sector(rj.posted_sector_approved(spark, folder))["Agriculture"] == D("260")


def test_revocation(spark, scratch):
    folder = write_folder(spark, scratch, app_changes=[update(10, app_by_id(4), app_by_id(4, status_id=3))])
    assert "Mining" not in _by_sector(rj.incr_sector_approved_update(spark, folder))
    assert _by_sector(rj.posted_sector_approved(spark, folder))["Mining"] == D("40")


def test_sector_move_and_delete(spark, scratch):
    folder = write_folder(spark, scratch, app_changes=[
        update(10, app_by_id(4), app_by_id(4, sector_id=1)), delete(11, app_by_id(1))])
    net = {(r.created_date, r.sector): (r.daily_count, r.daily_shipping_value, r.daily_waiver_value)
           for r in rj.incr_sector(spark, folder).collect()}
    assert (DAY, "Mining") not in net
    # Application 1 is deleted, application 4 moved in: 3 (500, NULL) and 4 (400, 40).
    assert net[(DAY, "Agriculture")] == (2, D("900"), D("40"))
    posted = {(r.created_date, r.sector) for r in rj.posted_sector_daily(spark, folder).collect()}
    assert (DAY, "Mining") in posted


def test_delete_leaves_null_sum(spark, scratch):
    folder = write_folder(spark, scratch, app_changes=[delete(10, app_by_id(1))])
    net = {(r.created_date, r.sector): (r.daily_count, r.daily_shipping_value, r.daily_waiver_value)
           for r in rj.incr_sector(spark, folder).collect()}
    assert net[(DAY, "Agriculture")] == (1, D("500"), None)


def test_null_amount_and_unknown_lookup(spark, scratch):
    new_null = app_row((7, 1, 1, 3, 1, 100, None, "2022-10-03 15:00:00", "2022-10-03 15:00:00"))
    new_unknown = app_row((8, 1, 1, 99, 1, 100, 5, "2022-10-03 16:00:00", "2022-10-03 16:00:00"))
    folder = write_folder(spark, scratch, app_changes=[insert(10, new_null), insert(11, new_unknown)])
    net = {(r.sector_id, r.sector): (r.daily_count, r.daily_waiver_value)
           for r in rj.incr_sector(spark, folder).collect() if r.created_date == DAY}
    assert net[(3, "Mining")] == (2, D("40"))
    assert net[(99, "Not Specified")] == (1, D("5"))


def test_equal_labels_merge_in_reports(spark, scratch):
    sectors = [(1, "Agriculture"), (2, "Manufacturing"), (3, "Mining"), (4, "MINING")]
    extra = app_row((7, 1, 1, 4, 1, 100, 5, "2022-10-04 09:00:00", "2022-10-04 09:00:00"))
    folder = write_folder(spark, scratch, sectors=sectors,
                          applications=[app_row(a) for a in APPLICATIONS] + [extra])
    assert ("MINING", D("45")) in rows(rp.report_waiver_by_sector(spark, folder))
    assert "Mining" not in [r[0] for r in rows(rp.report_waiver_by_sector(spark, folder))]


def test_rerate_propagation(spark, golden):
    out = rows(cj.rerate_propagation(spark, golden))
    net = sum((r[3] or 0) for r in out)
    posted = sum((r[4] or 0) for r in out)
    # Approved shipping 1000 + 2000 + 400 + 800 at 0.1; posted adds the old 300.
    assert net == D("420") and posted == D("720")
