"""Analysis and data-quality jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutyroll.operators import analysis, forecast, quality
from dutyroll.plans.change_jobs import current_applications, current_users
from dutyroll.plans.report_jobs import rollup_frame
from dutyroll.sources.schemas import LOOKUPS
from dutyroll.sources.tables import SourceTables


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def shipping_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.shipping_total(_tables(spark, source_dir).applications)


def shipping_max(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.shipping_max(_tables(spark, source_dir).applications)


def shipping_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.shipping_avg(_tables(spark, source_dir).applications)


def _approved_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup_frame(_tables(spark, source_dir), "sector_approved_daily")


def daily_peak_waiver(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.daily_peak_waiver(_approved_rollup(spark, source_dir))


def daily_sector_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.daily_sector_ranking(_approved_rollup(spark, source_dir))


def daily_waiver_neighbors(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.daily_waiver_neighbors(_approved_rollup(spark, source_dir))


def fast_turnaround_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.fast_turnaround_share(_tables(spark, source_dir).applications)


def turnaround_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.turnaround_minutes(_tables(spark, source_dir).applications)


def consecutive_month_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analysis.consecutive_month_activity(t.applications, t.users)


def repeat_applicant_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.repeat_applicant_volume(_tables(spark, source_dir).applications)


def active_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.active_months(_tables(spark, source_dir).applications)


def orphan_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.orphan_applications(t.applications, t.users)


def _lookups(t: SourceTables) -> dict[str, DataFrame]:
    return {name: t.lookup(name) for name in LOOKUPS}


def unknown_lookup_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.unknown_lookup_ids(t.applications, t.users, _lookups(t))


def label_collation_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.label_collation_groups(_lookups(_tables(spark, source_dir)))


def late_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_change_report(_tables(spark, source_dir).application_changes)


def status_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_transition_matrix(_tables(spark, source_dir).application_changes)


def approval_revocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approval_revocations(_tables(spark, source_dir).application_changes)


def time_to_approval(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.time_to_approval(_tables(spark, source_dir).application_changes)


def user_type_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.user_type_change_impact(t.users, current_users(t), t.applications)


def monthly_sector_waiver_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analysis.monthly_sector_waiver_ranking(t.applications, t.lookup("sector"))


def sector_waiver_share_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.sector_waiver_share_quarterly(_tables(spark, source_dir).applications)


def user_type_approval_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analysis.user_type_approval_rate(t.applications, t.users, t.lookup("user_type"))


def approval_turnaround_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.approval_turnaround_by_sector(_tables(spark, source_dir).applications)


def open_backlog_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.open_backlog_by_age(_tables(spark, source_dir).applications)


def top_applicants_by_waiver(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.top_applicants_by_waiver(_tables(spark, source_dir).applications)


def running_approved_waiver(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.running_approved_waiver(_tables(spark, source_dir).applications)


def weekday_filing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.weekday_filing_profile(_tables(spark, source_dir).applications)


def repeat_applicants_by_month_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.repeat_applicants_by_month_pair(_tables(spark, source_dir).applications)


def approx_turnaround_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.approx_turnaround_quantiles(_tables(spark, source_dir).applications)


def approx_distinct_applicants_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.approx_distinct_applicants_daily(_tables(spark, source_dir).applications)


def waiver_cost_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast over the current facts (snapshot with the feed applied)."""
    t = _tables(spark, source_dir)
    return forecast.waiver_cost_forecast(current_applications(t), t.lookup("sector"))
