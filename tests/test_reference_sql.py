"""Every table report against its reference SQL, on a clean and on an odd copy of the tables."""

import os

import pytest

from tests.oracle import assert_same
from triphase import jobs
from triphase.operators import cleaning, devices, electrical, gate, quality, timeline
from triphase.plans import gold, reports
from triphase.sources import bronze

# (report, reference SQL, whether row order is part of the result)
CASES = [
    (jobs.drop_null_keys, cleaning.DROP_NULL_KEYS_SQL, False),
    (jobs.parse_event_time, cleaning.PARSE_EVENT_TIME_SQL, False),
    (jobs.derive_load_columns, cleaning.DERIVE_LOAD_COLUMNS_SQL, False),
    (jobs.dedup_readings, quality.DEDUP_READINGS_SQL, False),
    (jobs.rejected_readings, quality.REJECTED_READINGS_SQL, False),
    (jobs.conflicting_duplicates, quality.CONFLICTING_DUPLICATES_SQL, False),
    (jobs.delivery_lag_report, quality.DELIVERY_LAG_REPORT_SQL, False),
    (jobs.late_readings, reports.LATE_READINGS_SQL, False),
    (jobs.sample_completeness, reports.SAMPLE_COMPLETENESS_SQL, False),
    (jobs.envelope_violation_daily, electrical.ENVELOPE_VIOLATION_DAILY_SQL, False),
    (jobs.power_reconciliation, electrical.POWER_RECONCILIATION_SQL, False),
    (jobs.line_voltage_deviation, electrical.LINE_VOLTAGE_DEVIATION_SQL, False),
    (jobs.silent_devices, reports.SILENT_DEVICES_SQL, False),
    (jobs.device_status, devices.DEVICE_STATUS_SQL, False),
    (jobs.line_voltages, electrical.LINE_VOLTAGES_SQL, False),
    (jobs.power_triangle, electrical.POWER_TRIANGLE_SQL, False),
    (jobs.neutral_current_bound, electrical.NEUTRAL_CURRENT_BOUND_SQL, False),
    (jobs.load_profile, electrical.LOAD_PROFILE_SQL, False),
    (jobs.device_uptime, devices.DEVICE_UPTIME_SQL, False),
    (jobs.time_spine, reports.TIME_SPINE_SQL, False),
    (jobs.custom_load_profile, electrical.CUSTOM_LOAD_PROFILE_SQL, False),
    (jobs.group_daily_rollup, devices.GROUP_DAILY_ROLLUP_SQL, False),
    (jobs.energy_method_gap, reports.ENERGY_METHOD_GAP_SQL, False),
    (jobs.hourly_energy, gold.HOURLY_ENERGY_SQL, False),
    (jobs.daily_device_summary, gold.DAILY_DEVICE_SUMMARY_SQL, False),
    (jobs.fleet_daily_rollup, gold.FLEET_DAILY_ROLLUP_SQL, False),
    (jobs.silver_row_count, reports.SILVER_ROW_COUNT_SQL, False),
    (jobs.device_last_seen, reports.DEVICE_LAST_SEEN_SQL, True),
    (jobs.load_history, reports.LOAD_HISTORY_SQL, True),
    (jobs.run_counts, reports.RUN_COUNTS_SQL, False),
    (jobs.reconcile_counts, reports.RECONCILE_COUNTS_SQL, False),
    (jobs.device_mean_power, reports.DEVICE_MEAN_POWER_SQL, False),
    (jobs.power_describe, reports.POWER_DESCRIBE_SQL, False),
    (jobs.bronze_land, bronze.BRONZE_LAND_SQL, False),
    (jobs.register_gold_views, gold.REGISTER_GOLD_VIEWS_SQL, False),
    (jobs.bronze_retention, bronze.BRONZE_RETENTION_SQL, False),
    (jobs.bronze_lookback_scan, bronze.BRONZE_LOOKBACK_SCAN_SQL, False),
    (jobs.hourly_today, reports.HOURLY_TODAY_SQL, True),
    (jobs.top_consumers_yesterday, reports.TOP_CONSUMERS_YESTERDAY_SQL, True),
    (jobs.daily_latest, reports.DAILY_LATEST_SQL, True),
    (jobs.voltage_out_of_spec, reports.VOLTAGE_OUT_OF_SPEC_SQL, True),
    (jobs.fleet_history, reports.FLEET_HISTORY_SQL, True),
    (jobs.fleet_trend_7d, reports.FLEET_TREND_7D_SQL, True),
    (jobs.top_device_days, reports.TOP_DEVICE_DAYS_SQL, True),
    (jobs.hourly_preview, reports.HOURLY_PREVIEW_SQL, True),
    (jobs.operating_envelope, electrical.OPERATING_ENVELOPE_SQL, False),
    (jobs.heartbeat_completeness, devices.HEARTBEAT_COMPLETENESS_SQL, False),
    (jobs.fleet_load_curve, reports.FLEET_LOAD_CURVE_SQL, False),
    (jobs.outage_episodes, timeline.OUTAGE_EPISODES_SQL, False),
    (jobs.reading_device_state, timeline.READING_DEVICE_STATE_SQL, False),
    (jobs.gap_filled_energy, timeline.GAP_FILLED_ENERGY_SQL, False),
    (jobs.voltage_fault_episodes, timeline.VOLTAGE_FAULT_EPISODES_SQL, False),
    (jobs.silver_quality_gate, gate.MEASUREMENT_FAULTS_SQL, False),
]


SCALES = os.environ.get("TRIPHASE_TEST_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, tables, scale, report, sql, ordered):
    assert_same(report(spark, tables[scale]), tables[scale], sql, ordered=ordered)
