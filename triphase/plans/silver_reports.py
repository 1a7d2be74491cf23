"""Reports read straight from the Silver table.

Silver already holds one row per (device, instant), partitioned by date, so
these reports skip the deduplicating shuffle of the raw-table versions in
``triphase.jobs``, and date filters prune partitions. Each entry takes the
Silver DataFrame, as ``triphase.sources.silver.read_silver`` gives it, and the
run time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from triphase.operators import electrical
from triphase.plans import gold, reports

SilverReport = Callable[[DataFrame, object], DataFrame]


def _daily(silver):
    return gold.daily_device_summary(silver)


SILVER_REPORTS: dict[str, SilverReport] = {
    "hourly_energy": lambda s, as_of: gold.hourly_energy(s),
    "daily_device_summary": lambda s, as_of: _daily(s),
    "fleet_daily_rollup": lambda s, as_of: gold.fleet_daily_rollup(_daily(s)),
    "hourly_today": lambda s, as_of: reports.hourly_today(gold.hourly_energy(s), as_of),
    "top_consumers_yesterday": lambda s, as_of: reports.top_consumers_yesterday(gold.hourly_energy(s), as_of),
    "daily_latest": lambda s, as_of: reports.daily_latest(_daily(s)),
    "voltage_out_of_spec": lambda s, as_of: reports.voltage_out_of_spec(_daily(s)),
    "fleet_history": lambda s, as_of: reports.fleet_history(gold.fleet_daily_rollup(_daily(s))),
    "fleet_trend_7d": lambda s, as_of: reports.fleet_trend_7d(gold.fleet_daily_rollup(_daily(s)), as_of),
    "top_device_days": lambda s, as_of: reports.top_device_days(_daily(s)),
    "hourly_preview": lambda s, as_of: reports.hourly_preview(gold.hourly_energy(s)),
    "silver_row_count": lambda s, as_of: reports.silver_row_count(s),
    "device_last_seen": lambda s, as_of: reports.device_last_seen(s),
    "device_mean_power": lambda s, as_of: reports.device_mean_power(s),
    "power_describe": lambda s, as_of: reports.power_describe(s),
    "energy_method_gap": lambda s, as_of: reports.energy_method_gap(s),
    "sample_completeness": lambda s, as_of: reports.sample_completeness(s),
    "silver_load_log": lambda s, as_of: reports.silver_load_log(s),
    "fleet_load_curve": lambda s, as_of: reports.fleet_load_curve(s),
    "power_describe_approx": lambda s, as_of: reports.power_describe_approx(s),
    "fleet_device_count_approx": lambda s, as_of: reports.fleet_device_count_approx(s),
    "line_voltages": lambda s, as_of: electrical.line_voltages(s),
    "power_triangle": lambda s, as_of: electrical.power_triangle(s),
    "round_measurements": lambda s, as_of: electrical.round_measurements(s),
    "neutral_current_bound": lambda s, as_of: electrical.neutral_current_bound(s),
    "load_profile": lambda s, as_of: electrical.load_profile(s),
    "custom_load_profile": lambda s, as_of: electrical.custom_load_profile(s),
    "power_reconciliation": lambda s, as_of: electrical.power_reconciliation(s),
    "line_voltage_deviation": lambda s, as_of: electrical.line_voltage_deviation(s),
}
