"""Ready-to-run reports over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``meter_readings.parquet``, ``meter_lines.parquet``, ``meter_devices.parquet``,
``device_configs.parquet``, ``heartbeats.parquet``, ``send_log.parquet``)
and returns a DataFrame; nothing is collected. Reports over readings start
from the clean readings of ``meter_readings`` - the rows a Silver load
would hold - and read only the columns they use. Jobs that write files do
so in a new folder under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.functions.clock import instant
from triphase.functions.timeparse import hour_start, parse_instant
from triphase.operators import cleaning, devices, electrical, gate, patterns, quality, timeline
from triphase.plans import gold, percentiles, reports
from triphase.schemas import READING_FIELDS
from triphase.session import new_run_dir, read_table, read_table_stream, use_utc
from triphase.sources import bronze, encode

READINGS = "meter_readings"
# Default run time: the end of the sample week, 12:30 UTC on its last day.
DEFAULT_AS_OF = "2024-03-10T12:30:00Z"
# Default day on which raw-data retention is evaluated.
DEFAULT_RETENTION_DATE = "2024-03-21"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _raw(spark, tables_dir) -> DataFrame:
    return _table(spark, tables_dir, READINGS)


def _clean(spark, tables_dir, columns, **kw) -> DataFrame:
    return cleaning.clean_readings(_raw(spark, tables_dir), columns, **kw)


def _keys(spark, tables_dir, columns=()) -> DataFrame:
    """Reading keys with a device (repeats included; NULL time where it does not parse)."""
    return cleaning.keyed_readings(_raw(spark, tables_dir), columns)


# ---- Gold --------------------------------------------------------------------

def hourly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean power and kWh per device."""
    return gold.hourly_energy(_clean(spark, tables_dir, gold.HOURLY_COLUMNS))


def daily_device_summary(spark: SparkSession, tables_dir: str, sample_seconds: int = 60) -> DataFrame:
    """Daily voltage range, peak power, energy, samples and power factor per device."""
    return gold.daily_device_summary(_clean(spark, tables_dir, gold.DAILY_COLUMNS), sample_seconds)


def fleet_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet totals per day from the daily device summaries."""
    return gold.fleet_daily_rollup(_daily(spark, tables_dir))


def _hourly(spark, tables_dir):
    return gold.hourly_energy(_clean(spark, tables_dir, gold.HOURLY_COLUMNS))


def _daily(spark, tables_dir):
    return gold.daily_device_summary(_clean(spark, tables_dir, gold.DAILY_COLUMNS))


def fleet_load_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet's simultaneous load in 15-minute steps, with each day's peak marked."""
    return reports.fleet_load_curve(_clean(spark, tables_dir, [gold.POWER]))


def outage_episodes(spark: SparkSession, tables_dir: str, outage_seconds: float = 300) -> DataFrame:
    """Each device's outages, and the heartbeats it still sent meanwhile."""
    return timeline.outage_episodes(_clean(spark, tables_dir, []), _table(spark, tables_dir, "heartbeats"), outage_seconds)


def reading_device_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the firmware and boot time that its device last reported before it."""
    return timeline.reading_device_state(_clean(spark, tables_dir, [gold.POWER]), _table(spark, tables_dir, "heartbeats"))


def gap_filled_energy(spark: SparkSession, tables_dir: str, max_gap_seconds: float = 900) -> DataFrame:
    """Daily energy per device with short gaps filled in and long ones left out."""
    return timeline.gap_filled_energy(_clean(spark, tables_dir, [gold.POWER]), max_gap_seconds)


def voltage_fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when voltages were out of band, and how many devices were out together."""
    return timeline.voltage_fault_episodes(_clean(spark, tables_dir, ["voltage_a", "voltage_b", "voltage_c"]),
                                           _table(spark, tables_dir, "device_configs"))


def load_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady daily load per device, and the shifts between them."""
    return patterns.load_levels(_clean(spark, tables_dir, [gold.POWER]))


def load_forecast(spark: SparkSession, tables_dir: str, as_of="2024-03-10T00:00:00Z") -> DataFrame:
    """Each device's expected power in the 24 hours from ``as_of`` on, from what was delivered by then."""
    delivered = _raw(spark, tables_dir).where(F.col("delivered_at") < instant(as_of))
    return patterns.load_forecast(cleaning.clean_readings(delivered, [gold.POWER]), as_of)


def voltage_percentile_store(spark: SparkSession, tables_dir: str, from_date="2024-03-05", to_date="2024-03-09",
                             store: str | None = None) -> DataFrame:
    """Store daily voltage summaries, and answer a range of dates from them."""
    store = store or f"{new_run_dir(spark, 'percentiles')}/daily"
    percentiles.store_daily_summaries(_clean(spark, tables_dir, ["voltage_a"]), store)
    return percentiles.voltage_percentiles(spark, store, from_date, to_date)


def register_gold_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three summaries as views over the clean readings; rows per view."""
    silver = _clean(spark, tables_dir, gold.DAILY_COLUMNS)
    views = gold.register_gold_views(spark, silver)
    return gold.gold_view_counts(spark, views)


# ---- sample queries ------------------------------------------------------------

def hourly_today(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Today's hourly rows by device and hour, first 100."""
    return reports.hourly_today(_hourly(spark, tables_dir), as_of)


def top_consumers_yesterday(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Devices ranked by yesterday's hourly kWh."""
    return reports.top_consumers_yesterday(_hourly(spark, tables_dir), as_of)


def daily_latest(spark, tables_dir):
    """Latest daily summaries, first 50."""
    return reports.daily_latest(_daily(spark, tables_dir))


def voltage_out_of_spec(spark, tables_dir, low=209.0, high=231.0):
    """Device-days outside 220 V +/- 5 %."""
    return reports.voltage_out_of_spec(_daily(spark, tables_dir), low, high)


def fleet_history(spark, tables_dir):
    """All fleet rows, newest first."""
    return reports.fleet_history(fleet_daily_rollup(spark, tables_dir))


def fleet_trend_7d(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Fleet energy and peak from seven days before today onward."""
    return reports.fleet_trend_7d(fleet_daily_rollup(spark, tables_dir), as_of)


def top_device_days(spark, tables_dir):
    """The ten device-days with the most energy."""
    return reports.top_device_days(_daily(spark, tables_dir))


def hourly_preview(spark, tables_dir):
    """The first 20 hourly rows by device, date and hour."""
    return reports.hourly_preview(_hourly(spark, tables_dir))


# ---- smoke checks and statistics ------------------------------------------------

def silver_row_count(spark, tables_dir):
    """Number of clean readings."""
    return reports.silver_row_count(_keys(spark, tables_dir))


def device_last_seen(spark, tables_dir):
    """Latest reading per device."""
    return reports.device_last_seen(_keys(spark, tables_dir))


def device_mean_power(spark, tables_dir):
    """Readings and mean power per device."""
    return reports.device_mean_power(_clean(spark, tables_dir, [gold.POWER]))


def power_describe(spark, tables_dir):
    """Descriptive statistics of power with exact quartiles."""
    return reports.power_describe(_clean(spark, tables_dir, [gold.POWER]))


def power_describe_approx(spark, tables_dir):
    """Descriptive statistics of power with sketched quartiles."""
    return reports.power_describe_approx(_clean(spark, tables_dir, [gold.POWER]))


def fleet_device_count_approx(spark, tables_dir):
    """Approximate reporting devices per day."""
    return reports.fleet_device_count_approx(_clean(spark, tables_dir, [gold.POWER, "voltage_a"]))


def energy_method_gap(spark, tables_dir):
    """Hourly-method against daily-method energy per device-day."""
    return reports.energy_method_gap(_clean(spark, tables_dir, [gold.POWER, "voltage_a"]))


def silver_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set readings with an implausible value apart; missing and failing values per measurement.

    Accepted and quarantined readings are written to a new folder under the shared folder.
    """
    out = new_run_dir(spark, "quality-gate")
    gate.write_gated(_clean(spark, tables_dir, cleaning.PAYLOAD_FIELDS), out)
    return gate.measurement_faults(spark.read.parquet(out))


def late_readings(spark, tables_dir):
    """Clean readings delivered on a later day than measured."""
    return reports.late_readings(_clean(spark, tables_dir, ["delivered_at"]))


def sample_completeness(spark, tables_dir):
    """Minutes holding a reading per device-day."""
    return reports.sample_completeness(_keys(spark, tables_dir))


def time_spine(spark, tables_dir, step_seconds: int = 60):
    """Expected sample times per device."""
    return reports.time_spine(_keys(spark, tables_dir), step_seconds)


def load_history(spark, tables_dir):
    """The ten latest scheduled loads that added rows."""
    return reports.load_history(_keys(spark, tables_dir, ["delivered_at"]))


def reconcile_counts(spark, tables_dir):
    """Silver rows against records sent."""
    return reports.reconcile_counts(silver_row_count(spark, tables_dir),
                                    _table(spark, tables_dir, "send_log"))


def silent_devices(spark, tables_dir, as_of=DEFAULT_AS_OF, silence_hours: int = 24):
    """Registered devices silent in the last hours."""
    return reports.silent_devices(_keys(spark, tables_dir), _table(spark, tables_dir, "meter_devices"),
                                  as_of, silence_hours)


def _delivered_in(hours) -> F.Column:
    """Delivered within the given hours: a plain range on the column, so Parquet can skip row groups."""
    end = hours[-1] + dt.timedelta(hours=1)
    return (F.col("delivered_at") >= instant(hours[0])) & (F.col("delivered_at") < instant(end))


def run_counts(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback_hours: int = 6):
    """Rows a scheduled run reads in its window, and rows left after cleaning."""
    hours = bronze.lookback_hours(as_of, lookback_hours)
    raw = _raw(spark, tables_dir)
    window = raw.where(_delivered_in(hours))
    inst = parse_instant("measured_at")
    return window.agg(F.count(F.lit(1)).alias("bronze_rows"),
                      F.count_distinct(F.col("device_id"), inst).alias("clean_rows"))


# ---- cleaning steps ----------------------------------------------------------------

def drop_null_keys(spark, tables_dir):
    """Raw rows with a device id and a time text."""
    return cleaning.drop_null_keys(_raw(spark, tables_dir)).select(
        "device_id", "measured_at", "object_key", "line_no")


def parse_event_time(spark, tables_dir):
    """Keyed raw rows with a parsed UTC time."""
    return cleaning.parse_event_time(_raw(spark, tables_dir)).select(
        "object_key", "line_no", "device_id", "measured_at_text", "measured_at")


def derive_load_columns(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Clean readings with their event date and the run time."""
    clean = _clean(spark, tables_dir, [])
    return cleaning.derive_load_columns(clean.drop("measured_date"), as_of).select(
        "device_id", "measured_at", "measured_date", "_ingested_at")


def dedup_readings(spark, tables_dir):
    """One row per key with its copies and kept row."""
    return quality.dedup_readings(_raw(spark, tables_dir))


# ---- quality ----------------------------------------------------------------------

def rejected_readings(spark, tables_dir, quarantine: str | None = None):
    """Dropped raw readings per delivery hour, by reason; ``quarantine`` also keeps the dropped rows."""
    raw = _raw(spark, tables_dir)
    if quarantine:
        quality.write_quarantine(quality.classify_readings(raw), quarantine)
    return quality.rejected_readings(raw)


def conflicting_duplicates(spark, tables_dir):
    """Keys sent more than once and whether the copies differ."""
    return quality.conflicting_duplicates(_raw(spark, tables_dir))


def delivery_lag_report(spark, tables_dir):
    """Measurement-to-delivery delay per delivery hour."""
    return quality.delivery_lag_report(_raw(spark, tables_dir))


def bronze_read(spark, tables_dir):
    """Raw JSON lines parsed with the fixed reading schema."""
    return quality.bronze_read_lines(_table(spark, tables_dir, "meter_lines"))


def bronze_line_rejects(spark, tables_dir):
    """Raw lines per delivery hour by class."""
    return quality.bronze_line_rejects(_table(spark, tables_dir, "meter_lines"))


def bronze_lookback_scan(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback_hours: int = 6):
    """Delivery-hour folders a scheduled run reads, with their files and rows."""
    hours = bronze.lookback_hours(as_of, lookback_hours)
    raw = _raw(spark, tables_dir).where(_delivered_in(hours))
    raw = raw.select(hour_start("delivered_at").alias("hour_start"), "object_key")
    return (raw.groupBy("hour_start")
            .agg(F.count_distinct("object_key").alias("objects"), F.count(F.lit(1)).alias("rows")))


def bronze_retention(spark, tables_dir, as_of_date=DEFAULT_RETENTION_DATE, retention_days: int = 7):
    """Rows and files per delivery day, with the expiry flag."""
    return bronze.bronze_retention(_raw(spark, tables_dir), as_of_date, retention_days)


# ---- electrical -------------------------------------------------------------------

def line_voltages(spark, tables_dir):
    """Computed line-to-line voltages per reading."""
    return electrical.line_voltages(_clean(spark, tables_dir, electrical.PHASE_VOLTAGES))


_TRIANGLE = [f"{q}_{x}" for q in ("voltage", "current", "power_factor") for x in "abc"]


def power_triangle(spark, tables_dir):
    """Per-phase apparent, active and reactive power per reading."""
    return electrical.power_triangle(_clean(spark, tables_dir, _TRIANGLE))


def round_measurements(spark, tables_dir):
    """Derived line voltages and totals rounded to meter precision."""
    return electrical.round_measurements(_clean(spark, tables_dir, _TRIANGLE))


def neutral_current_bound(spark, tables_dir):
    """A-B current gap and the neutral-current bound per reading."""
    return electrical.neutral_current_bound(
        _clean(spark, tables_dir, ["current_a", "current_b", "neutral_current"]))


def load_profile(spark, tables_dir):
    """Default expected load band per reading."""
    return electrical.load_profile(_clean(spark, tables_dir, []))


def custom_load_profile(spark, tables_dir):
    """Preset load profiles per reading."""
    return electrical.custom_load_profile(_clean(spark, tables_dir, []))


def operating_envelope(spark, tables_dir):
    """Each reading against its device's configured operating range."""
    return electrical.operating_envelope(_clean(spark, tables_dir, _TRIANGLE),
                                         _table(spark, tables_dir, "device_configs"))


def envelope_violation_daily(spark, tables_dir):
    """Readings outside the nominal voltage band per device-day."""
    return electrical.envelope_violation_daily(_clean(spark, tables_dir, electrical.PHASE_VOLTAGES),
                                               _table(spark, tables_dir, "device_configs"))


def power_reconciliation(spark, tables_dir):
    """Stored totals that disagree with their phases, per device-day."""
    cols = [f"{k}_power_{x}" for k in ("active", "apparent") for x in "abc"]
    cols += ["threephase_active_power", "threephase_apparent_power"]
    return electrical.power_reconciliation(_clean(spark, tables_dir, cols))


def line_voltage_deviation(spark, tables_dir):
    """Stored against computed line voltages, per device."""
    return electrical.line_voltage_deviation(
        _clean(spark, tables_dir, electrical.PHASE_VOLTAGES + electrical.LINE_VOLTAGES))


# ---- devices ------------------------------------------------------------------------

def device_status(spark, tables_dir):
    """Status row per registered device."""
    return devices.device_status(_keys(spark, tables_dir), _table(spark, tables_dir, "heartbeats"),
                                 _table(spark, tables_dir, "meter_devices"))


def conform_devices(spark, tables_dir, company_id: int = 1):
    """Registry rows for the configured devices."""
    return devices.conform_devices(_table(spark, tables_dir, "device_configs"), company_id)


def device_uptime(spark, tables_dir):
    """Uptime since boot per heartbeat."""
    return devices.device_uptime(_table(spark, tables_dir, "heartbeats"))


def heartbeat_completeness(spark, tables_dir, step_seconds: int = 300):
    """Heartbeat slots filled per device and day."""
    return devices.heartbeat_completeness(_table(spark, tables_dir, "heartbeats"), step_seconds)


def group_daily_rollup(spark, tables_dir):
    """Daily energy and devices per registry group."""
    return devices.group_daily_rollup(_clean(spark, tables_dir, [gold.POWER, "voltage_a"]),
                                      _table(spark, tables_dir, "meter_devices"))


# ---- encoders and exports ---------------------------------------------------------------

def encode_readings_json(spark, tables_dir):
    """Clean readings as JSON lines."""
    clean = _clean(spark, tables_dir, [c for c in READING_FIELDS if c not in ("device_id", "measured_at")])
    return encode.encode_json(clean, ["device_id", "measured_at"], READING_FIELDS)


def encode_heartbeats_json(spark, tables_dir):
    """Heartbeats as JSON lines."""
    hb = _table(spark, tables_dir, "heartbeats")
    return encode.encode_json(hb, ["device_id", "measure_datetime"])


def encode_devices_json(spark, tables_dir):
    """The device registry as JSON lines."""
    dev = _table(spark, tables_dir, "meter_devices")
    return encode.encode_json(dev, ["id"])


def devices_csv_export(spark, tables_dir, out: str | None = None):
    """Write the registry as CSV and read the records back as text."""
    dev = _table(spark, tables_dir, "meter_devices")
    out = out or new_run_dir(spark, "devices-csv")
    encode.write_csv(dev, out)
    return encode.read_csv_lines(spark, out, "id", dev.columns)


def bronze_land(spark, tables_dir, root: str | None = None):
    """Land the raw lines under delivery-hour folders and read them back."""
    lines = _table(spark, tables_dir, "meter_lines")
    root = root or new_run_dir(spark, "bronze")
    bronze.land_bronze(lines, root, order=["object_key", "line_no"])
    return bronze.read_landed(spark, root)


def stream_running_power(spark, tables_dir, out: str | None = None, checkpoint: str | None = None):
    """Running count, sum and mean of power over the readings read as a stream."""
    from triphase.streaming.running import latest_running_power, start_running_power

    use_utc(spark)
    stream = read_table_stream(spark, tables_dir, READINGS, _raw(spark, tables_dir).schema)
    run = new_run_dir(spark, "running-power")
    out, checkpoint = out or f"{run}/out", checkpoint or f"{run}/checkpoint"
    q = start_running_power(stream, out, checkpoint)
    q.awaitTermination()
    return latest_running_power(spark, out)
