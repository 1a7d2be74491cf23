"""Hand-computed cases: the Gold energy rules, the cleaning rules and the formulas."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import constant_device, iso, raw_rows
from triphase.functions import electrical as ex
from triphase.functions.profiles import commercial, default_band
from triphase.functions.quantiles import exact_quantiles
from triphase.operators import cleaning, electrical
from triphase.plans import gold, reports
from triphase.sources import bronze

START = dt.datetime(2024, 1, 15, 10, 0, 0)


@pytest.fixture()
def gold_input(spark):
    rows = (constant_device(1, START, 60, 60, 6000.0, 220.00)
            + constant_device(2, START, 30, 60, 12000.0, 208.99)
            + constant_device(3, START, 120, 30, 3000.0, 231.00)
            + constant_device(4, START, 60, 60, 1000.0, None))
    return cleaning.clean_readings(raw_rows(spark, rows))


def test_hourly_mean_lasts_the_hour(gold_input):
    got = {r["device_id"]: r["kwh"] for r in gold.hourly_energy(gold_input).collect()}
    assert got == {1: 6.0, 2: 12.0, 3: 3.0, 4: 1.0}


def test_daily_counts_each_sample_as_a_minute(gold_input):
    got = {r["device_id"]: r for r in gold.daily_device_summary(gold_input).collect()}
    assert set(got) == {1, 2, 3}, "no voltage_a, no daily row"
    assert [round(got[d]["total_kwh"], 9) for d in (1, 2, 3)] == [6.0, 6.0, 6.0]
    assert got[2]["min_voltage"] == 208.99


def test_fleet_rollup_mean_of_peaks(gold_input):
    row = gold.fleet_daily_rollup(gold.daily_device_summary(gold_input)).first()
    assert row["device_count"] == 3
    assert math.isclose(row["fleet_total_kwh"], 18.0)
    assert row["fleet_avg_power_w"] == 7000.0 and row["fleet_peak_power_w"] == 12000.0


def test_out_of_spec_is_strict(gold_input):
    got = [r["device_id"] for r in reports.voltage_out_of_spec(gold.daily_device_summary(gold_input)).collect()]
    assert got == [2]


def test_sample_seconds_scales_daily_energy(gold_input):
    got = {r["device_id"]: r["total_kwh"] for r in gold.daily_device_summary(gold_input, 30).collect()}
    assert math.isclose(got[3], 3.0)


def test_nan_power_makes_sums_nan(spark):
    rows = [{"device_id": 1, "measured_at": iso(START), "threephase_active_power": float("nan"), "voltage_a": 220.0},
            {"device_id": 1, "measured_at": iso(START + dt.timedelta(minutes=1)), "threephase_active_power": 5.0,
             "voltage_a": 220.0}]
    d = gold.daily_device_summary(cleaning.clean_readings(raw_rows(spark, rows))).first()
    assert math.isnan(d["total_kwh"]) and math.isnan(d["peak_power_w"]) and d["min_voltage"] == 220.0


def test_cleaning_rules(spark):
    # Made-up raw readings covering each rejection rule.
    t = START
    rows = [
        {"device_id": 1, "measured_at": iso(t), "threephase_active_power": 1.0, "line_no": 1},
        {"device_id": 1, "measured_at": iso(t - dt.timedelta(hours=3), "-03:00"), "threephase_active_power": 2.0,
         "object_key": "year=2024/month=01/day=15/hour=13/g.gz", "line_no": 1},
        {"device_id": None, "measured_at": iso(t), "line_no": 3},
        {"device_id": 2, "measured_at": None, "line_no": 4},
        {"device_id": 2, "measured_at": "not-a-time", "line_no": 5},
        {"device_id": 2, "measured_at": "", "line_no": 6},
        {"device_id": 2, "measured_at": "2024-02-30T00:00:00", "line_no": 7},
        {"device_id": 2, "measured_at": "1705312800", "line_no": 8},
        {"device_id": 2, "measured_at": "2024-01-15", "line_no": 9},
        {"device_id": 3, "measured_at": "2024-01-15T22:30:00-03:00", "line_no": 10},
        {"device_id": 4, "measured_at": "2024-01-15T10:00:00", "line_no": 11},
    ]
    clean = cleaning.clean_readings(raw_rows(spark, rows), ["threephase_active_power"]).collect()
    by_dev = {r["device_id"]: r for r in clean}
    assert sorted(by_dev) == [1, 3, 4]
    assert by_dev[1]["threephase_active_power"] == 1.0, "first delivered copy wins"
    assert by_dev[3]["measured_date"] == dt.date(2024, 1, 16)
    assert by_dev[4]["measured_at"] == dt.datetime(2024, 1, 15, 10, 0, 0), "no offset means UTC"


def test_lookback_window_edges():
    hours = bronze.lookback_hours("2024-01-15T12:30:00Z", 6)
    assert [h.hour for h in hours] == list(range(6, 14))


def test_line_voltage_examples(spark):
    df = spark.createDataFrame([(220.0, 220.0, 220.0), (220.0, 230.0, 210.0)], "voltage_a double, voltage_b double, voltage_c double")
    got = [tuple(round(x, 2) for x in r) for r in df.select(
        *[ex.line_voltage(f"voltage_{a}", f"voltage_{b}") for a, b in ex.LINE_PAIRS]).collect()]
    assert got == [(381.05, 381.05, 381.05), (389.74, 381.18, 372.42)]


def test_power_triangle_examples(spark):
    df = spark.createDataFrame([(220.0, 10.0, 0.8), (220.0, 10.0, 1.2), (220.0, 10.0, None), (None, 10.0, 0.9)],
                               "v double, i double, pf double")
    got = df.select(ex.apparent_power("v", "i"), ex.active_power("v", "i", "pf"),
                    ex.reactive_power("v", "i", "pf")).collect()
    assert [round(x, 6) for x in got[0]] == [2200.0, 1760.0, 1320.0]
    assert got[1][2] == 0.0
    assert got[2][1] is None and got[2][2] is None
    assert all(x is None for x in got[3])


def test_load_profile_examples(spark):
    hours = [5, 6, 11, 12, 18, 21, 22]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, h, 30),) for h in hours], "ts timestamp")
    centre, low, high = default_band("ts")
    got = [tuple(round(x, 9) for x in r) for r in df.select(centre, low, high).collect()]
    assert [c for c, _, _ in got] == [0.2, 0.5, 0.9, 0.85, 0.6, 0.3, 0.3]
    assert got[3][1:] == (0.75, 0.95)


def test_commercial_preset(spark):
    hours = [5, 6, 9, 18, 19, 22]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, h, 0),) for h in hours], "ts timestamp")
    assert [r[0] for r in df.select(commercial("ts")).collect()] == [0.1, 0.5, 0.9, 0.9, 0.5, 0.1]


def test_custom_profile_is_clamped(spark, gold_input):
    out = electrical.custom_load_profile(gold_input, data_centre=lambda ts: F.lit(1.7),
                                         commercial=lambda ts: F.lit(-0.2)).first()
    assert (out["data_centre"], out["commercial"]) == (1.0, 0.0)


def test_python_profile_runs_vectorised(spark, gold_input):
    from triphase.functions.profiles import python_profile
    out = electrical.custom_load_profile(gold_input, data_centre=python_profile(lambda t: t.hour / 10)).first()
    assert out["data_centre"] == 1.0


def test_time_spine_both_ends(spark):
    keys = spark.createDataFrame([(1, START), (1, START + dt.timedelta(minutes=60)), (2, START)],
                                 "device_id long, measured_at timestamp")
    got = reports.time_spine(keys, 60, chunk_steps=7).groupBy("device_id").count().collect()
    assert {r["device_id"]: r["count"] for r in got} == {1: 61, 2: 1}


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    q = exact_quantiles(df, "v", [0.25, 0.5], ["p25", "p50"]).first()
    assert (q["p25"], q["p50"]) == (1.75, 2.5)


def test_round_to_matches_python(spark):
    values = [2.675, 0.125, 0.375, 1.005, -2.675, 12345.675, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(ex.round_to("x", 2)).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        elif math.isnan(v):
            assert math.isnan(g)
        else:
            assert g == round(v, 2)


def test_conform_devices_fills_registry(spark, tables):
    from triphase import jobs
    from triphase.session import read_table
    out = jobs.conform_devices(spark, tables["sf0.01"])
    registry = read_table(spark, tables["sf0.01"], "meter_devices")
    assert out.columns == registry.columns
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in registry.schema.fields]
    r = out.orderBy("id").first()
    assert r["title"] == f"Medidor {r['id']}" and r["installed_phase"] == "ABC" and r["status"] == 1
    assert r["extra_fields"] == "{}" and r["is_critical"] is False and r["comments"] is None
    assert r["relacao_tp"] == 1.0 and r["olson_timezone"] == "America/Sao_Paulo"


def test_results_do_not_depend_on_the_session_zone(spark, tables):
    from triphase.session import read_table
    raw = read_table(spark, tables["odd"], "meter_readings")
    def run():
        clean = cleaning.clean_readings(raw, gold.DAILY_COLUMNS)
        return (sorted(tuple(r) for r in gold.hourly_energy(clean).select(
                    "device_id", F.col("measured_date").cast("string"), "hour_of_day", "sample_count").collect()),
                sorted(tuple(r) for r in reports.sample_completeness(cleaning.valid_readings(raw))
                       .select("device_id", F.col("measured_date").cast("string"),
                               F.unix_seconds("first_minute"), "expected").collect()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere


def test_row_classes_agree_with_rejected_counts(spark, tables, scratch_dir):
    from triphase.functions.timeparse import hour_start
    from triphase.operators import quality
    from triphase.session import read_table
    raw = read_table(spark, tables["odd"], "meter_readings")
    classified = quality.classify_readings(raw)
    assert classified.count() == raw.count()
    per_hour = (classified.groupBy(hour_start("delivered_at").alias("hour_start"))
                .pivot("reject_class", quality.REJECT_CLASSES).count().na.fill(0))
    counts = {r["hour_start"]: r for r in quality.rejected_readings(raw).collect()}
    for r in per_hour.collect():
        assert all(r[c] == counts[r["hour_start"]][c] for c in quality.REJECT_CLASSES), r
    quality.write_quarantine(classified, f"{scratch_dir}/quarantine")
    back = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert back.count() == classified.where("reject_class != 'kept'").count()
    kept = classified.where("reject_class = 'kept'").count()
    assert kept == cleaning.clean_readings(raw, []).count()


def test_reading_schema_stays_fixed():
    from triphase.operators import quality
    from triphase.schemas import BRONZE_READING, READING_FIELDS
    assert BRONZE_READING.fieldNames() == READING_FIELDS and len(READING_FIELDS) == 37
    assert quality.BRONZE_WITH_CORRUPT.fieldNames() == READING_FIELDS + ["_corrupt_record"]
