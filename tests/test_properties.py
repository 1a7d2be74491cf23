"""Properties: order and partitioning do not change results; energy and power laws hold."""

import datetime as dt
import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tests.helpers import iso, raw_rows
from triphase import jobs
from triphase.operators import cleaning
from triphase.session import read_table

START = dt.datetime(2024, 1, 15, 23, 58, 0)

# Generated readings for the test, some with deliberately broken times and missing keys.
reading = st.fixed_dictionaries({
    "device_id": st.one_of(st.none(), st.integers(1, 3)),
    "minute": st.integers(0, 4),
    "offset": st.sampled_from(["+00:00", "-03:00", "Z", "", "bad"]),
    "power": st.one_of(st.none(), st.floats(-100, 1000, allow_nan=False).map(lambda x: round(x, 2))),
    "voltage": st.one_of(st.none(), st.sampled_from([200.0, 220.0, 240.0])),
})


def to_raw(r, line):
    t = START + dt.timedelta(minutes=r["minute"])
    if r["offset"] == "bad":
        text = "not-a-time"
    elif r["offset"] == "-03:00":
        text = iso(t - dt.timedelta(hours=3), "-03:00")
    else:
        text = iso(t, "") if r["offset"] == "" else iso(t, r["offset"])
    return {"device_id": r["device_id"], "measured_at": text, "threephase_active_power": r["power"],
            "voltage_a": r["voltage"], "line_no": line}


@settings(max_examples=15, deadline=None)
@given(st.lists(reading, min_size=1, max_size=25), st.randoms())
def test_clean_readings_ignore_row_order_and_partitioning(spark, rows, rnd):
    raw = [to_raw(r, i + 1) for i, r in enumerate(rows)]
    shuffled = raw[:]
    rnd.shuffle(shuffled)
    a = cleaning.clean_readings(raw_rows(spark, raw), ["threephase_active_power", "voltage_a", "line_no"])
    b = cleaning.clean_readings(raw_rows(spark, shuffled).repartition(5),
                                ["threephase_active_power", "voltage_a", "line_no"])
    key = lambda r: (r["device_id"], r["measured_at"])
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)
    # The survivor of each key is its first line.
    for row in a.collect():
        assert row["line_no"] == min(x["line_no"] for x in raw
                                     if x["device_id"] == row["device_id"]
                                     and _instant(x["measured_at"]) == row["measured_at"])


def _instant(text):
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        return t
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_fleet_energy_is_the_sum_of_device_energy(spark, tables):
    daily = jobs.daily_device_summary(spark, tables["odd"])
    fleet = {r["measured_date"]: r["fleet_total_kwh"] for r in jobs.fleet_daily_rollup(spark, tables["odd"]).collect()}
    sums = {r["measured_date"]: r["s"] for r in daily.groupBy("measured_date").agg(F.sum("total_kwh").alias("s")).collect()}
    assert set(fleet) == set(sums)
    for d in fleet:
        assert math.isclose(fleet[d], sums[d], rel_tol=1e-9) or (math.isnan(fleet[d]) and math.isnan(sums[d]))


def test_power_triangle_law(spark, tables):
    out = jobs.power_triangle(spark, tables["odd"])
    for r in out.collect():
        for x in "abc":
            s, p, q = r[f"apparent_power_{x}"], r[f"active_power_{x}"], r[f"reactive_power_{x}"]
            if None in (s, p, q) or any(math.isnan(v) for v in (s, p, q)):
                continue
            assert math.isclose(s * s, p * p + q * q, rel_tol=1e-9, abs_tol=1e-6)


def test_second_load_of_the_same_rows_adds_nothing(spark, tables):
    from triphase.operators.cleaning import PAYLOAD_FIELDS
    raw = read_table(spark, tables["odd"], "meter_readings")
    once = cleaning.clean_readings(raw, PAYLOAD_FIELDS)
    twice = cleaning.clean_readings(raw.unionByName(raw), PAYLOAD_FIELDS)
    assert once.count() == twice.count() == once.select("device_id", "measured_at").distinct().count()
    assert once.exceptAll(twice).count() == 0


def python_instant(text):
    """The ISO-8601 rule in plain Python: date-time, optional 1-6 digit fraction, optional Z or +hh:mm."""
    import re
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
    try:
        t = dt.datetime(y, mo, d, h, mi, s, frac)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        t -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return t


# Generated time texts for the test, many of them deliberately malformed.
time_text = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24), st.integers(0, 60),
    st.integers(0, 60), st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "+00:00", "-03:00", "+05:30", "+0300", " UTC", "-12:45"]),
    st.sampled_from(["T", " ", "t"]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(time_text, st.text(max_size=12)), min_size=1, max_size=40))
def test_time_parsing_follows_the_iso_rule(spark, texts):
    from triphase.functions.timeparse import parse_instant
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant("t")).collect()]
    assert got == [python_instant(t) for t in texts], list(zip(texts, got))
