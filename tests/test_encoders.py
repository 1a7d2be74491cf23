"""Encoders: JSON lines parse back to the rows they came from; CSV matches Python's csv module."""

import csv
import datetime as dt
import io
import math

import pytest
from pyspark.sql import functions as F

from triphase import jobs
from triphase.functions.timeparse import parse_instant
from triphase.schemas import BRONZE_READING, READING_FIELDS
from triphase.session import read_table
from triphase.sources.encode import ISO_MICROS


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def assert_rows_equal(left, right):
    assert len(left) == len(right)
    for l, r in zip(left, right):
        assert all(same_value(x, y) for x, y in zip(l, r)), (l, r)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_readings_json_parses_back_to_the_row(spark, tables, scale):
    out = jobs.encode_readings_json(spark, tables[scale])
    back = out.select("device_id", "measured_at", "line",
                      F.from_json("line", BRONZE_READING).alias("r"))
    assert back.where(F.col("line").contains("\n")).count() == 0
    fields = [c for c in READING_FIELDS if c != "measured_at"]
    got = (back.select("device_id", "measured_at", parse_instant("r.measured_at").alias("t"),
                       *[F.col(f"r.{c}").alias(c) for c in fields])
           .orderBy("device_id", "measured_at").collect())
    clean = jobs._clean(spark, tables[scale], [c for c in READING_FIELDS if c not in ("device_id", "measured_at")])
    exp = clean.select("device_id", "measured_at", F.col("measured_at").alias("t"), *fields) \
        .orderBy("device_id", "measured_at").collect()
    assert_rows_equal(got, exp)
    sample = back.select("line").first()[0]
    assert '"measured_at":"' in sample and sample.index('"device_id"') < sample.index('"measured_at"')
    assert back.where(F.col("line").rlike(r'"measured_at":"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00"')).count() \
        == back.count()


@pytest.mark.parametrize("table,encoder,key", [
    ("heartbeats", jobs.encode_heartbeats_json, ["device_id", "measure_datetime"]),
    ("meter_devices", jobs.encode_devices_json, ["id"]),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_json_parses_back_with_its_schema(spark, tables, scale, table, encoder, key):
    src = read_table(spark, tables[scale], table)
    out = encoder(spark, tables[scale])
    assert out.count() == src.count()
    parsed = out.select(F.from_json("line", src.schema, {"timestampFormat": ISO_MICROS}).alias("r")).select("r.*")
    cols = src.columns
    got = sorted(parsed.select(*[F.col(f"`{c}`") for c in cols]).collect(), key=lambda r: str(tuple(r)))
    exp = sorted(src.collect(), key=lambda r: str(tuple(r)))
    assert_rows_equal(got, exp)
    line = out.first()["line"]
    names = [c for c in cols]
    positions = [line.index(f'"{c}":') for c in names]
    assert positions == sorted(positions), "fields keep table order"
    assert "null" in line or all(v is not None for v in src.first())


def python_text(v):
    """How a Python CSV export writes one value."""
    if v is None:
        return ""
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc).isoformat()
    if isinstance(v, float):
        return repr(v)
    return str(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_devices_csv_matches_python_csv(spark, tables, scale):
    src = read_table(spark, tables[scale], "meter_devices")
    out = {r["id"]: r["csv_line"] for r in jobs.devices_csv_export(spark, tables[scale]).collect()}
    rows = src.collect()
    assert len(out) == len(rows)
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\n").writerow([python_text(v) for v in r])
        assert out[r["id"]] == buf.getvalue()[:-1]


def test_csv_quoting_and_float_text(spark, scratch_dir):
    from triphase.sources.encode import read_csv_lines, write_csv
    # Made-up registry rows with awkward text for the test.
    df = spark.createDataFrame(
        [(1, 'a,b', ' lead', True, 1.0, dt.datetime(2024, 3, 5, 10, 0, 0)),
         (2, 'say "hi"', '', False, 4202.9, None),
         (3, None, 'São Paulo', None, 0.00015, dt.datetime(2024, 3, 5, 10, 0, 0, 5)),
         (4, 'x', 'y', True, 1e16, None),
         (5, 'x', 'y', True, 1.5e-5, None)],
        "id long, a string, b string, f boolean, d double, t timestamp")
    write_csv(df, f"{scratch_dir}/csv")
    got = {r["id"]: r["csv_line"] for r in read_csv_lines(spark, f"{scratch_dir}/csv", "id", df.columns).collect()}
    for r in df.collect():
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\n").writerow([python_text(v) for v in r])
        assert got[r["id"]] == buf.getvalue()[:-1]
