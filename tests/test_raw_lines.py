"""Raw JSON lines: parsing and classification against a plain-Python version of the rules."""

import datetime as dt
import json
import re

import pytest

from triphase import jobs
from triphase.operators.quality import bronze_line_rejects, bronze_read_lines
from triphase.schemas import MEASUREMENTS, READING_FIELDS
from triphase.session import read_table

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def first_object(line):
    try:
        obj, _ = json.JSONDecoder().raw_decode(line.lstrip())
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def typed(obj):
    """The 37 fields as the fixed schema reads them; wrong JSON types become None."""
    if obj is None:
        return {f: None for f in READING_FIELDS}

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    def number(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    out = {"device_id": integer(obj.get("device_id")),
           "measured_at": obj.get("measured_at") if isinstance(obj.get("measured_at"), str) else None,
           "mac_address": obj.get("mac_address") if isinstance(obj.get("mac_address"), str) else None}
    out.update({m: number(obj.get(m)) for m in MEASUREMENTS})
    out.update({f: integer(obj.get(f)) for f in ("timezone", "daylight_saving_time")})
    return out


def parses(text):
    if text is None or not ISO.fullmatch(text):
        return False
    t = text if re.search(r"(Z|[+-]\d{2}:\d{2})$", text) else text + "Z"
    try:
        dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bronze_read_matches_python_parse(spark, tables, scale):
    lines = read_table(spark, tables[scale], "meter_lines")
    got = {(r["object_key"], r["line_no"]): r for r in bronze_read_lines(lines).collect()}
    expected = {}
    for r in lines.collect():
        if r["line"].strip() == "":
            continue
        expected[(r["object_key"], r["line_no"])] = typed(first_object(r["line"]))
    assert set(got) == set(expected)
    for k, exp in expected.items():
        row = got[k]
        for f in READING_FIELDS:
            a, b = row[f], exp[f]
            assert a == b or (a != a and b != b), (k, f, a, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_rejects_match_python_classes(spark, tables, scale):
    lines = read_table(spark, tables[scale], "meter_lines")
    counts = {}
    for r in lines.collect():
        hour = r["delivered_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        c = counts.setdefault(hour, dict(lines=0, blank=0, unreadable=0, no_key=0, bad_time=0, usable=0))
        c["lines"] += 1
        text = r["line"]
        if text.strip() == "":
            c["blank"] += 1
            continue
        obj = first_object(text)
        if obj is None:
            c["unreadable"] += 1
            continue
        f = typed(obj)
        if f["device_id"] is None or f["measured_at"] is None:
            c["no_key"] += 1
        elif not parses(f["measured_at"]):
            c["bad_time"] += 1
        else:
            c["usable"] += 1
    got = {r["hour_start"]: r.asDict() for r in bronze_line_rejects(lines).collect()}
    assert set(got) == set(counts)
    for h, c in counts.items():
        assert {k: got[h][k] for k in c} == c, h
        assert got[h]["lines"] == sum(got[h][k] for k in ("blank", "unreadable", "no_key", "bad_time", "usable"))


def test_bronze_read_job_reads_the_lines_table(spark, tables):
    assert jobs.bronze_read(spark, tables["sf0.01"]).columns == ["object_key", "line_no", *READING_FIELDS]


def test_landed_files_and_line_tables_read_alike(spark, tables, scratch_dir):
    from triphase.sources import bronze
    # Made-up lines with every kind of wrong field, next to those of the odd table.
    odd = ['{"device_id": 1, "measured_at": 5, "mac_address": {"a": 1}, "voltage_a": "NaN"}', '{"device_id": "1", "voltage_a": "2.5"}',
           '{"device_id": 1.5, "voltage_b": NaN, "measured_at": "2024-01-01T00:00:00Z"}', '{"device_id": 7} {"device_id": 8}',
           '{"device_id', "[1]", "  ", "", "null", '{"timezone": 99999999999, "mac_address": "x\\u00e9"}']
    when = dt.datetime(2024, 1, 1)
    lines = read_table(spark, tables["odd"], "meter_lines").select("object_key", "line_no", "delivered_at", "line").union(
        spark.createDataFrame([("odd", i, when, x) for i, x in enumerate(odd)], "object_key string, line_no int, delivered_at timestamp, line string"))
    bronze.land_bronze(lines, f"{scratch_dir}/bronze")
    want = sorted(str(tuple(r)) for r in bronze_read_lines(lines).select(READING_FIELDS).collect())
    for landed in (bronze.read_bronze(spark, [f"{scratch_dir}/bronze"]), bronze.read_bronze_hours(spark, f"{scratch_dir}/bronze")):
        assert landed.columns == [*READING_FIELDS, *bronze.FILE_ORDER]
        assert sorted(str(tuple(r)) for r in landed.select(READING_FIELDS).collect()) == want
