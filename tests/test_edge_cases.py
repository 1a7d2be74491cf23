"""Cases that the test tables don't hold; all rows are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from triphase.functions.quantiles import exact_quantiles
from triphase.operators.quality import bronze_line_rejects, bronze_read_lines
from triphase.plans import load
from triphase.sources import bronze, encode
from triphase.sources.silver import ensure_silver_table, merge_new

NOON = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)


def test_fields_of_the_wrong_json_type_are_null(spark):
    rows = [{"device_id": 1, "measured_at": 1709632841, "voltage_a": "NaN"}, {"device_id": 2, "mac_address": {"a": 1}},
            {"device_id": 3, "measured_at": "2024-03-05T10:00:00Z", "mac_address": "NaN", "voltage_a": 1.5}]
    lines = spark.createDataFrame([("k", i, json.dumps(r), NOON) for i, r in enumerate(rows)],
                                  "object_key string, line_no int, line string, delivered_at timestamp")
    got = [(r.device_id, r.measured_at, r.mac_address, r.voltage_a) for r in bronze_read_lines(lines).orderBy("line_no").collect()]
    assert got == [(1, None, None, None), (2, None, None, None), (3, "2024-03-05T10:00:00Z", "NaN", 1.5)]
    counts = bronze_line_rejects(lines).first()
    assert (counts.no_key, counts.bad_time, counts.usable) == (2, 0, 1)


def test_the_first_landing_of_an_hour_wins(spark, scratch_dir):
    for trial in range(5):
        root = f"{scratch_dir}/bronze-{trial}"
        for voltage in (1.0, 2.0, 3.0):
            line = json.dumps({"device_id": 1, "measured_at": "2024-03-05T10:00:00Z", "voltage_a": voltage})
            bronze.land_bronze(spark.createDataFrame([(line, NOON)], "line string, delivered_at timestamp"), root)
        kept = load.clean_bronze(bronze.read_bronze_hours(spark, root), NOON).collect()
        assert [r.voltage_a for r in kept] == [1.0]


def test_csv_of_line_breaks_and_long_doubles(spark, scratch_dir):
    rows = [(1, 'a\nb "c", d', 0.0012345678901234567), (2, "x\r\ny", 123456789012.34567), (3, "", 1e15), (4, None, -5e-5),
            (5, " plain ", 12345678.0), (6, "q", -0.00015)]
    frame = spark.createDataFrame(rows, "id long, text string, value double")
    encode.write_csv(frame, f"{scratch_dir}/csv")
    want = {}
    for row in rows:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(row)
        want[row[0]] = out.getvalue()
    assert {r.id: r.csv_line for r in encode.read_csv_lines(spark, f"{scratch_dir}/csv", "id", frame.columns).collect()} == want


def test_quantiles_do_not_depend_on_reused_exchanges(spark):
    values = spark.range(5001).select(((F.col("id") * 7919) % 5001 - 1000).cast("double").alias("v"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert tuple(exact_quantiles(values, "v", [0.0, 0.25, 0.5, 1.0]).first()) == (-1000.0, 250.0, 1500.0, 4000.0)
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_merge_of_a_batch_with_over_a_thousand_dates(spark, scratch_dir):
    ensure_silver_table(spark, "silver_many_dates", f"{scratch_dir}/silver", buckets=1)
    columns = spark.table("silver_many_dates").schema
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int"))
    known = {"device_id": F.col("id"), "measured_at": day.cast("timestamp"), "measured_date": day}
    batch = spark.range(1100).select(*[known.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in columns])
    assert len(merge_new(spark, batch, "silver_many_dates")) == 1100
    assert len(merge_new(spark, batch, "silver_many_dates")) == 1100
    assert spark.table("silver_many_dates").count() == 1100
