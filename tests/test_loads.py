"""Loads from hand-built Bronze files: replays, new sessions, bad files, empty windows, late events."""

import datetime as dt
import gzip
import json
import os
import uuid

from pyspark.sql import functions as F


from triphase.plans import load
from triphase.sources.bronze import hour_folder
from triphase.sources.silver import merge_new

AS_OF = "2024-01-15T12:30:00Z"


def reading(device, t, power, offset="+00:00"):
    return {"device_id": device, "measured_at": t.strftime("%Y-%m-%dT%H:%M:%S.%f") + offset,
            "threephase_active_power": power, "voltage_a": 220.0}


def write_gz(root, hour, name, lines):
    folder = hour_folder(root, hour).replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wt") as f:
        f.write("\n".join(lines) + "\n")


def table_name():
    return f"silver_{uuid.uuid4().hex[:8]}"


def rows(spark, table):
    spark.catalog.refreshTable(table)
    return {(r["device_id"], r["measured_at"]): r for r in spark.table(table).collect()}


def test_missing_root_succeeds_with_an_empty_table(spark, scratch_dir):
    t = table_name()
    result = load.bronze_to_silver(spark, f"{scratch_dir}/nothing", t, f"{scratch_dir}/silver", AS_OF)
    assert result.hours_read == 0 and spark.table(t).count() == 0


def test_window_edges_bad_files_and_replay(spark, scratch_dir):
    root, t, loc = f"{scratch_dir}/bronze", table_name(), f"{scratch_dir}/silver"
    base = dt.datetime(2024, 1, 15, 10, 0, 0)
    h = lambda k: dt.datetime(2024, 1, 15, k)
    # Made-up raw files: good lines, a copy under another spelling, junk, and a fake gzip.
    write_gz(root, h(5), "a.gz", [json.dumps(reading(9, base, 1.0))])
    write_gz(root, h(6), "a.gz", [json.dumps(reading(1, base, 100.0)), "", '{"device_i',
                                  json.dumps({"device_id": "3", "measured_at": "2024-01-15T10:00:00Z"}),
                                  json.dumps(reading(2, base, 5.0)) + json.dumps(reading(7, base, 5.0))])
    write_gz(root, h(7), "b.gz", [json.dumps(reading(1, base - dt.timedelta(hours=3), 101.0, "-03:00"))])
    write_gz(root, h(13), "c.gz", [json.dumps(reading(4, base - dt.timedelta(days=9), 7.0))])
    write_gz(root, h(14), "d.gz", [json.dumps(reading(5, base, 1.0))])
    folder = hour_folder(root, h(8)).replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "broken.gz"), "wb") as f:
        f.write(b"this is not gzip")
    result = load.bronze_to_silver(spark, root, t, loc, AS_OF)
    got = rows(spark, t)
    assert sorted(k[0] for k in got) == [1, 2, 4], "hours 05 and 14 are outside; bad lines dropped"
    assert got[(1, base)]["threephase_active_power"] == 100.0, "first delivered copy wins"
    assert got[(4, base - dt.timedelta(days=9))]["measured_date"] == dt.date(2024, 1, 6), "old events load"
    assert got[(1, base)]["_ingested_at"] == dt.datetime(2024, 1, 15, 12, 30)
    assert result.rows_kept == 3
    # A replay in a fresh catalog entry over the same files adds nothing and changes nothing.
    spark.sql(f"DROP TABLE {t}")
    again = load.bronze_to_silver(spark, root, t, loc, "2024-01-15T12:45:00Z")
    assert rows(spark, t) == got and again.rows_kept == 3


def test_merge_is_insert_only(spark, scratch_dir):
    from triphase.schemas import SILVER_READING
    t, loc = table_name(), f"{scratch_dir}/silver"
    load.bronze_to_silver(spark, f"{scratch_dir}/none", t, loc, AS_OF)
    when = dt.datetime(2024, 1, 15, 10, 0)
    def batch(power, ingested):
        values = {f.name: None for f in SILVER_READING.fields}
        values.update(device_id=1, measured_at=when, threephase_active_power=power,
                      measured_date=when.date(), _ingested_at=ingested)
        return spark.createDataFrame([tuple(values[f.name] for f in SILVER_READING.fields)], SILVER_READING)
    merge_new(spark, batch(1.0, dt.datetime(2024, 1, 15, 12)), t)
    merge_new(spark, batch(2.0, dt.datetime(2024, 1, 16, 12)), t)
    merge_new(spark, batch(2.0, dt.datetime(2024, 1, 16, 12)), t)
    got = spark.table(t).collect()
    assert len(got) == 1 and got[0]["threephase_active_power"] == 1.0


def test_backfill_range_and_rerun(spark, scratch_dir):
    root, t, loc = f"{scratch_dir}/bronze", table_name(), f"{scratch_dir}/silver"
    base = dt.datetime(2024, 1, 10, 10, 0, 0)
    for k in range(5):
        hour = base + dt.timedelta(days=k)
        write_gz(root, hour, "x.gz", [json.dumps(reading(k, hour, float(k)))])
    load.silver_backfill(spark, root, t, loc, AS_OF, from_hour="2024-01-11T00:00:00Z", to_hour="2024-01-13T23:00:00Z")
    assert sorted(k[0] for k in rows(spark, t)) == [1, 2, 3]
    load.silver_backfill(spark, root, t, loc, AS_OF)
    load.silver_backfill(spark, root, t, loc, AS_OF)
    assert sorted(k[0] for k in rows(spark, t)) == [0, 1, 2, 3, 4]
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()}
    assert len(parts) == 5


def test_file_order_decides_between_copies(spark, scratch_dir):
    root, t, loc = f"{scratch_dir}/bronze", table_name(), f"{scratch_dir}/silver"
    base = dt.datetime(2024, 1, 15, 10, 0, 0)
    lines = [json.dumps(reading(1, base, float(p))) for p in range(50)]
    write_gz(root, dt.datetime(2024, 1, 15, 10), "a.gz", lines)
    load.bronze_to_silver(spark, root, t, loc, AS_OF)
    assert spark.table(t).select("threephase_active_power").first()[0] == 0.0


def test_expiry_drops_old_days_from_the_catalog_only(spark, scratch_dir):
    from triphase.sources.bronze import expire_bronze, land_bronze, read_landed, register_bronze_table
    root = f"{scratch_dir}/bronze"
    schema = "delivered_at timestamp, line string"
    lines = [(dt.datetime(2024, 3, d, 10), f'{{"n": {d}}}') for d in (1, 10, 14, 15)]
    land_bronze(spark.createDataFrame(lines, schema), root)
    register_bronze_table(spark, "bronze_expiry", root)
    dropped = expire_bronze(spark, "bronze_expiry", "2024-03-21", 7)
    assert sorted(dropped) == ["year=2024/month=03/day=01/hour=10", "year=2024/month=03/day=10/hour=10"]
    left = sorted(r["day"] for r in spark.table("bronze_expiry").select("day").collect())
    assert left == ["14", "15"]
    assert read_landed(spark, root).count() == 4, "files stay for the storage lifecycle rule"


def test_gold_views_replace_and_drop(spark, tables):
    from triphase.operators.cleaning import clean_readings
    from triphase.plans import gold
    from triphase.session import read_table
    silver = clean_readings(read_table(spark, tables["odd"], "meter_readings"), gold.DAILY_COLUMNS)
    views = gold.register_gold_views(spark, silver, prefix="t_")
    gold.register_gold_views(spark, silver, prefix="t_")
    dates = spark.table("t_daily_device_summary").select("measured_date").distinct().count()
    assert spark.table("t_fleet_daily_rollup").count() == dates
    counts = {r["view_name"]: r["row_count"] for r in gold.gold_view_counts(spark, views).collect()}
    assert counts["t_hourly_energy"] == gold.hourly_energy(silver).count()
    gold.drop_gold_views(spark, prefix="t_")
    assert not any(spark.catalog.tableExists(v) for v in views)


def test_wrong_typed_field_is_null_and_the_row_stays(spark, scratch_dir):
    from triphase.sources.bronze import read_bronze
    root = f"{scratch_dir}/bronze"
    hour = dt.datetime(2024, 1, 15, 10)
    # Made-up raw lines: a number sent as text, then a line cut short.
    write_gz(root, hour, "a.gz", ['{"device_id": 1, "measured_at": "2024-01-15T10:00:00Z", "voltage_a": "220.5", '
                                  '"voltage_b": 221.0}', '{"device_i'])
    got = read_bronze(spark, [hour_folder(root, hour)], root).select("device_id", "voltage_a", "voltage_b").collect()
    assert [tuple(r) for r in got] == [(1, None, 221.0), (None, None, None)]


def test_load_quarantines_what_it_drops(spark, scratch_dir):
    root, t, loc, q = f"{scratch_dir}/bronze", table_name(), f"{scratch_dir}/silver", f"{scratch_dir}/quarantine"
    base = dt.datetime(2024, 1, 15, 10, 0, 0)
    # Made-up raw lines: a good reading, its copy, a reading without a time, a bad time and a cut line.
    write_gz(root, dt.datetime(2024, 1, 15, 10), "a.gz", [
        json.dumps(reading(1, base, 1.0)), json.dumps(reading(1, base, 2.0)),
        json.dumps({"device_id": 2, "voltage_a": 1.0}),
        json.dumps({"device_id": 3, "measured_at": "not-a-time"}), '{"device_i'])
    result = load.bronze_to_silver(spark, root, t, loc, AS_OF, quarantine=q)
    assert result.rows_kept == 1
    got = {r["reject_class"]: r["n"] for r in spark.read.parquet(q).groupBy("reject_class")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"duplicate": 1, "null_time": 1, "bad_time": 1, "null_device": 1}


def test_rows_can_be_encoded_after_they_are_dealt_to_files(spark, scratch_dir):
    from triphase.sources.bronze import land_bronze, read_landed
    from triphase.sources.encode import encode_json
    rows = spark.range(100).select("id", F.timestamp_seconds(F.col("id") * 600).alias("delivered_at"))
    land_bronze(encode_json(rows, ["delivered_at", "id"], ["id"]), f"{scratch_dir}/lines", order=["id"])
    land_bronze(rows, f"{scratch_dir}/rows", order=["id"], encode=lambda dealt, keep: encode_json(dealt, keep, ["id"]))
    landed = read_landed(spark, f"{scratch_dir}/rows")
    assert landed.count() == 100 and landed.exceptAll(read_landed(spark, f"{scratch_dir}/lines")).isEmpty()
