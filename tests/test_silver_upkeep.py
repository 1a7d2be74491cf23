"""Work around Silver: quality gate, stored summaries, gap repair, load log, heartbeats, streamed counts."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tests.helpers import raw_rows
from triphase.operators.cleaning import clean_readings, derive_load_columns
from triphase.operators.gate import measurement_faults, write_gated
from triphase.plans import heartbeats, repair, reports, stored_gold
from triphase.plans.load import merge_readings, staged_readings
from triphase.sources import silver
from triphase.sources.bronze import FILE_ORDER
from triphase.schemas import BRONZE_READING, KEY, SILVER_BUCKETS, SILVER_READING
from triphase.sources.silver import (PLACE, compact_silver, ensure_silver_table, ensure_table, merge_new, partition_folders, read_silver,
                                     rows_at, without_loaded)

NAN = float("nan")


def reading(device, day, minute=0, **values):
    return {"device_id": device, "measured_at": f"2024-01-{day:02d}T10:{minute:02d}:00Z", "voltage_a": 220.0,
            "threephase_active_power": 6000.0, **values}


def new_silver(spark, folder):
    table = f"silver_{uuid.uuid4().hex[:8]}"
    ensure_silver_table(spark, table, f"{folder}/{table}")
    return table


def load(spark, table, rows, as_of):
    merge_new(spark, derive_load_columns(clean_readings(raw_rows(spark, rows)), as_of), table)


def test_gate_sets_failing_readings_apart(spark, scratch_dir):
    rows = [reading(1, 1), reading(2, 1, temperature=NAN), reading(3, 1, frequency_a=60.1, angle_a=-2.0, power_factor_b=1.0),
            reading(4, 1, frequency_a=60.2, current_a=-0.1), reading(5, 1, neutral_current=float("inf"))]
    write_gated(clean_readings(raw_rows(spark, rows)), f"{scratch_dir}/gate")
    written = spark.read.parquet(f"{scratch_dir}/gate")
    got = {r["device_id"]: (r["gate"], r["failing_columns"]) for r in written.collect()}
    assert got == {1: ("accepted", []), 2: ("quarantined", ["temperature"]), 3: ("accepted", []),
                   4: ("quarantined", ["current_a", "frequency_a"]), 5: ("accepted", [])}
    faults = {r["column_name"]: tuple(r)[1:] for r in measurement_faults(written).collect()}
    assert len(faults) == 32
    assert faults["temperature"] == (5, 4, 1, 0) and faults["frequency_a"] == (5, 3, 0, 1) and faults["voltage_a"] == (5, 0, 0, 0)


def test_refresh_renews_only_the_dates_of_a_load(spark, scratch_dir):
    table, database = new_silver(spark, scratch_dir), f"gold_{uuid.uuid4().hex[:8]}"
    refresh = lambda at: stored_gold.refresh_gold(spark, read_silver(spark, table), database, at)
    files = lambda: {f.split("measured_date=")[1][:10]: f for f in spark.table(f"{database}.daily").inputFiles()}
    load(spark, table, [reading(1, 1), reading(1, 2), reading(1, 3, voltage_a=None)], "2024-01-04T00:00:00Z")
    assert refresh("2024-01-04T00:00:00Z") == [dt.date(2024, 1, d) for d in (1, 2, 3)]
    before = files()
    load(spark, table, [reading(1, 2), reading(2, 2)], "2024-01-05T00:00:00Z")  # late, one of them known
    assert refresh("2024-01-05T00:00:00Z") == [dt.date(2024, 1, 2)]
    assert refresh("2024-01-06T00:00:00Z") == [], "no such load"
    assert files()["2024-01-01"] == before["2024-01-01"] and files()["2024-01-02"] != before["2024-01-02"]
    for name, rows in stored_gold.summaries(read_silver(spark, table)).items():
        stored = spark.table(f"{database}.{name}").select(rows.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect())), name
    fleet = {r["measured_date"].day: (r["device_count"], r["refreshes"], r["refreshed_at"].day)
             for r in spark.table(f"{database}.fleet").collect()}
    assert fleet == {1: (1, 1, 4), 2: (2, 2, 5)}


def test_repair_inserts_only_what_is_missing(spark, scratch_dir):
    table = new_silver(spark, scratch_dir)
    noon, one = dt.datetime(2024, 1, 9, 12, 5), dt.datetime(2024, 1, 9, 13, 5)
    known = reading(1, 1, delivered_at=noon)
    lost = reading(2, 1, delivered_at=noon, voltage_a=221.0)
    resent = reading(2, 1, delivered_at=one, voltage_a=222.0)
    load(spark, table, [known], "2024-01-10T00:00:00Z")
    raw = raw_rows(spark, [known, lost, resent, {"device_id": 3, "measured_at": "not-a-time"}])
    report = sorted(tuple(r) for r in repair.repair_gaps(spark, raw, table, "2024-01-11T00:00:00Z").collect())
    assert report == [(noon.replace(minute=0), 2, 1, 1), (one.replace(minute=0), 1, 1, 0)]
    got = {r["device_id"]: (r["voltage_a"], r["_ingested_at"].day) for r in spark.table(table).collect()}
    assert got == {1: (220.0, 10), 2: (221.0, 11)}
    assert repair.repair_gaps(spark, raw, table, "2024-01-12T00:00:00Z").isEmpty()
    log = [tuple(r) for r in reports.silver_load_log(spark.table(table)).collect()]
    assert log == [(dt.datetime(2024, 1, 11), "append", 1, 1, 2), (dt.datetime(2024, 1, 10), "append", 1, 1, 1)]


def test_load_curve_weighs_devices_equally_and_marks_the_first_peak(spark):
    rows = [reading(1, 1, 0, threephase_active_power=100.0), reading(1, 1, 14, threephase_active_power=300.0),
            reading(2, 1, 1, threephase_active_power=-50.0), reading(3, 1, 2, threephase_active_power=NAN),
            reading(2, 1, 15, threephase_active_power=150.0)]
    got = sorted((r["interval_start"].minute, r["devices"], r["fleet_power_w"], r["day_peak"])
                 for r in reports.fleet_load_curve(clean_readings(raw_rows(spark, rows))).collect())
    assert got == [(0, 2, 150.0, True), (15, 1, 150.0, False)]


def test_the_heartbeat_created_first_is_kept_whole(spark):
    schema = "device_id long, measure_datetime timestamp, serial string, uptime long, created_at timestamp"
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "none", 1, None), (1, t, "late", None, t + dt.timedelta(2)), (1, t, None, 3, t + dt.timedelta(1)),
            (2, t, "only", 4, None), (None, t, "x", 5, t), (3, None, "x", 6, t)]
    got = {r["device_id"]: (r["serial"], r["uptime"]) for r in
           heartbeats.first_heartbeats(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (None, 3), 2: ("only", 4)}


def test_a_load_computes_its_batch_once(spark, scratch_dir):
    table, evaluated = new_silver(spark, scratch_dir), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            evaluated.add(batch.num_rows)
            yield batch

    raw = raw_rows(spark, [reading(d, day) for d in range(5) for day in (1, 2)] + [{"device_id": 9, "measured_at": "NaT"}])
    batch = derive_load_columns(clean_readings(raw), "2024-01-04T00:00:00Z")
    dates = merge_new(spark, batch.mapInArrow(counted, batch.schema), table)
    assert dates == {dt.date(2024, 1, 1): 5, dt.date(2024, 1, 2): 5}
    assert evaluated.value == spark.table(table).count() == 10
    assert merge_new(spark, batch.limit(0), table) == {}


def test_only_keys_are_shuffled_to_find_loaded_rows(spark, scratch_dir):
    day = F.lit("2024-01-01").cast("date").alias("measured_date")
    rows = spark.range(100_000).select(day, (F.col("id") % 50_000).alias("device_id"), F.floor(F.col("id") / 50_000).alias("measured_at"),
                                       F.lit("x").alias("payload"))
    rows.union(rows.limit(1).withColumn("device_id", F.lit(None))).repartition(2).write.parquet(f"{scratch_dir}/rows")
    staged = spark.read.parquet(f"{scratch_dir}/rows")
    loaded = rows.where("(device_id + measured_at) % 3 = 0").drop("payload")
    new = without_loaded(staged, loaded)
    assert new.columns == rows.columns
    expected = staged.join(loaded, ["measured_date", *KEY], "left_anti").select(*rows.columns)
    assert new.count() == expected.count() == 66_668 and new.exceptAll(expected).isEmpty()
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    joined = plan.split("Join LeftSemi")[1].lstrip(", ").split("Relation")[0]
    assert "LeftAnti" not in plan and "Project" in joined and "payload" not in joined


def test_a_new_field_becomes_a_column(spark, scratch_dir):
    table = f"silver_{uuid.uuid4().hex[:8]}"
    old = [f for f in SILVER_READING.fields if f.name != "neutral_current"]
    ensure_table(spark, table, f"{scratch_dir}/{table}", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in old),
                 f"CLUSTERED BY (device_id) INTO {SILVER_BUCKETS} BUCKETS")
    fields = [f for f in BRONZE_READING.fieldNames() if f not in ("device_id", "measured_at")]

    def load_fields(rows, names, as_of):
        merge_new(spark, derive_load_columns(clean_readings(raw_rows(spark, rows), names), as_of), table)

    load_fields([reading(1, 1)], [f for f in fields if f != "neutral_current"], "2024-01-02T00:00:00Z")
    load_fields([reading(1, 1, neutral_current=1.0), reading(2, 1, neutral_current=2.0)], fields, "2024-01-03T00:00:00Z")
    load_fields([reading(3, 1)], [f for f in fields if f != "neutral_current"], "2024-01-04T00:00:00Z")
    for rows in (spark.table(table), read_silver(spark, table)):
        assert {r.device_id: (r.neutral_current, r.voltage_a, r._ingested_at.day) for r in rows.collect()} == {
            1: (None, 220.0, 2), 2: (2.0, 220.0, 3), 3: (None, 220.0, 4)}


def test_compaction_keeps_every_reading(spark, scratch_dir):
    table = new_silver(spark, scratch_dir)
    for n in range(4):
        load(spark, table, [reading(device, 1, n) for device in range(12)] + [reading(n, 2)], f"2024-01-0{n + 3}T00:00:00Z")
    rows = lambda t: sorted(map(str, t.select(SILVER_READING.fieldNames()).collect()))
    before = rows(spark.table(table))
    report = compact_silver(spark, table)
    assert [(d.day, new <= 8, new < old) for d, old, new in report] == [(1, True, True), (2, True, False)]
    assert rows(spark.table(table)) == rows(read_silver(spark, table)) == before
    assert spark.table(table).where("device_id = 3").count() == 5, "files still belong to their buckets"
    folders = partition_folders(spark, table)
    assert [(old, new) for _, old, new in compact_silver(spark, table)] == [(new, new) for _, _, new in report]
    assert partition_folders(spark, table) == folders, "nothing is left to do"
    load(spark, table, [reading(99, 1), reading(1, 1)], "2024-01-09T00:00:00Z")
    # A new session's catalog finds the compacted files, and what was loaded since.
    spark.sql(f"DROP TABLE {table}")
    ensure_silver_table(spark, table, f"{scratch_dir}/{table}")
    assert spark.table(table).count() == read_silver(spark, table).count() == len(before) + 1


def test_compaction_shuffles_only_buckets_that_need_several_files(spark, scratch_dir):
    table, days = new_silver(spark, scratch_dir), [dt.date(2024, 1, d) for d in (1, 2)]
    for n in range(3):
        load(spark, table, [reading(device, d, n) for device in range(12) for d in (1, 2)], f"2024-01-0{n + 3}T00:00:00Z")
    with silver._settings(spark, silver._BY_BUCKET):
        for files in ({days[0]: 1, days[1]: 1}, {days[0]: 1, days[1]: 3}):
            rows = silver._task_per_file(spark, table, files, SILVER_BUCKETS)
            assert ("Exchange" in rows._jdf.queryExecution().executedPlan().toString()) == (files[days[1]] > 1)
            assert rows.rdd.getNumPartitions() == SILVER_BUCKETS * sum(files.values())
            held = rows.select("measured_date", F.expr(f"pmod(hash(device_id), {SILVER_BUCKETS})"), F.spark_partition_id()).distinct().collect()
            assert rows.count() == 72
            if files[days[1]] == 1:
                assert len(held) == len({r[:2] for r in held}) == len({r[2] for r in held}), "one task has one bucket of one date"
    assert {(old > new, day in days) for day, old, new in silver.compact_silver(spark, table)} == {(True, True)}
    assert spark.table(table).select("device_id", "measured_at").distinct().count() == spark.table(table).count() == 72


def test_loads_shuffle_no_whole_readings_to_drop_copies(spark, scratch_dir):
    table = new_silver(spark, scratch_dir)
    raw = raw_rows(spark, [reading(1, 1, voltage_a=1.0), reading(1, 1, voltage_a=2.0), reading(2, 1), reading(None, 1),
                           {"device_id": 3, "measured_at": "NaT"}, reading(1, 2)])
    with staged_readings(spark, raw, "2024-01-04T00:00:00Z") as (rows, places, dates):
        assert dates == {dt.date(2024, 1, 1): 2, dt.date(2024, 1, 2): 1} and places.columns == [*KEY, *PLACE, "measured_date"]
        kept = rows_at(rows, places)
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
        wanted = derive_load_columns(clean_readings(raw), "2024-01-04T00:00:00Z")
        assert sorted(map(str, kept.select(wanted.columns).collect())) == sorted(map(str, wanted.collect()))
    load(spark, table, [reading(2, 1, voltage_a=3.0)], "2024-01-03T00:00:00Z")
    for _ in range(2):
        assert merge_readings(spark, raw, table, "2024-01-04T00:00:00Z") == dates
        assert {(r.device_id, r.measured_date.day, r.voltage_a) for r in spark.table(table).collect()} == {
            (1, 1, 1.0), (2, 1, 3.0), (1, 2, 220.0)}
        assert spark.table(table).count() == 3
