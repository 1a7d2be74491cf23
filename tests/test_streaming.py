"""Streams over small files: running totals across batches and restarts, landing without loss."""

import datetime as dt

from pyspark.sql import functions as F

from triphase.sources.bronze import read_landed
from triphase.streaming.landing import stream_land_bronze
from triphase.streaming.running import latest_running_power, start_running_power

SCHEMA = "device_id long, threephase_active_power double"


def test_running_power_continues_after_restart(spark, scratch_dir):
    feed, out, ck = f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    spark.createDataFrame([(1, 10.0), (1, None), (2, float("nan"))], SCHEMA).write.parquet(f"{feed}/a")
    stream = lambda: spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(feed)
    start_running_power(stream(), out, ck).awaitTermination()
    first = latest_running_power(spark, out).first()
    assert (first["readings"], first["total_power_w"], first["mean_power_w"]) == (1, 10.0, 10.0)
    spark.createDataFrame([(3, 20.0), (3, 30.0)], SCHEMA).write.parquet(f"{feed}/b")
    start_running_power(stream(), out, ck).awaitTermination()
    row = latest_running_power(spark, out).first()
    assert (row["readings"], row["total_power_w"], row["mean_power_w"]) == (3, 60.0, 20.0)
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2


def test_streamed_landing_keeps_every_line_once(spark, scratch_dir):
    feed, root, ck = f"{scratch_dir}/feed", f"{scratch_dir}/landed", f"{scratch_dir}/ck"
    schema = "delivered_at timestamp, line string"
    t = dt.datetime(2024, 1, 15, 9, 59, 59)
    # Made-up raw lines, some malformed and some repeated, as a delivery service would pass them on.
    first = [(t, '{"device_id": 1}'), (t, ""), (t + dt.timedelta(seconds=2), '{"device_i')]
    second = [(t + dt.timedelta(hours=30), '{"device_id": 1}'), (t + dt.timedelta(hours=30), '{"device_id": 1}')]
    spark.createDataFrame(first, schema).write.parquet(f"{feed}/1")
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(feed)
    stream_land_bronze(stream(), root, ck, available_now=True).awaitTermination()
    spark.createDataFrame(second, schema).write.parquet(f"{feed}/2")
    stream_land_bronze(stream(), root, ck, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in read_landed(spark, root).collect())
    assert got == sorted([("2024", "01", "15", "09", '{"device_id": 1}'), ("2024", "01", "15", "09", ""),
                          ("2024", "01", "15", "10", '{"device_i'),
                          ("2024", "01", "16", "15", '{"device_id": 1}'), ("2024", "01", "16", "15", '{"device_id": 1}')])


def test_a_flush_adds_few_files_to_an_hour(spark, scratch_dir):
    schema, hour = "delivered_at timestamp, line string", dt.datetime(2024, 1, 15, 9)
    rows = [(hour + dt.timedelta(minutes=20 * i), f"line {i}") for i in range(6)]  # three in each of two hours
    spark.createDataFrame(rows * 4, schema).repartition(12).write.parquet(f"{scratch_dir}/feed")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # one task per file
    try:
        stream_land_bronze(spark.readStream.schema(schema).parquet(f"{scratch_dir}/feed"), f"{scratch_dir}/landed",
                           f"{scratch_dir}/ck", available_now=True, files_per_hour=2).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    landed = read_landed(spark, f"{scratch_dir}/landed")
    assert landed.count() == 24
    files = landed.select("hour", F.input_file_name().alias("file")).distinct().groupBy("hour").count().collect()
    assert len(files) == 2 and all(f["count"] <= 2 for f in files)
