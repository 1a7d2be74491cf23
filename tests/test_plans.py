"""Plan shape: filters and column pruning reach the scan; no Python evaluation on the default paths."""

from triphase import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_energy_reads_only_its_columns(spark, tables):
    p = plan(jobs.hourly_energy(spark, tables["sf0.01"]))
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "threephase_active_power" in read_schema and "voltage_b" not in read_schema
    assert "IsNotNull(device_id)" in p


def test_today_filter_runs_before_the_dedup_shuffle(spark, tables):
    df = jobs.hourly_today(spark, tables["sf0.01"])
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    agg_pos = optimized.rfind("Aggregate [device_id")
    filt_pos = optimized.rfind("2024-03-10")
    assert filt_pos > agg_pos, "date predicate is pushed below the deduplicating aggregate"


def test_no_python_evaluation_in_reports(spark, tables):
    for report in (jobs.fleet_daily_rollup, jobs.round_measurements, jobs.operating_envelope,
                   jobs.power_describe, jobs.rejected_readings, jobs.group_daily_rollup):
        p = plan(report(spark, tables["sf0.01"]))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, report.__name__


def test_reports_over_silver_use_its_layout(spark, tables, scratch_dir):
    from triphase.plans import gold, load, reports
    from triphase.schemas import READING_FIELDS
    from triphase.session import read_table
    from triphase.sources import bronze, encode
    from triphase.sources.silver import read_silver
    raw = read_table(spark, tables["odd"], "meter_readings")
    lines = encode.encode_json(raw, ["delivered_at", "object_key", "line_no"], READING_FIELDS)
    bronze.land_bronze(lines, f"{scratch_dir}/bronze", order=["object_key", "line_no"])
    load.silver_backfill(spark, f"{scratch_dir}/bronze", "silver_layout", f"{scratch_dir}/silver", "2024-03-21T00:00:00Z")
    silver = read_silver(spark, "silver_layout")
    tasks = silver.rdd.getNumPartitions()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        split = read_silver(spark, "silver_layout").rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split > max(tasks, 8), "scan tasks grow with the data, not with the number of buckets"
    today = plan(reports.hourly_today(gold.hourly_energy(silver), "2024-03-10T12:30:00Z"))
    assert "PartitionFilters: [isnotnull(measured_date" in today and "2024-03-10" in today


def test_catalog_views_match_the_dataframe_summaries(spark, tables, scratch_dir):
    from tests.oracle import spark_rows
    from triphase.plans import gold, load
    from triphase.schemas import READING_FIELDS
    from triphase.session import read_table
    from triphase.sources import bronze, encode
    raw = read_table(spark, tables["odd"], "meter_readings")
    lines = encode.encode_json(raw, ["delivered_at", "object_key", "line_no"], READING_FIELDS)
    bronze.land_bronze(lines, f"{scratch_dir}/bronze", order=["object_key", "line_no"])
    load.silver_backfill(spark, f"{scratch_dir}/bronze", "silver_views", f"{scratch_dir}/silver", "2024-03-21T00:00:00Z")
    silver = spark.table("silver_views")
    views = gold.publish_gold_views(spark, "silver_views", "gold_test")
    gold.publish_gold_views(spark, "silver_views", "gold_test")
    frames = [gold.hourly_energy(silver), gold.daily_device_summary(silver),
              gold.fleet_daily_rollup(gold.daily_device_summary(silver))]
    for view, frame in zip(views, frames):
        assert spark.table(view).columns == frame.columns
        key = lambda r: str(r)
        assert sorted(spark_rows(spark.table(view)), key=key) == sorted(spark_rows(frame), key=key)
    gold.drop_published_views(spark, "gold_test")
    assert not any(spark.catalog.tableExists(v) for v in views)


def test_backfill_range_prunes_hour_folders(spark, scratch_dir):
    import datetime as dt
    from triphase.sources.bronze import land_bronze, read_bronze_hours
    root = f"{scratch_dir}/bronze"
    lines = [(dt.datetime(2024, 1, d, 10), "{}") for d in range(1, 6)]
    land_bronze(spark.createDataFrame(lines, "delivered_at timestamp, line string"), root)
    df = read_bronze_hours(spark, root, "2024-01-02T00:00:00Z", "2024-01-03T23:00:00Z")
    p = plan(df)
    assert "PartitionFilters: [" in p and "year" in p[p.index("PartitionFilters"):].split("]")[0]
    assert df.count() == 2


def test_silver_reports_equal_the_raw_table_reports(spark, tables, scratch_dir):
    from tests.oracle import close, spark_rows
    from triphase import jobs
    from triphase.plans import load
    from triphase.plans.silver_reports import SILVER_REPORTS
    from triphase.schemas import READING_FIELDS
    from triphase.session import read_table
    from triphase.sources import bronze, encode
    raw = read_table(spark, tables["odd"], "meter_readings")
    lines = encode.encode_json(raw, ["delivered_at", "object_key", "line_no"], READING_FIELDS)
    bronze.land_bronze(lines, f"{scratch_dir}/bronze", order=["object_key", "line_no"])
    load.silver_backfill(spark, f"{scratch_dir}/bronze", "silver_reports_t", f"{scratch_dir}/silver",
                         "2024-03-21T00:00:00Z")
    silver = spark.table("silver_reports_t")
    for name, report in SILVER_REPORTS.items():
        if name == "silver_load_log":  # the raw table holds no load stamps
            continue
        got = report(silver, jobs.DEFAULT_AS_OF)
        exp = getattr(jobs, name)(spark, tables["odd"])
        assert got.columns == exp.columns, name
        key = lambda r: str(r)
        g, e = sorted(spark_rows(got), key=key), sorted(spark_rows(exp), key=key)
        assert len(g) == len(e), name
        for a, b in zip(g, e):
            assert all(close(x, y) for x, y in zip(a, b)), (name, a, b)


def test_lookback_window_reaches_the_scan(spark, tables):
    from triphase import jobs
    p = plan(jobs.run_counts(spark, tables["sf0.01"]))
    pushed = p[p.index("PushedFilters"):].split("\n")[0]
    assert "GreaterThanOrEqual(delivered_at" in pushed and "LessThan(deliv" in pushed
