"""Reports over the Gold summaries and over Silver.

Ordered reports keep ``orderBy`` next to ``limit`` so Spark plans a
top-k (``TakeOrderedAndProject``) instead of a full sort, and every limit
has a total order so the result is repeatable. Dates come from ``as_of``.

Some reports need only the keys of the readings (device and instant). The
set of keys is the same before and after deduplication, so those reports
read the raw rows directly and skip the deduplicating shuffle; they use
only aggregates that repeats cannot change (max, min, distinct counts).
Their input may hold rows whose time did not parse (NULL ``measured_at``):
those are left out by the aggregates themselves rather than by a filter in
front, which Spark would push below the parse and so parse every text twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triphase.functions.clock import date_lit, instant, utc_datetime
from triphase.functions.quantiles import exact_quantiles
from triphase.functions.timeparse import minute_start, quarter_hour_start, utc_date, utc_hour
from triphase.plans.gold import POWER


def as_of_date(as_of):
    return date_lit(utc_datetime(as_of).date())


# ---- sample queries over the Gold summaries --------------------------------

def hourly_today(hourly: DataFrame, as_of, limit: int = 100) -> DataFrame:
    """Today's hourly rows, by device then hour, first ``limit``."""
    return (hourly.where(F.col("measured_date") == as_of_date(as_of))
            .orderBy("device_id", "hour_of_day").limit(limit))


def top_consumers_yesterday(hourly: DataFrame, as_of) -> DataFrame:
    """Devices by yesterday's energy summed from hourly kWh, highest (NaN) first."""
    yesterday = F.date_sub(as_of_date(as_of), 1)
    return (hourly.where(F.col("measured_date") == yesterday)
            .groupBy("device_id").agg(F.sum("kwh").alias("kwh_total"))
            .orderBy(F.desc("kwh_total"), "device_id"))


def daily_latest(daily: DataFrame, limit: int = 50) -> DataFrame:
    """Most recent daily summaries: date descending, then device, first ``limit``."""
    return daily.orderBy(F.desc("measured_date"), "device_id").limit(limit)


def voltage_out_of_spec(daily: DataFrame, low: float = 209.0, high: float = 231.0) -> DataFrame:
    """Device-days whose phase-A voltage left [low, high] (strict), newest first."""
    return (daily.where((F.col("min_voltage") < low) | (F.col("max_voltage") > high))
            .select("device_id", "measured_date", "min_voltage", "max_voltage")
            .orderBy(F.desc("measured_date"), "device_id"))


def fleet_history(fleet: DataFrame) -> DataFrame:
    """All fleet rows, newest first."""
    return fleet.orderBy(F.desc("measured_date"))


def fleet_trend_7d(fleet: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Fleet energy and peak from ``days`` before today onward (no upper bound), oldest first."""
    start = F.date_sub(as_of_date(as_of), days)
    return (fleet.where(F.col("measured_date") >= start)
            .select("measured_date", "fleet_total_kwh", "fleet_peak_power_w")
            .orderBy("measured_date"))


def top_device_days(daily: DataFrame, limit: int = 10) -> DataFrame:
    """The device-days with the highest energy (NaN ranks first), ties by device then date."""
    return daily.orderBy(F.desc("total_kwh"), "device_id", "measured_date").limit(limit)


def hourly_preview(hourly: DataFrame, limit: int = 20) -> DataFrame:
    """A repeatable preview: the first hourly rows by device, date and hour."""
    return hourly.orderBy("device_id", "measured_date", "hour_of_day").limit(limit)


# ---- smoke checks and statistics over Silver -------------------------------

def silver_row_count(keys: DataFrame) -> DataFrame:
    """Number of readings: distinct (device, instant) keys."""
    per_key = keys.groupBy("device_id", "measured_at").agg(F.count("measured_at").alias("n"))
    return per_key.agg(F.count(F.when(F.col("n") > 0, F.lit(1))).alias("silver_rows"))


def device_last_seen(keys: DataFrame) -> DataFrame:
    """Latest reading instant per device, ordered by device."""
    return (keys.groupBy("device_id").agg(F.max("measured_at").alias("last_seen"))
            .where(F.col("last_seen").isNotNull()).orderBy("device_id"))


def _finite_power() -> F.Column:
    p = F.col(POWER)
    return F.when(~F.isnan(p), p)


def device_mean_power(silver: DataFrame) -> DataFrame:
    """Readings and mean three-phase power per device; NULL and NaN power are skipped."""
    return silver.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(_finite_power()).alias("mean_power_w"))


DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _moments(values: DataFrame) -> DataFrame:
    v = F.col("v")
    return values.agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                      F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))


def _one_row(moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side without a join."""
    q = ["p25", "p50", "p75"]
    m = ["count", "mean", "std", "min", "max"]
    left = moments.select(*m, *[F.lit(None).cast("double").alias(c) for c in q])
    right = quartiles.select(*[F.lit(None).cast("bigint" if c == "count" else "double").alias(c)
                               for c in m], *q)
    both = left.unionByName(right)
    return both.agg(*[F.max(c).alias(c) for c in DESCRIBE_COLUMNS])


def power_describe(silver: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of power."""
    values = silver.select(_finite_power().alias("v")).where(F.col("v").isNotNull())
    quartiles = exact_quantiles(values, "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return _one_row(_moments(values), quartiles)


def power_describe_approx(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``power_describe`` but with quartiles from a mergeable sketch (rank error 1/accuracy)."""
    values = silver.select(_finite_power().alias("v")).where(F.col("v").isNotNull())
    v = F.col("v")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (values.agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                       F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                       q.alias("q"), F.max(v).alias("max"))
            .select("count", "mean", "std", "min", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max"))


def fleet_device_count_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting devices per day (HyperLogLog++, ``rsd`` standard error).

    A device reports on a day when it has a reading with power and phase-A
    voltage, as in the daily summary. The sketch is merged map-side, so the
    per-day state stays a few kilobytes however many devices report.
    """
    return (silver.where(F.col(POWER).isNotNull() & F.col("voltage_a").isNotNull())
            .groupBy("measured_date")
            .agg(F.approx_count_distinct("device_id", rsd).alias("device_count")))


def energy_method_gap(silver: DataFrame, sample_seconds: int = 60) -> DataFrame:
    """Per device and day: energy by the hourly method next to the daily method.

    Both come from one aggregation per device-hour: the hourly mean (for the
    hourly method) and the hour's power sum over readings with voltage (for
    the daily method), then one aggregation per device-day. No join.
    """
    p, va = F.col(POWER), F.col("voltage_a")
    per_hour = (silver.where(p.isNotNull())
                .groupBy("device_id", "measured_date", utc_hour("measured_at").alias("h"))
                .agg(F.avg(p).alias("mean_p"), F.sum(F.when(va.isNotNull(), p)).alias("sum_pv")))
    per_day = per_hour.groupBy("device_id", "measured_date").agg(
        F.sum(F.col("mean_p") / F.lit(1000.0)).alias("hourly_kwh"),
        (F.sum("sum_pv") / F.lit(3_600_000.0 / sample_seconds)).alias("daily_kwh"))
    return per_day.withColumn("difference", F.col("hourly_kwh") - F.col("daily_kwh"))


def late_readings(silver: DataFrame) -> DataFrame:
    """Readings delivered on a later UTC day than measured, per measured and delivery date.

    ``silver`` carries the kept row's ``delivered_at``.
    """
    delivery_date = utc_date("delivered_at")
    lag_h = (F.unix_micros("delivered_at") - F.unix_micros("measured_at")) / F.lit(3.6e9)
    return (silver.select("measured_date", delivery_date.alias("delivery_date"), lag_h.alias("lag"))
            .where(F.col("delivery_date") > F.col("measured_date"))
            .groupBy("measured_date", "delivery_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("lag").alias("max_lag_hours")))


def sample_completeness(keys: DataFrame) -> DataFrame:
    """Per device and day: minutes between first and last reading, and how many hold one."""
    minute = minute_start("measured_at")
    per = (keys.select("device_id", utc_date("measured_at").alias("measured_date"),
                       minute.alias("minute"))
           .groupBy("device_id", "measured_date")
           .agg(F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"),
                F.count_distinct("minute").alias("received"))
           .where(F.col("received") > 0))
    expected = ((F.unix_seconds("last_minute") - F.unix_seconds("first_minute")) / 60).cast("bigint") + 1
    return per.select("device_id", "measured_date", "first_minute", "last_minute",
                      expected.alias("expected"), "received",
                      (F.col("received") / expected).alias("completeness"))


def time_spine(keys: DataFrame, step_seconds: int = 60, chunk_steps: int = 1440) -> DataFrame:
    """Expected sample times per device from its first to its last minute, both ends included.

    The span is cut into chunks of ``chunk_steps`` steps first, and the chunks
    are spread over tasks before each is expanded, so one device with a long
    span never builds one huge array in one task.
    """
    span = (keys.groupBy("device_id")
            .agg(minute_start(F.min("measured_at")).alias("start"),
                 minute_start(F.max("measured_at")).alias("end"))
            .where(F.col("start").isNotNull()))
    steps = ((F.unix_seconds("end") - F.unix_seconds("start")) / step_seconds).cast("bigint")
    chunk = F.lit(chunk_steps).cast("bigint")
    chunks = (span.select("device_id", "start", steps.alias("last_k"))
              .select("device_id", "start", "last_k",
                      F.explode(F.sequence(F.lit(0).cast("bigint"),
                                           F.floor(F.col("last_k") / chunk).cast("bigint"))).alias("c"))
              .repartition("device_id", "c"))
    k = F.explode(F.sequence(F.col("c") * chunk,
                             F.least(F.col("c") * chunk + chunk - 1, F.col("last_k"))))
    return (chunks.select("device_id", "start", k.alias("k"))
            .select("device_id", F.timestamp_seconds(F.unix_seconds("start") + F.col("k") * step_seconds)
                    .alias("expected_at")))


def load_history(valid: DataFrame, every_hours: int = 3, limit: int = 10) -> DataFrame:
    """The latest scheduled loads that added rows, newest first.

    Loads run every ``every_hours`` hours from midnight UTC. A key is loaded
    by the first run strictly after its earliest delivery, and never again.
    ``valid`` holds valid raw rows with ``delivered_at``.
    """
    period = every_hours * 3600
    first = (valid.groupBy("device_id", "measured_at")
             .agg(F.min("delivered_at").alias("first_delivery"), F.count("measured_at").alias("n"))
             .where(F.col("n") > 0))
    run = F.timestamp_seconds((F.floor(F.unix_seconds("first_delivery") / period) + 1) * period)
    return (first.select(run.alias("committed_at"), utc_date("measured_at").alias("d"))
            .groupBy("committed_at")
            .agg(F.count(F.lit(1)).alias("added_records"), F.count_distinct("d").alias("partitions_touched"))
            .select("committed_at", F.lit("append").alias("operation"), "added_records", "partitions_touched")
            .orderBy(F.desc("committed_at")).limit(limit))


def reconcile_counts(silver_rows: DataFrame, send_log: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Silver rows against records sent (records minus failed), with the relative gap and a flag."""
    left = silver_rows.select("silver_rows", F.lit(None).cast("bigint").alias("sent_rows"))
    right = send_log.agg((F.sum("records") - F.sum("failed")).cast("bigint").alias("sent_rows")) \
        .select(F.lit(None).cast("bigint").alias("silver_rows"), "sent_rows")
    both = left.unionByName(right).agg(F.max("silver_rows").alias("silver_rows"),
                                       F.coalesce(F.max("sent_rows"), F.lit(0).cast("bigint")).alias("sent_rows"))
    gap = F.when(F.col("sent_rows") != 0,
                 (F.col("silver_rows") - F.col("sent_rows")) / F.col("sent_rows"))
    return both.withColumn("gap", gap).withColumn("within_tolerance", F.abs(F.col("gap")) <= tolerance)


def silent_devices(keys: DataFrame, devices: DataFrame, as_of, silence_hours: int = 24) -> DataFrame:
    """Registered devices with no reading in [as_of - silence_hours, as_of], with their last reading."""
    now = instant(as_of)
    last = (keys.groupBy("device_id")
            .agg(F.max(F.when(F.col("measured_at") <= now, F.col("measured_at"))).alias("last_seen")))
    since = now - F.expr(f"INTERVAL {int(silence_hours)} HOURS")
    joined = devices.select("id", "title").join(last, devices["id"] == last["device_id"], "left")
    return (joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < since))
            .select("id", "title", "last_seen"))


def silver_load_log(silver: DataFrame) -> DataFrame:
    """The loads that really added rows, newest first, from Silver's own load stamps.

    Per load: rows added, event dates touched and the table's size after it.
    The running total goes over one row per load.
    """
    loads = silver.groupBy(F.col("_ingested_at").alias("committed_at")).agg(
        F.count(F.lit(1)).alias("added_records"), F.count_distinct("measured_date").alias("partitions_touched"))
    total = F.sum("added_records").over(Window.orderBy("committed_at"))
    return loads.select("committed_at", F.lit("append").alias("operation"), "added_records", "partitions_touched",
                        total.alias("total_records")).orderBy(F.desc("committed_at"))


def fleet_load_curve(clean: DataFrame) -> DataFrame:
    """The fleet's load per quarter of an hour, and which of a day's intervals is its peak.

    A device counts with its mean power in the interval, however often it
    reports. Readings whose power is NULL or NaN are left out.
    """
    p = F.col("threephase_active_power")
    per_device = (clean.where(p.isNotNull() & ~F.isnan(p))
                  .groupBy(quarter_hour_start("measured_at").alias("interval_start"), "device_id").agg(F.avg(p).alias("power")))
    curve = per_device.groupBy("interval_start").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("power").alias("fleet_power_w"))
    day = Window.partitionBy(utc_date("interval_start"))  # at most 96 rows
    peak = F.row_number().over(day.orderBy(F.desc("fleet_power_w"), "interval_start")) == 1
    return curve.withColumn("day_peak", peak)


# ---- reference SQL (DuckDB), for tests; dates are the default run time ------
def _gold(body, extra=""):
    from triphase.plans.gold import with_gold
    return with_gold(body, extra)


def _clean(body, extra=""):
    from triphase.operators.cleaning import with_clean
    return with_clean(body, extra)


HOURLY_TODAY_SQL = _gold("""
SELECT * FROM hourly WHERE measured_date = DATE '2024-03-10' ORDER BY device_id, hour_of_day LIMIT 100""")

TOP_CONSUMERS_YESTERDAY_SQL = _gold("""
SELECT device_id, sum(kwh) AS kwh_total FROM hourly WHERE measured_date = DATE '2024-03-09'
GROUP BY device_id ORDER BY kwh_total DESC, device_id""")

DAILY_LATEST_SQL = _gold("SELECT * FROM daily ORDER BY measured_date DESC, device_id LIMIT 50")

VOLTAGE_OUT_OF_SPEC_SQL = _gold("""
SELECT device_id, measured_date, min_voltage, max_voltage FROM daily
WHERE min_voltage < 209 OR max_voltage > 231 ORDER BY measured_date DESC, device_id""")

FLEET_HISTORY_SQL = _gold("SELECT * FROM fleet ORDER BY measured_date DESC")

FLEET_TREND_7D_SQL = _gold("""
SELECT measured_date, fleet_total_kwh, fleet_peak_power_w FROM fleet
WHERE measured_date >= DATE '2024-03-10' - 7 ORDER BY measured_date""")

TOP_DEVICE_DAYS_SQL = _gold("""
SELECT * FROM daily ORDER BY total_kwh DESC, device_id, measured_date LIMIT 10""")

HOURLY_PREVIEW_SQL = _gold("SELECT * FROM hourly ORDER BY device_id, measured_date, hour_of_day LIMIT 20")

SILVER_ROW_COUNT_SQL = _clean("SELECT count(*) AS silver_rows FROM clean_readings")

DEVICE_LAST_SEEN_SQL = _clean("""
SELECT device_id, max(measured_at) AS last_seen FROM clean_readings GROUP BY device_id ORDER BY device_id""")

DEVICE_MEAN_POWER_SQL = _clean("""
SELECT device_id, count(*) AS readings,
       avg(CASE WHEN NOT isnan(threephase_active_power) THEN threephase_active_power END) AS mean_power_w
FROM clean_readings GROUP BY device_id""")

POWER_DESCRIBE_SQL = _clean("""
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM (SELECT threephase_active_power AS v FROM clean_readings
      WHERE threephase_active_power IS NOT NULL AND NOT isnan(threephase_active_power))""")

ENERGY_METHOD_GAP_SQL = _clean("""
SELECT device_id, measured_date, hourly_kwh, daily_kwh, hourly_kwh - daily_kwh AS difference
FROM (SELECT h.device_id, h.measured_date, h.hourly_kwh, d.daily_kwh
      FROM (SELECT device_id, measured_date, sum(kwh) AS hourly_kwh
            FROM (SELECT device_id, measured_date, hour(measured_at) AS h,
                         avg(threephase_active_power) / 1000e0 AS kwh
                  FROM clean_readings WHERE threephase_active_power IS NOT NULL GROUP BY ALL)
            GROUP BY ALL) h
      LEFT JOIN (SELECT device_id, measured_date, sum(threephase_active_power) / 60000e0 AS daily_kwh
                 FROM clean_readings WHERE threephase_active_power IS NOT NULL AND voltage_a IS NOT NULL
                 GROUP BY ALL) d USING (device_id, measured_date))""")

LATE_READINGS_SQL = _clean("""
SELECT measured_date, CAST(delivered_at AS DATE) AS delivery_date, count(*) AS rows,
       max((epoch_us(delivered_at) - epoch_us(measured_at)) / 3.6e9) AS max_lag_hours
FROM clean_readings WHERE CAST(delivered_at AS DATE) > measured_date GROUP BY ALL""")

SAMPLE_COMPLETENESS_SQL = _clean("""
SELECT device_id, measured_date, first_minute, last_minute, expected, received,
       received / expected AS completeness
FROM (SELECT device_id, measured_date, min(m) AS first_minute, max(m) AS last_minute,
             CAST((epoch(max(m)) - epoch(min(m))) / 60 AS BIGINT) + 1 AS expected,
             count(DISTINCT m) AS received
      FROM (SELECT device_id, measured_date, date_trunc('minute', measured_at) AS m FROM clean_readings)
      GROUP BY ALL)""")

TIME_SPINE_SQL = _clean("""
SELECT device_id, unnest(generate_series(s, e, INTERVAL 60 SECOND)) AS expected_at
FROM (SELECT device_id, date_trunc('minute', min(measured_at)) AS s,
             date_trunc('minute', max(measured_at)) AS e FROM clean_readings GROUP BY device_id)""")

LOAD_HISTORY_SQL = _clean("""
SELECT committed_at, 'append' AS operation, count(*) AS added_records,
       count(DISTINCT CAST(measured_at AS DATE)) AS partitions_touched
FROM (SELECT device_id, measured_at,
             make_timestamp(CAST((floor(epoch(min(delivered_at)) / 10800) + 1) * 10800 * 1000000 AS BIGINT))
               AS committed_at
      FROM valid_readings GROUP BY device_id, measured_at)
GROUP BY committed_at ORDER BY committed_at DESC LIMIT 10""")

RUN_COUNTS_SQL = _clean("""
SELECT count(*) AS bronze_rows,
       count(DISTINCT CASE WHEN device_id IS NOT NULL AND measured_at IS NOT NULL
                           THEN (device_id, measured_at) END) AS clean_rows
FROM raw_readings
WHERE date_trunc('hour', delivered_at) BETWEEN TIMESTAMP '2024-03-10 06:00:00' AND TIMESTAMP '2024-03-10 13:00:00'""")

RECONCILE_COUNTS_SQL = _clean("""
SELECT silver_rows, sent_rows,
       CASE WHEN sent_rows <> 0 THEN (silver_rows - sent_rows) / sent_rows END AS gap,
       abs(CASE WHEN sent_rows <> 0 THEN (silver_rows - sent_rows) / sent_rows END) <= 0.01 AS within_tolerance
FROM (SELECT (SELECT count(*) FROM clean_readings) AS silver_rows,
             (SELECT CAST(coalesce(sum(records) - sum(failed), 0) AS BIGINT) FROM send_log) AS sent_rows)""")

SILENT_DEVICES_SQL = _clean("""
SELECT d.id, d.title, l.last_seen
FROM meter_devices d
LEFT JOIN (SELECT device_id, max(measured_at) AS last_seen FROM clean_readings
           WHERE measured_at <= TIMESTAMP '2024-03-10 12:30:00' GROUP BY device_id) l ON d.id = l.device_id
WHERE l.last_seen IS NULL OR l.last_seen < TIMESTAMP '2024-03-09 12:30:00'""")

SILVER_LOAD_LOG_SQL = _clean("""
SELECT CAST(CAST(delivered_at AS DATE) + 1 AS TIMESTAMP) AS committed_at, 'append' AS operation,
       count(*) AS added_records, count(DISTINCT measured_date) AS partitions_touched,
       CAST(sum(count(*)) OVER (ORDER BY CAST(delivered_at AS DATE)) AS BIGINT) AS total_records
FROM clean_readings GROUP BY CAST(delivered_at AS DATE) ORDER BY committed_at DESC""")

FLEET_LOAD_CURVE_SQL = _clean("""
SELECT interval_start, devices, fleet_power_w,
       row_number() OVER (PARTITION BY CAST(interval_start AS DATE) ORDER BY fleet_power_w DESC, interval_start) = 1 AS day_peak
FROM (SELECT interval_start, count(*) AS devices, sum(power) AS fleet_power_w
      FROM (SELECT time_bucket(INTERVAL 15 MINUTE, measured_at) AS interval_start, device_id,
                   avg(threephase_active_power) AS power
            FROM clean_readings WHERE threephase_active_power IS NOT NULL AND NOT isnan(threephase_active_power)
            GROUP BY ALL)
      GROUP BY ALL)""")
