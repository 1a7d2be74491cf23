"""Data-quality reports over raw readings and raw lines.

Every report here is one or two grouped aggregates with map-side partials.
Where a report needs to know which copy of a key was kept, it first
aggregates per (key, delivery hour) - copies of a hot key collapse before
the shuffle - and then compares those few rows per key with a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triphase.functions.timeparse import hour_start, is_instant, parse_instant, seconds_between
from triphase.operators.cleaning import DELIVERY_ORDER, first_per_key
from triphase.schemas import MEASUREMENTS, READING_FIELDS
from triphase.sources.bronze import BLANK_LINE, BRONZE_WITH_CORRUPT, CORRUPT, parse_lines


def _count_if(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, F.lit(1))).alias(name)


def rejected_readings(raw: DataFrame, order: Sequence[str] = DELIVERY_ORDER,
                      loaded: DataFrame | None = None) -> DataFrame:
    """Per delivery hour: rows, and how many were null_device, null_time, bad_time, duplicate, kept.

    Of a key that ``loaded`` (``device_id``, ``measured_at``, no row twice)
    holds already, every row is a duplicate.

    ``kept`` is the first valid row of its (device, instant) by delivery
    order; of full repeats of that row one is kept and the others are
    duplicates, like every other valid row of the key. One scan: rows are
    aggregated per (device, instant, hour) with their class counts - copies
    of a hot key collapse map-side - and a window over the few groups of a
    key marks the one holding its first row.
    """
    inst = parse_instant("measured_at")
    base = raw.select(hour_start("delivered_at").alias("hour_start"), "device_id",
                      F.col("measured_at").alias("text"), inst.alias("instant"), *order)
    has_device, has_text = F.col("device_id").isNotNull(), F.col("text").isNotNull()
    per_group = base.groupBy("device_id", "instant", "hour_start").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(~has_device, "null_device"),
        _count_if(has_device & ~has_text, "null_time"),
        _count_if(has_device & has_text & F.col("instant").isNull(), "bad_time"),
        F.min(F.struct(*order)).alias("first"))
    valid = F.col("device_id").isNotNull() & F.col("instant").isNotNull()
    by_key = Window.partitionBy("device_id", "instant")
    fresh = valid & (F.col("first") == F.min("first").over(by_key))
    if loaded is not None:
        known = loaded.select("device_id", F.col("measured_at").alias("instant"), F.lit(True).alias("known"))
        per_group = per_group.join(known, ["device_id", "instant"], "left")
        fresh = fresh & F.col("known").isNull()
    marked = per_group.withColumn("kept", F.when(fresh, F.lit(1)).otherwise(F.lit(0))).withColumn(
        "duplicate", F.when(valid, F.col("n") - F.col("kept")).otherwise(F.lit(0)))
    return (marked.groupBy("hour_start")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("n", "null_device", "null_time", "bad_time", "duplicate", "kept")])
            .select("hour_start", F.col("n").alias("rows"), "null_device", "null_time", "bad_time",
                    "duplicate", "kept"))


REJECT_CLASSES = ["null_device", "null_time", "bad_time", "duplicate", "kept"]


def classify_readings(raw: DataFrame, order=DELIVERY_ORDER) -> DataFrame:
    """Every raw row with ``reject_class``: null_device, null_time, bad_time, duplicate or kept.

    Exactly one row per valid key is kept: the first by delivery order, and of
    full repeats of that row the one read first. Each row gets an id from its
    position in its input partition; the smallest (file, line, id) per key is
    found by an aggregate with a map-side partial and joined back, so no
    window ever holds all copies of a key (adaptive execution splits a hot
    key's share of the join).
    """
    inst = parse_instant("measured_at")
    rows = raw.withColumns({"_instant": inst, "_row": F.monotonically_increasing_id()})
    valid = F.col("device_id").isNotNull() & F.col("_instant").isNotNull()
    ordering = F.struct(*order, "_row")
    first = (rows.where(valid).groupBy("device_id", "_instant")
             .agg(F.min(ordering).alias("_first")))
    tagged = rows.join(first, ["device_id", "_instant"], "left")
    cls = (F.when(F.col("device_id").isNull(), F.lit("null_device"))
           .when(F.col("measured_at").isNull(), F.lit("null_time"))
           .when(F.col("_instant").isNull(), F.lit("bad_time"))
           .when(ordering == F.col("_first"), F.lit("kept"))
           .otherwise(F.lit("duplicate")))
    return tagged.select(*raw.columns, cls.alias("reject_class"))


def write_quarantine(classified: DataFrame, path: str) -> None:
    """Append the dropped rows, partitioned by their class, as Parquet under ``path``."""
    (classified.where(F.col("reject_class") != "kept")
     .write.mode("append").partitionBy("reject_class").parquet(path))


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Keys sent more than once: copies, time spellings, whether copies differ, kept and last power.

    Copies differ when any of mac_address and the 32 measurements differ;
    NULL equals NULL and NaN equals NaN. A 64-bit hash of those values, and
    of which of them are NULL, stands for them, so that only the smallest and
    the largest hash per key are shuffled.
    Rows whose time does not parse form one group per device, removed by a
    condition on the aggregate (a count of parsed times), so each time text
    is parsed once.
    """
    fields = ["mac_address", *MEASUREMENTS]
    content = F.xxhash64(*fields, F.array(*[F.col(c).isNull() for c in fields]))
    order = F.struct(*DELIVERY_ORDER)
    p = F.col("threephase_active_power")
    keyed = (raw.where(F.col("device_id").isNotNull())
             .select("device_id", parse_instant("measured_at").alias("instant"),
                     F.col("measured_at").alias("text"), content.alias("content"), p.alias("p"),
                     order.alias("ord")))
    per_key = keyed.groupBy("device_id", "instant").agg(
        F.count("instant").alias("copies"),
        F.count_distinct("text").alias("spellings"),
        (F.min("content") != F.max("content")).alias("differing"),
        F.min_by("p", "ord").alias("kept_power"),
        F.max_by("p", "ord").alias("last_power"))
    return (per_key.where(F.col("copies") >= 2)
            .select("device_id", F.col("instant").alias("measured_at"), "copies", "spellings",
                    "differing", "kept_power", "last_power"))


def dedup_readings(raw: DataFrame) -> DataFrame:
    """One row per key: copies, the kept row's file and line, its power and phase-A voltage."""
    from triphase.operators.cleaning import keyed_readings
    payload = ["object_key", "line_no", "threephase_active_power", "voltage_a"]
    kept = first_per_key(keyed_readings(raw, payload), payload, copies=True)
    return kept.select("device_id", "measured_at", "copies", *payload)


def delivery_lag_report(raw: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per delivery hour over valid rows (repeats included): lag min, mean, max and late rows.

    Invalid rows have a NULL lag, which every aggregate skips; hours with no
    valid row are dropped by their count, so the time text is parsed once.
    """
    lag = seconds_between("delivered_at", parse_instant("measured_at"))
    lag = F.when(F.col("device_id").isNotNull(), lag)
    return (raw.select(hour_start("delivered_at").alias("hour_start"), lag.alias("lag"))
            .groupBy("hour_start")
            .agg(F.count("lag").alias("rows"), F.min("lag").alias("min_lag_s"),
                 F.avg("lag").alias("avg_lag_s"), F.max("lag").alias("max_lag_s"),
                 _count_if(F.col("lag") > late_after_s, "late_rows"))
            .where(F.col("rows") > 0))


def _all_fields_null() -> Column:
    cond = None
    for f in BRONZE_WITH_CORRUPT.fieldNames()[:-1]:
        c = F.col(f"r.{f}").isNull()
        cond = c if cond is None else (cond & c)
    return cond


def bronze_read_lines(lines: DataFrame) -> DataFrame:
    """Raw lines to typed rows: one per non-blank line, ``object_key``, ``line_no`` and the 37 fields."""
    parsed = parse_lines(lines.where(~F.col("line").rlike(BLANK_LINE)))
    return parsed.select("object_key", "line_no", *[F.col(f"r.{f}").alias(f) for f in READING_FIELDS])


LINE_CLASSES = ["blank", "unreadable", "no_key", "bad_time", "usable"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each raw line with ``line_class``: blank, unreadable, no_key, bad_time or usable.

    One CASE expression tests the classes in order, so each test runs once
    per line; the extra parse that tells a cut-short line from an object
    whose fields all failed runs only for lines whose fields are all NULL.
    """
    parsed = parse_lines(lines)
    not_object = F.from_json(F.col("line"), "map<string,string>").isNull()
    cls = (F.when(F.col("line").rlike(BLANK_LINE), F.lit("blank"))
           .when(F.col(f"r.{CORRUPT}").isNotNull() & _all_fields_null() & not_object, F.lit("unreadable"))
           .when(F.col("r.device_id").isNull() | F.col("r.measured_at").isNull(), F.lit("no_key"))
           .when(~is_instant(F.col("r.measured_at")), F.lit("bad_time"))
           .otherwise(F.lit("usable")))
    return parsed.select(*lines.columns, cls.alias("line_class"))


def bronze_line_rejects(lines: DataFrame) -> DataFrame:
    """Per delivery hour of raw lines: lines, blank, unreadable, no_key, bad_time, usable."""
    classified = classify_lines(lines)
    c = F.col("line_class")
    return (classified.groupBy(hour_start("delivered_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"), *[_count_if(c == k, k) for k in LINE_CLASSES]))


# ---- reference SQL (DuckDB), for tests ------------------------------------
def _clean(body):
    from triphase.operators.cleaning import with_clean
    return with_clean(body)


REJECTED_READINGS_SQL = _clean("""
SELECT hour_start, count(*) AS rows,
       count(*) FILTER (WHERE cls = 'null_device') AS null_device,
       count(*) FILTER (WHERE cls = 'null_time') AS null_time,
       count(*) FILTER (WHERE cls = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE cls = 'valid' AND rn > 1) AS duplicate,
       count(*) FILTER (WHERE cls = 'valid' AND rn = 1) AS kept
FROM (SELECT date_trunc('hour', delivered_at) AS hour_start,
             CASE WHEN device_id IS NULL THEN 'null_device' WHEN measured_at_text IS NULL THEN 'null_time'
                  WHEN measured_at IS NULL THEN 'bad_time' ELSE 'valid' END AS cls,
             row_number() OVER (PARTITION BY device_id, measured_at ORDER BY object_key, line_no) AS rn
      FROM raw_readings)
GROUP BY hour_start""")

CONFLICTING_DUPLICATES_SQL = _clean("""
SELECT device_id, measured_at, count(*) AS copies, count(DISTINCT measured_at_text) AS spellings,
       count(DISTINCT (mac_address, voltage_a, voltage_b, voltage_c, voltage_ab, voltage_bc, voltage_ca,
             current_a, current_b, current_c, active_power_a, active_power_b, active_power_c,
             threephase_active_power, reactive_power_a, reactive_power_b, reactive_power_c,
             threephase_reactive_power, apparent_power_a, apparent_power_b, apparent_power_c,
             threephase_apparent_power, frequency_a, frequency_b, frequency_c, power_factor_a,
             power_factor_b, power_factor_c, temperature, angle_a, angle_b, angle_c, neutral_current)) > 1
         AS differing,
       arg_min({'p': threephase_active_power}, (object_key, line_no)).p AS kept_power,
       arg_max({'p': threephase_active_power}, (object_key, line_no)).p AS last_power
FROM valid_readings GROUP BY device_id, measured_at HAVING count(*) >= 2""")

DEDUP_READINGS_SQL = _clean("""
SELECT c.device_id, c.measured_at, n.copies, c.object_key, c.line_no, c.threephase_active_power, c.voltage_a
FROM clean_readings c
JOIN (SELECT device_id, measured_at, count(*) AS copies FROM valid_readings GROUP BY ALL) n
USING (device_id, measured_at)""")

DELIVERY_LAG_REPORT_SQL = _clean("""
SELECT hour_start, count(*) AS rows, min(lag) AS min_lag_s, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 3600) AS late_rows
FROM (SELECT date_trunc('hour', delivered_at) AS hour_start,
             (epoch_us(delivered_at) - epoch_us(measured_at)) / 1e6 AS lag FROM valid_readings)
GROUP BY hour_start""")
