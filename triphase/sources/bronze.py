"""Bronze: raw JSON lines in gzip files under delivery-hour folders.

Layout: ``<root>/year=YYYY/month=MM/day=DD/hour=HH/<file>.gz``, where the
folder is the zero-padded UTC hour in which the line was delivered. Bronze
is append-only and unvalidated: lines are landed exactly as received.

A scheduled load reads a *lookback* of delivery hours, not of event time:
from ``floor(as_of - N h)`` through ``floor(as_of + 1 h)``, both included,
which is N + 2 folders. It never rejects an old event.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triphase.functions.clock import date_lit, utc_datetime
from triphase.functions.timeparse import utc_date, utc_hour
from triphase.schemas import BRONZE_READING, MEASUREMENTS

HOUR_PARTS = ["year", "month", "day", "hour"]
# Delivery order of a line read from files: its hour folder, when its file was landed, the file, block and position.
FILE_ORDER = ["_source_folder", "_source_landed", "_source_file", "_source_block", "_source_pos"]


BLANK_LINE = r"^\s*$"
CORRUPT = "_corrupt_record"
# Text fields are read as they are in the JSON, since a number or an object would also pass as text.
BRONZE_WITH_CORRUPT = T.StructType(
    [T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in BRONZE_READING]
    + [T.StructField(CORRUPT, T.StringType())])
TEXT_FIELDS = [f.name for f in BRONZE_READING if f.dataType == T.StringType()]
# A measurement sent as text; the parser would take these few words for numbers.
QUOTED_NON_FINITE = r'("(?:' + "|".join(MEASUREMENTS) + r')"\s*:\s*)"[+-]?(?:NaN|INF|Infinity)"'


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse JSON text lines with the fixed reading schema, as the JSON reader does.

    Adds ``r`` (the 37 fields, plus the raw text in ``_corrupt_record`` when
    the line or a field did not fit) next to the input columns. A field of
    the wrong JSON type is NULL and the rest of the row stays; only the first
    object on a line is read.
    """
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    line = F.col(line_col)
    # Few lines hold such a word, and looking for it plainly is much cheaper than the regular expression.
    suspect = line.contains('NaN"') | line.contains('INF"') | line.contains('Infinity"')
    line = F.when(suspect, F.regexp_replace(line, QUOTED_NON_FINITE, "$1null")).otherwise(line)
    parsed = lines.withColumn("r", F.from_json(line, BRONZE_WITH_CORRUPT, opts))
    is_text = lambda f: F.schema_of_variant(f"r.{f}") == "STRING"
    return parsed.withColumn("r", F.col("r").withField(TEXT_FIELDS[0], F.when(
        is_text(TEXT_FIELDS[0]), F.col(f"r.{TEXT_FIELDS[0]}").cast("string"))).withField(TEXT_FIELDS[1], F.when(
            is_text(TEXT_FIELDS[1]), F.col(f"r.{TEXT_FIELDS[1]}").cast("string"))))


def file_order() -> list[Column]:
    """The delivery order of a file's lines, but for the position in the block.

    Files of a batch landing are named by its time. Other files, such as those
    that a stream writes, go by when they were last changed.
    """
    path = F.col("_metadata.file_path")
    name = F.substring_index(path, "/", -1)
    changed = F.date_format("_metadata.file_modification_time", "yyyyMMdd'T'HHmmssSSSSSS")
    return [F.regexp_replace(path, "/[^/]*$", "").alias("_source_folder"),
            F.when(name.rlike("^[0-9]{8}T[0-9]{12}-"), F.substring(name, 1, 21)).otherwise(changed).alias("_source_landed"),
            path.alias("_source_file"), F.col("_metadata.file_block_start").alias("_source_block")]


def lookback_hours(as_of, lookback_hours: int = 6) -> list[dt.datetime]:
    """The N + 2 delivery hours a run at ``as_of`` reads, oldest first (UTC)."""
    now = utc_datetime(as_of)
    first = (now - dt.timedelta(hours=lookback_hours)).replace(minute=0, second=0, microsecond=0)
    last = (now + dt.timedelta(hours=1)).replace(minute=0, second=0, microsecond=0)
    hours, h = [], first
    while h <= last:
        hours.append(h)
        h += dt.timedelta(hours=1)
    return hours


def hour_folder(root: str, hour: dt.datetime) -> str:
    return f"{root.rstrip('/')}/year={hour:%Y}/month={hour:%m}/day={hour:%d}/hour={hour:%H}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def existing_hour_paths(spark: SparkSession, root: str, hours: list[dt.datetime]) -> list[str]:
    """Folders of ``hours`` that exist under ``root``: one metadata call per hour, on the driver."""
    return [hour_folder(root, h) for h in hours if path_exists(spark, hour_folder(root, h))]


def all_hour_paths(spark: SparkSession, root: str, first: dt.datetime | None = None,
                   last: dt.datetime | None = None) -> list[str]:
    """Every existing hour folder under ``root``, optionally limited to [first, last].

    Lists the folder tree with globs (four levels, one call each), not the
    files inside the folders.
    """
    if not path_exists(spark, root):
        return []
    fs, p = _fs(spark, f"{root.rstrip('/')}/year=*/month=*/day=*/hour=*")
    statuses = fs.globStatus(p) or []
    out = []
    for st in statuses:
        if not st.isDirectory():
            continue
        path = st.getPath().toString()
        parts = dict(seg.split("=", 1) for seg in path.split("/")[-4:])
        hour = dt.datetime(int(parts["year"]), int(parts["month"]), int(parts["day"]), int(parts["hour"]),
                           tzinfo=dt.timezone.utc)
        if (first is None or hour >= utc_datetime(first)) and (last is None or hour <= utc_datetime(last)):
            out.append((hour, path))
    return [p for _, p in sorted(out)]


def empty_bronze(spark: SparkSession) -> DataFrame:
    df = spark.createDataFrame([], BRONZE_READING)
    return df.select("*", *[F.lit(None).cast("string").alias(c) for c in FILE_ORDER[:3]],
                     F.lit(None).cast("bigint").alias("_source_block"),
                     F.lit(None).cast("bigint").alias("_source_pos"))


def typed_readings(files: DataFrame) -> DataFrame:
    """Text lines of files (``value``) as readings with their file order; blank lines are skipped."""
    parsed = parse_lines(files.where(~F.col("value").rlike(BLANK_LINE)).select("value", *file_order()), "value")
    return parsed.select("r.*", *FILE_ORDER[:-1]).drop(CORRUPT)


def read_bronze(spark: SparkSession, paths: list[str], root: str | None = None) -> DataFrame:
    """Read raw JSON lines with the fixed 37-field schema; no schema inference.

    Malformed lines become all-NULL rows, wrong-typed fields NULL, blank lines
    are skipped, and corrupt or vanished files are skipped. Each row carries
    its delivery order: source file, block and position in the file.
    No paths gives an empty frame of the same schema.
    """
    if not paths:
        return empty_bronze(spark)
    reader = spark.read.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    if root:
        reader = reader.option("basePath", root)
    return typed_readings(reader.text(paths)).withColumn("_source_pos", F.monotonically_increasing_id())


def _hour_key(hour: dt.datetime) -> int:
    return ((hour.year * 100 + hour.month) * 100 + hour.day) * 100 + hour.hour


def read_bronze_hours(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Read every hour folder under ``root`` in [first, last] (default all) with the fixed schema.

    The root is listed once and the hour range is a filter on the folder
    columns, which Spark turns into partition pruning, so no per-folder path
    list is built on the driver.
    """
    if not path_exists(spark, root):
        return empty_bronze(spark)
    df = (spark.read.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
          .option("basePath", root).text(root))
    key = ((F.col("year") * 100 + F.col("month")) * 100 + F.col("day")) * 100 + F.col("hour")
    if first is not None:
        df = df.where(key >= F.lit(_hour_key(utc_datetime(first))))
    if last is not None:
        df = df.where(key <= F.lit(_hour_key(utc_datetime(last))))
    return typed_readings(df).withColumn("_source_pos", F.monotonically_increasing_id())


def with_hour_parts(lines: DataFrame, delivered_col: str = "delivered_at") -> DataFrame:
    """Add zero-padded UTC ``year``, ``month``, ``day`` and ``hour`` of delivery."""
    day = utc_date(delivered_col)
    pad = lambda c: F.lpad(c.cast("string"), 2, "0")
    return lines.withColumns({"year": F.year(day).cast("string"), "month": pad(F.month(day)),
                              "day": pad(F.dayofmonth(day)), "hour": pad(utc_hour(delivered_col))})


def land_bronze(lines: DataFrame, root: str, line_col: str = "line", delivered_col: str = "delivered_at",
                order: list[str] | None = None, partitions: int | None = None,
                encode: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> None:
    """Append raw lines, unchanged, as gzip text files under their delivery-hour folders.

    Lines are range-partitioned on (folder, ``order``): a busy hour is split
    over several tasks and files, and file names (numbered by task) sort in
    delivery order within a folder. They start with the time of the landing,
    so a later landing in the same hour sorts behind. Existing files are never
    touched.

    With ``encode``, ``lines`` are rows that have no text yet. It is given the
    partitioned rows and the columns to keep, and adds ``line_col``, so that
    rows are shuffled and not their text, which is longer.
    """
    order = list(order or [])
    staged = with_hour_parts(lines, delivered_col)
    if not encode:
        staged = staged.select(*HOUR_PARTS, line_col, *order)
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    staged = staged.repartitionByRange(n, *HOUR_PARTS, *order).sortWithinPartitions(*HOUR_PARTS, *order)
    staged = encode(staged, HOUR_PARTS) if encode else staged
    (staged.select(F.col(line_col).alias("value"), *HOUR_PARTS).write.mode("append").partitionBy(*HOUR_PARTS)
     .option("mapreduce.output.basename", f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")
     .option("compression", "gzip").text(root))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines read back: zero-padded ``year``, ``month``, ``day``, ``hour`` and ``line``."""
    df = spark.read.schema("value string, year string, month string, day string, hour string").text(root)
    return df.select(*HOUR_PARTS, F.col("value").alias("line"))


def bronze_retention(delivered: DataFrame, as_of_date, retention_days: int = 7) -> DataFrame:
    """Rows and files per delivery day, with ``expired = day < as_of_date - retention_days``."""
    day = utc_date("delivered_at")
    cutoff = F.date_sub(date_lit(as_of_date), retention_days)
    return (delivered.groupBy(day.alias("delivery_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("object_key").alias("objects"))
            .withColumn("expired", F.col("delivery_date") < cutoff))


def retained(delivered: DataFrame, as_of_date, retention_days: int = 7) -> DataFrame:
    """The rows of delivery days that have not expired."""
    cutoff = F.date_sub(date_lit(as_of_date), retention_days)
    return delivered.where(utc_date("delivered_at") >= cutoff)


def register_bronze_table(spark: SparkSession, table: str, root: str) -> None:
    """Register a landed root as an external text table partitioned by delivery hour."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (value STRING, year STRING, month STRING, day STRING, "
              f"hour STRING) USING text PARTITIONED BY (year, month, day, hour) LOCATION '{root}'")
    spark.catalog.recoverPartitions(table)


def expire_bronze(spark: SparkSession, table: str, as_of_date, retention_days: int = 7) -> list[str]:
    """On request, drop the expired delivery days from an external Bronze table.

    Only the catalog entries are dropped; the files stay for the storage
    lifecycle rule to remove. Returns the dropped partition specs.
    """
    cutoff = utc_datetime(f"{as_of_date}T00:00:00Z").date() - dt.timedelta(days=retention_days)
    dropped = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
        day = dt.date(int(spec["year"]), int(spec["month"]), int(spec["day"]))
        if day < cutoff:
            clause = ", ".join(f"{k}='{v}'" for k, v in spec.items())
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({clause})")
            dropped.append(row[0])
    return dropped


# ---- reference SQL (DuckDB), for tests ------------------------------------
BRONZE_LOOKBACK_SCAN_SQL = """
SELECT date_trunc('hour', delivered_at AT TIME ZONE 'UTC') AS hour_start, count(DISTINCT object_key) AS objects,
       count(*) AS rows
FROM meter_readings
WHERE date_trunc('hour', delivered_at AT TIME ZONE 'UTC')
      BETWEEN TIMESTAMP '2024-03-10 06:00:00' AND TIMESTAMP '2024-03-10 13:00:00'
GROUP BY 1"""

BRONZE_RETENTION_SQL = """
SELECT CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS delivery_date, count(*) AS rows,
       count(DISTINCT object_key) AS objects,
       CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) < DATE '2024-03-21' - 7 AS expired
FROM meter_readings GROUP BY 1"""

BRONZE_LAND_SQL = """
SELECT strftime(t, '%Y') AS year, strftime(t, '%m') AS month, strftime(t, '%d') AS day,
       strftime(t, '%H') AS hour, line
FROM (SELECT delivered_at AT TIME ZONE 'UTC' AS t, line FROM meter_lines)"""
