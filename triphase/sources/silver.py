"""Silver: the cleaned, deduplicated readings table.

Layout: Parquet (zstd), one folder per event date (``measured_date``),
readings hashed into 8 buckets by ``device_id`` inside each date. The table
is unique on (device_id, measured_at) and insert-only: a key, once loaded,
is never updated or deleted, so the first load wins and a replay adds
nothing.

Spark's Parquet tables have no transactional MERGE, so the merge is an
anti-join against the keys already in the table followed by an append. The
target side is pruned to the dates present in the batch before the join, and
the join moves keys only, not whole rows.

Compaction writes a date's rows into fewer files in a folder of its own and
then points the date's partition there, so it removes nothing and readers see
either the old files or the new ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.schemas import KEY, SILVER_BUCKETS, silver_ddl
from triphase.session import new_run_dir


#: Compaction aims at files of this size, with at least one per bucket.
FILE_BYTES = 256 << 20
_COMPACTED, _LIVE = "_compacted", "_LIVE"
_DATES = 64  # compacted in one job
#: With these settings a task reads one bucket of one date, also in a union of dates.
_BY_BUCKET = {"spark.sql.sources.bucketing.enabled": "true", "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
              "spark.sql.unionOutputPartitioning": "false"}
#: Where a row stands in the files that it was read from.
PLACE = ["_file", "_block", "_bit"]
_BITS = 32768  # in the bitmaps of ``bitmap_construct_agg``


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def ensure_silver_table(spark: SparkSession, table: str, location: str,
                        buckets: int = SILVER_BUCKETS) -> None:
    """Create the readings table if absent, over ``location``, and attach partitions already on disk.

    ``buckets`` (8 by default) should grow with the data so that one bucket
    of one date stays a few hundred MB.
    """
    ensure_table(spark, table, location, silver_ddl(), f"CLUSTERED BY (device_id) INTO {buckets} BUCKETS")


def ensure_table(spark: SparkSession, table: str, location: str, ddl: str, clustered: str = "") -> None:
    """Create a Parquet table partitioned by ``measured_date`` if absent, and attach partitions already on disk.

    A new session's catalog knows no partitions of a table created over
    existing files; without recovering them the table would look empty and
    the merge would insert every key again. A table that is there already is
    left as it is: the merge attaches the dates that it touches.
    """
    if spark.catalog.tableExists(table):
        return
    fs, folder = _fs(spark, location)
    fs.mkdirs(folder)
    db = table.rsplit(".", 1)[0] if "." in table else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} ({ddl})
        USING parquet
        PARTITIONED BY (measured_date)
        {clustered}
        LOCATION '{location}'
        OPTIONS (compression 'zstd')""")
    spark.catalog.recoverPartitions(table)
    # Dates that were compacted live elsewhere; run folders sort by time, so the last one counts.
    live = fs.globStatus(_fs(spark, f"{location}/{_COMPACTED}/*/measured_date=*/{_LIVE}")[1]) or []
    for folder in sorted(f.getPath().getParent().toString() for f in live):
        _point_partition(spark, table, folder.rsplit("=", 1)[1], folder)


def _point_partition(spark: SparkSession, table: str, date, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (measured_date='{date}')")
    spark.sql(f"ALTER TABLE {table} PARTITION (measured_date='{date}') SET LOCATION '{folder}'")


def partition_folders(spark: SparkSession, table: str) -> dict[dt.date, str]:
    """The folder of each event date of ``table``, from the catalog."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    none = getattr(getattr(spark.sparkContext._jvm.scala, "None$"), "MODULE$")
    found = spark._jsparkSession.sessionState().catalog().listPartitions(parser.parseTableIdentifier(table), none)
    partitions = (found.apply(i) for i in range(found.size()))
    return {dt.date.fromisoformat(p.spec().apply("measured_date")): p.location().toString() for p in partitions}


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def table_buckets(spark: SparkSession, table: str) -> int:
    """The table's bucket count, from the catalog; 1 for a table without buckets."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Num Buckets":
            return int(row[1])
    return 1


def loaded_keys(spark: SparkSession, table: str, dates: list, key: Sequence[str] = KEY) -> DataFrame:
    """``measured_date`` and ``key`` of the rows that ``table`` holds for these event dates.

    The dates' partitions are attached first, as a load that was cut short may
    have left files there that the catalog doesn't know.
    """
    # Only unknown dates: some catalogs would move a known one back to its first folder.
    known = partition_folders(spark, table)
    new = " ".join(f"PARTITION (measured_date='{d}')" for d in dates if d not in known)
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {new}")
    spark.catalog.refreshTable(table)
    return spark.table(table).select("measured_date", *key).where(F.col("measured_date").isin(dates))


def add_missing_columns(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Give ``table`` the columns of ``rows`` that it lacks; rows loaded earlier have NULL there."""
    new = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name not in table_columns(spark, table)]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
        spark.catalog.refreshTable(table)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` in the shared folder for the time of a load."""
    folder = new_run_dir(spark, "staged")
    rows.write.option("compression", "zstd").parquet(folder)
    yield spark.read.schema(rows.schema).parquet(folder)
    fs, path = _fs(spark, folder)
    fs.delete(path, True)  # made above, by this run


@contextmanager
def staged_rows(spark: SparkSession, batch: DataFrame) -> Iterator[tuple[DataFrame, dict[dt.date, int]]]:
    """Write ``batch`` into the shared folder for the time of a load; gives its rows and their number per event date.

    So the batch is parsed and deduplicated once, however often its rows are
    used, and an executor that is lost later costs none of that work.
    """
    with staged(spark, batch) as rows:
        yield rows, {r[0]: r[1] for r in sorted(rows.groupBy("measured_date").count().collect())}


def merge_new(spark: SparkSession, batch: DataFrame, table: str, key: Sequence[str] = KEY) -> dict[dt.date, int]:
    """Append the batch rows whose ``key`` is not yet in ``table``; returns the batch's rows per event date.

    ``batch`` has one row per key. A column that the table lacks is added to
    it, and one that the batch lacks is NULL.
    """
    with staged_rows(spark, batch) as (rows, dates):
        merge_staged(spark, rows, list(dates), table, key)
    return dates


def with_place(rows: DataFrame) -> DataFrame:
    """``rows``, read from Parquet files of one folder, with the ``PLACE`` of each in the files."""
    place = F.col("_metadata.row_index")
    return rows.select("*", F.col("_metadata.file_name").alias("_file"), F.floor(place / _BITS).alias("_block"),
                       (place % _BITS).cast("int").alias("_bit"))


def _at_places(placed: DataFrame, places: DataFrame, how: str) -> tuple[DataFrame, Column]:
    """``placed`` joined with ``places``, which go to every task as one bit per row, and each row's bit."""
    marked = places.groupBy("_file", "_block").agg(F.bitmap_construct_agg("_bit").alias("_marked"))
    byte = F.conv(F.hex(F.substring("_marked", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return placed.join(F.broadcast(marked), ["_file", "_block"], how), F.getbit(byte, F.col("_bit") % 8)


def rows_at(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Those of ``rows``, read from Parquet files of one folder, that stand at ``places``; they are not shuffled."""
    joined, bit = _at_places(with_place(rows), places, "inner")
    return joined.where(bit == 1).select(*rows.columns)


def without_loaded(rows: DataFrame, loaded: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The ``rows``, read from Parquet files of one folder, whose date and ``key`` are not in ``loaded``.

    Only keys are shuffled. They find the places of loaded rows in the files,
    so whole rows stay where they are.
    """
    placed, on = with_place(rows), ["measured_date", *key]
    joined, bit = _at_places(placed, placed.select(*on, *PLACE).join(loaded, on, "left_semi"), "left")
    return joined.where(F.col("_marked").isNull() | (bit == 0)).select(*rows.columns)


def merge_staged(spark: SparkSession, batch: DataFrame, dates: list[dt.date], table: str, key: Sequence[str] = KEY,
                 places: DataFrame | None = None) -> None:
    """``merge_new`` for rows that are staged already; the target is read for their ``dates`` only.

    ``places`` (date, ``key`` and ``PLACE``) names the rows that count, one per
    key, where ``batch`` holds others too.

    Before the write, rows are rebalanced on (date, bucket): adaptive
    execution merges small groups into one task, so a date gets about one file
    per bucket, and splits a group that is far larger than the rest (one busy
    device) over several tasks instead of one.
    """
    if not dates:
        return
    add_missing_columns(spark, batch, table)
    loaded, on = loaded_keys(spark, table, dates, key), ["measured_date", *key]
    if places is None:
        new = without_loaded(batch, loaded, key)
    else:
        # A small batch is sent to the loaded keys, so that they need no shuffle.
        known = loaded.join(places.select(*on), on, "left_semi")
        new = rows_at(batch, places.join(known, on, "left_anti"))
    bucket = F.pmod(F.hash("device_id"), F.lit(table_buckets(spark, table)))
    new = new.withColumn("_bucket", bucket).hint("rebalance", "measured_date", "_bucket")
    new.select(*[F.col(c) if c in batch.columns else F.lit(None).alias(c) for c in table_columns(spark, table)]).write.insertInto(table)
    spark.catalog.refreshTable(table)


def _data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names and sizes of the data files in one partition's folder."""
    fs, path = _fs(spark, folder)
    found = fs.listStatus(path) if fs.exists(path) else []
    return {f.getPath().getName(): f.getLen() for f in found if not f.getPath().getName().startswith(("_", "."))}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold these session settings for a while."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _task_per_file(spark: SparkSession, table: str, files: dict[dt.date, int], buckets: int) -> DataFrame:
    """The rows of some dates of ``table``, dealt so that each task holds what goes into one file.

    ``files`` gives each date's files per bucket. For a single one, a task
    reads all that the date has in a bucket, and no row is shuffled; only
    buckets that need several are dealt anew. To be run under ``_BY_BUCKET``.
    """
    parts = []
    for date, n in files.items():
        rows = spark.table(table).where(F.col("measured_date") == F.lit(date))
        if n > 1:
            split = F.pmod(F.xxhash64("measured_at"), F.lit(n))
            rows = rows.repartition(buckets * n, F.pmod(F.hash("device_id"), F.lit(buckets)), split)
        parts.append(rows.coalesce(1) if n == buckets == 1 else rows)
    return reduce(DataFrame.union, parts)


def compact_silver(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> list[tuple[dt.date, int, int]]:
    """Rewrite the dates of ``table`` that have more files than they need; returns (date, files before, files after).

    A date needs one file per bucket, or more where files would exceed
    ``file_bytes``. Every date is reported, rewritten or not, and rows are
    not changed. Old files stay for the storage lifecycle rule to remove. If
    the run stops midway, dates have either their old or their new files.
    Don't load while it runs: a date that got new files meanwhile is left as it is.
    """
    buckets = table_buckets(spark, table)

    def needed(size: float) -> int:
        return buckets * max(1, -int(-size // (buckets * file_bytes)))

    folders = partition_folders(spark, table)
    before = {date: _data_files(spark, folder) for date, folder in folders.items()}
    # A margin keeps a date whose files shrank a little from being rewritten again.
    chosen = {date: needed(sum(files.values())) // buckets for date, files in before.items()
              if len(files) > needed(1.5 * sum(files.values()))}
    if chosen:
        run = f"{_location(spark, table)}/{_COMPACTED}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
        staged = f"{table}_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {staged} LIKE {table} LOCATION '{run}'")
        with _settings(spark, _BY_BUCKET):
            for k in range(0, len(chosen), _DATES):
                rows = _task_per_file(spark, table, dict(list(chosen.items())[k:k + _DATES]), buckets)
                rows.select(*table_columns(spark, staged)).write.insertInto(staged)
        spark.sql(f"DROP TABLE {staged}")  # an external table: its files stay
        for date in chosen:
            if _data_files(spark, folders[date]) == before[date]:
                folder = f"{run}/measured_date={date}"
                _point_partition(spark, table, date, folder)
                fs, marker = _fs(spark, f"{folder}/{_LIVE}")
                fs.create(marker).close()
        spark.catalog.refreshTable(table)
        folders = partition_folders(spark, table)
    return [(date, len(before[date]), len(_data_files(spark, folder))) for date, folder in sorted(folders.items())]


def _location(spark: SparkSession, table: str) -> str:
    return next(r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r[0] == "Location")


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """Silver for reports: its files split freely over the cluster, and date filters prune partitions.

    Read as a catalog table, a report by device takes one task per bucket,
    however large the table is. Dates that were compacted are read from where
    they are now.
    """
    location, schema, moved = _location(spark, table), spark.table(table).schema, {}
    for date, folder in partition_folders(spark, table).items():
        if f"/{_COMPACTED}/" in folder:
            moved.setdefault(folder.rsplit("/", 1)[0], []).append(date)
    rows = read_silver_files(spark, location, schema)
    if moved:
        rows = rows.where(~F.col("measured_date").isin([d for dates in moved.values() for d in dates]))
    for run, dates in moved.items():
        rows = rows.union(read_silver_files(spark, run, schema).where(F.col("measured_date").isin(dates)))
    return rows


def read_silver_files(spark: SparkSession, location: str, schema) -> DataFrame:
    """Read Silver files written under older and newer schemas together, with ``schema``.

    ``schema`` is the newest (widest) one: files that lack a column give NULL
    for it, and an INT column read as BIGINT is widened on read. Old files
    are not rewritten.
    """
    return spark.read.schema(schema).parquet(location)
