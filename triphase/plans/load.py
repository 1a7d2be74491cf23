"""Loads from Bronze into Silver: the scheduled run and the backfill.

A run reads the existing delivery-hour folders of its window with the fixed
schema, drops rows without a key or with a time that does not parse, keeps
the first delivered copy of each (device, instant), stamps the event date
and the run time, and inserts the keys Silver does not hold yet. An empty
window succeeds and leaves the table as it is.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triphase.functions.timeparse import utc_date
from triphase.operators.cleaning import (
    DELIVERY_ORDER, PAYLOAD_FIELDS, clean_readings, derive_load_columns, first_per_key, keyed_readings)
from triphase.sources import bronze
from triphase.sources.silver import PLACE, ensure_silver_table, merge_staged, staged, staged_rows, with_place

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    hours_read: int
    rows_read: int
    rows_kept: int
    dates_touched: int


def clean_bronze(raw: DataFrame, as_of) -> DataFrame:
    """Raw Bronze rows (with their file order) to Silver rows stamped with ``as_of``."""
    clean = clean_readings(raw, PAYLOAD_FIELDS, order=bronze.FILE_ORDER)
    return derive_load_columns(clean.drop("measured_date"), as_of)


@contextmanager
def staged_readings(spark: SparkSession, raw: DataFrame, as_of, columns: Sequence[str] = PAYLOAD_FIELDS,
                    order: Sequence[str] = DELIVERY_ORDER) -> Iterator[tuple[DataFrame, DataFrame, dict[dt.date, int]]]:
    """Keep raw readings, parsed and stamped with ``as_of``, in the shared folder for the time of a load.

    Gives all rows, the places of the clean ones (those that ``clean_readings``
    would return) and their number per event date. Keys and places are
    shuffled to find the first copies, whole rows are not.
    """
    parsed = keyed_readings(raw, list(dict.fromkeys([*columns, *order])))
    with staged(spark, derive_load_columns(parsed, as_of)) as rows:
        first = first_per_key(with_place(rows), PLACE, order)
        with staged_rows(spark, first.withColumn("measured_date", utc_date("measured_at"))) as (places, dates):
            yield rows.drop(*[c for c in order if c not in columns]), places, dates


def merge_readings(spark: SparkSession, raw: DataFrame, table: str, as_of, columns: Sequence[str] = PAYLOAD_FIELDS,
                   order: Sequence[str] = DELIVERY_ORDER) -> dict[dt.date, int]:
    """Clean raw readings and append those that ``table`` lacks; returns the clean readings per event date."""
    with staged_readings(spark, raw, as_of, columns, order) as (rows, places, dates):
        merge_staged(spark, rows, list(dates), table, places=places)
    return dates


def quarantine_rejects(raw: DataFrame, path: str) -> None:
    """Append the rows a load drops (no device, no or bad time, later copies), with their class."""
    from triphase.operators.quality import classify_readings, write_quarantine
    write_quarantine(classify_readings(raw, bronze.FILE_ORDER), path)


def load_raw(spark: SparkSession, raw: DataFrame, hours: int, table: str, as_of,
             quarantine: str | None = None) -> LoadResult:
    """Clean raw Bronze rows and merge them into Silver, counting rows read and kept on the way.

    With ``quarantine``, the rows cleaning drops are also appended there,
    partitioned by why they were dropped.
    """
    if quarantine:
        quarantine_rejects(raw, quarantine)
    read = Observation("bronze_rows")
    counted = raw.observe(read, F.count(F.lit(1)).alias("rows"))
    dates = merge_readings(spark, counted, table, as_of, order=bronze.FILE_ORDER)
    # Where nothing is kept, Spark may have skipped the observed step.
    return LoadResult(hours, read.get["rows"] if dates else raw.count(), sum(dates.values()), len(dates))


def load_paths(spark: SparkSession, paths: list[str], root: str, table: str, location: str,
               as_of, quarantine: str | None = None) -> LoadResult:
    """Load the given hour folders into Silver (created first if absent)."""
    ensure_silver_table(spark, table, location)
    if not paths:
        log.info("no delivery-hour folders to read; Silver left as it is")
        return LoadResult(0, 0, 0, 0)
    result = load_raw(spark, bronze.read_bronze(spark, paths, root), len(paths), table, as_of, quarantine)
    log.info("read %d rows from %d hour folders; %d rows after cleaning and dedup; %d dates touched",
             result.rows_read, result.hours_read, result.rows_kept, result.dates_touched)
    return result


def bronze_to_silver(spark: SparkSession, bronze_root: str, table: str, location: str, as_of,
                     lookback_hours: int = 6, quarantine: str | None = None) -> LoadResult:
    """The scheduled load: the lookback window of delivery hours ending an hour after ``as_of``."""
    hours = bronze.lookback_hours(as_of, lookback_hours)
    paths = bronze.existing_hour_paths(spark, bronze_root, hours)
    return load_paths(spark, paths, bronze_root, table, location, as_of, quarantine)


def silver_backfill(spark: SparkSession, bronze_root: str, table: str, location: str, as_of,
                    from_hour=None, to_hour=None, quarantine: str | None = None) -> LoadResult:
    """Load every existing delivery hour in [from_hour, to_hour] (default all) into Silver.

    Only keys Silver does not hold are added, so rerunning adds nothing.
    """
    ensure_silver_table(spark, table, location)
    hours = len(bronze.all_hour_paths(spark, bronze_root, from_hour, to_hour))
    if not hours:
        log.info("no delivery-hour folders in the range; Silver left as it is")
        return LoadResult(0, 0, 0, 0)
    raw = bronze.read_bronze_hours(spark, bronze_root, from_hour, to_hour)
    result = load_raw(spark, raw, hours, table, as_of, quarantine)
    log.info("backfill read %d rows from %d hour folders; %d rows after cleaning and dedup",
             result.rows_read, result.hours_read, result.rows_kept)
    return result
