"""Loads of device heartbeats: raw JSON lines into a Silver table of their own.

The table is partitioned by event date, unique on (device, time) and
insert-only, like that of the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.operators.cleaning import derive_load_columns
from triphase.schemas import HEARTBEAT_DDL
from triphase.sources.bronze import existing_hour_paths, lookback_hours
from triphase.sources.silver import ensure_table, merge_new

KEY = ["device_id", "measure_datetime"]


def read_heartbeats(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Heartbeat lines landed in ``folders`` with their fixed schema; malformed lines and fields are NULL."""
    reader = spark.read.schema(HEARTBEAT_DDL).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
    return reader.option("ignoreCorruptFiles", "true").json(folders)


def first_heartbeats(raw: DataFrame) -> DataFrame:
    """One whole row per device and time: the one created first, a missing ``created_at`` counting as last."""
    order = F.struct(F.col("created_at").isNull(), "created_at")
    keyed = raw.dropna(subset=KEY).groupBy(*KEY).agg(F.min_by(F.struct(*raw.columns), order).alias("kept"))
    return keyed.select("kept.*")


def heartbeats_to_silver(spark: SparkSession, root: str, table: str, location: str, as_of,
                         lookback: int | None = 6) -> dict:
    """Insert landed heartbeats that ``table`` lacks; returns the heartbeats read per event date.

    Reads the delivery hours from ``lookback`` hours before ``as_of``, as the
    loads of readings do, or everything under ``root`` where that is None.
    Loading the same lines again adds nothing. Lines without a device or a
    time are dropped.
    """
    ensure_table(spark, table, location, f"{HEARTBEAT_DDL}, measured_date date, _ingested_at timestamp")
    folders = root if lookback is None else existing_hour_paths(spark, root, lookback_hours(as_of, lookback))
    if not folders:
        return {}
    batch = derive_load_columns(first_heartbeats(read_heartbeats(spark, folders)), as_of, "measure_datetime")
    return merge_new(spark, batch, table, KEY)


# Reference SQL (DuckDB): the keys that the table must hold, each once.
HEARTBEAT_KEYS_SQL = """
SELECT DISTINCT device_id, measure_datetime AT TIME ZONE 'UTC' AS measure_datetime,
       CAST(measure_datetime AT TIME ZONE 'UTC' AS DATE) AS measured_date FROM heartbeats"""
