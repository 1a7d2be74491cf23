"""Stored Gold tables, renewed after each load for the dates it touched.

The hourly, daily and fleet summaries are tables partitioned by event date.
A refresh computes the touched dates anew from Silver into a folder of its
own and then points the dates' partitions there, so readers see either the
old or the new rows of a date, and other dates are not written at all. Files
that are no longer pointed to stay for the storage lifecycle rule to remove.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.functions.clock import instant
from triphase.operators.cleaning import with_clean
from triphase.plans import gold
from triphase.session import new_run_dir
from triphase.sources.silver import partition_folders

TABLES = ("hourly", "daily", "fleet")


def summaries(silver: DataFrame) -> dict[str, DataFrame]:
    """The rows of the stored tables for these Silver readings.

    The fleet table also tells how many loads added readings of the date
    (``refreshes``) and when the last of them ran (``refreshed_at``).
    """
    daily = gold.daily_device_summary(silver)
    loads = silver.groupBy("measured_date").agg(
        F.count_distinct("_ingested_at").alias("refreshes"), F.max("_ingested_at").alias("refreshed_at"))
    return {"hourly": gold.hourly_energy(silver), "daily": daily,
            "fleet": gold.fleet_daily_rollup(daily).join(loads, "measured_date")}


def touched_dates(silver: DataFrame, loaded_at) -> list:
    """Event dates that got readings from the load stamped ``loaded_at``: calendar dates, so few."""
    rows = silver.where(F.col("_ingested_at") == instant(loaded_at)).select("measured_date").distinct()
    return sorted(r[0] for r in rows.collect())


def refresh_gold(spark: SparkSession, silver: DataFrame, database: str, loaded_at, dates: Iterable | None = None) -> list:
    """Renew the stored tables in ``database`` for the dates that the load at ``loaded_at`` touched.

    ``dates``, the event dates of the load's batch as the merge returns them,
    keep the search for touched dates to their partitions; without them all of
    Silver is searched. Creates the tables if absent. Returns the touched
    dates. Running it again gives the same tables. A table without files for
    a date (no usable readings) has no rows for it.
    """
    if dates is not None:
        silver = silver.where(F.col("measured_date").isin(list(dates)))
    dates = touched_dates(silver, loaded_at)
    if not dates:
        return dates
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    folder = new_run_dir(spark, "gold")
    for name, rows in summaries(silver.where(F.col("measured_date").isin(dates))).items():
        table, own = f"{database}.{name}", f"{folder}/{name}"
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (measured_date) LOCATION '{own}'")
        rows.hint("rebalance", "measured_date").write.partitionBy("measured_date").parquet(own)
        known = partition_folders(spark, table)
        for date in dates:
            if date in known:
                spark.sql(f"ALTER TABLE {table} PARTITION (measured_date='{date}') SET LOCATION '{own}/measured_date={date}'")
        new = " ".join(f"PARTITION (measured_date='{d}') LOCATION '{own}/measured_date={d}'" for d in dates if d not in known)
        if new:
            spark.sql(f"ALTER TABLE {table} ADD {new}")
        spark.catalog.refreshTable(table)
    return dates


# Reference SQL (DuckDB) for the fleet table after one load per delivery day, each stamped with the next midnight.
FLEET_AFTER_DAILY_LOADS_SQL = with_clean("""
SELECT measured_date,
       count(DISTINCT device_id) FILTER (WHERE threephase_active_power IS NOT NULL AND voltage_a IS NOT NULL) AS device_count,
       sum(threephase_active_power / 60000e0) FILTER (WHERE voltage_a IS NOT NULL) AS fleet_total_kwh,
       count(DISTINCT CAST(delivered_at AS DATE)) AS refreshes,
       CAST(max(CAST(delivered_at AS DATE)) + 1 AS TIMESTAMP) AS refreshed_at
FROM clean_readings GROUP BY measured_date HAVING device_count > 0""")
