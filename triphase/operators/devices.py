"""Device-level views: registry joins, status, group rollups, heartbeats.

The registry and the configs hold one row per device, so they are
dimensions. Joins to them are left to Spark's planner, which broadcasts a
side only when its measured size is under the broadcast threshold and
otherwise shuffles both sides; per-device aggregates are computed before the
join, so the fact side is already small when it meets the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triphase.functions.timeparse import utc_date
from triphase.plans.gold import POWER
from triphase.schemas import DEVICE_DEFAULTS, DEVICE_REGISTRY_DDL, DEVICE_TITLE_PREFIX

# Unicode white space at either end of a text.
SURROUNDING_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def normalise_name(c) -> Column:
    """Trim Unicode white space and lower-case; blank text becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.lower(F.regexp_replace(col, SURROUNDING_SPACE, ""))
    return F.when(trimmed != "", trimmed)


def conform_devices(configs: DataFrame, company_id: int = 1) -> DataFrame:
    """Widen device configurations to full registry rows (72 columns, registry order).

    The id, serial, product and MAC address come from the configuration, the
    title is "Medidor <id>", the company is ``company_id``, declared defaults
    fill their columns and every other column is NULL. One narrow projection:
    no shuffle.
    """
    registry = T.StructType.fromDDL(DEVICE_REGISTRY_DDL)
    given = {
        "id": F.col("device_id"),
        "serial": F.col("serial"),
        "title": F.concat(F.lit(DEVICE_TITLE_PREFIX), F.col("device_id").cast("string")),
        "product_id": F.col("product_id"),
        "company_id": F.lit(company_id),
        "mac_address": F.col("mac_address"),
    }
    cols = []
    for f in registry.fields:
        value = given.get(f.name)
        if value is None:
            value = F.lit(DEVICE_DEFAULTS.get(f.name))
        cols.append(value.cast(f.dataType).alias(f.name))
    return configs.select(*cols)


def device_status(keys: DataFrame, heartbeats: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per registered device: last reading, last heartbeat, and that heartbeat's firmware and boot time.

    Among several heartbeats at the latest time, the one with the greatest
    firmware text, then the greatest boot time, wins (NULL lowest): the max
    of a struct ordered that way, so no window and no join back.
    """
    last_reading = keys.groupBy("device_id").agg(F.max("measured_at").alias("last_reading"))
    latest = (heartbeats.groupBy("device_id")
              .agg(F.max(F.struct("measure_datetime", "firmware_app_ver", "bringup_at")).alias("hb"))
              .select("device_id", F.col("hb.measure_datetime").alias("last_heartbeat"),
                      F.col("hb.firmware_app_ver").alias("firmware_app_ver"),
                      F.col("hb.bringup_at").alias("bringup_at")))
    reg = devices.select(F.col("id"))
    return (reg.join(last_reading, reg["id"] == last_reading["device_id"], "left").drop("device_id")
            .join(latest, F.col("id") == latest["device_id"], "left")
            .select("id", "last_reading", "last_heartbeat", "firmware_app_ver", "bringup_at"))


def device_uptime(heartbeats: DataFrame) -> DataFrame:
    """Whole seconds from boot (``bringup_at``, epoch seconds) to each heartbeat; NULL if negative."""
    micros = F.unix_micros("measure_datetime") - F.col("bringup_at") * F.lit(1_000_000)
    uptime = F.when(micros >= 0, F.floor(micros / F.lit(1_000_000)).cast("bigint"))
    return heartbeats.select("device_id", "measure_datetime", "bringup_at", uptime.alias("uptime_seconds"))


def heartbeat_completeness(heartbeats: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Per device and UTC day: heartbeat slots between the first and last heartbeat, and slots filled.

    Devices sync on a fixed grid (300 s by default). Each heartbeat falls in
    the slot of its time truncated to the step; repeated heartbeats fill one
    slot once. ``expected`` counts slots from the first to the last, both
    included. One grouped aggregate with a map-side partial.
    """
    step = F.lit(step_seconds * 1_000_000)
    slot = F.timestamp_micros(F.floor(F.unix_micros("measure_datetime") / step) * step)
    per = (heartbeats.select("device_id", utc_date("measure_datetime").alias("heartbeat_date"), slot.alias("slot"))
           .groupBy("device_id", "heartbeat_date")
           .agg(F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"),
                F.count_distinct("slot").alias("received")))
    expected = ((F.unix_seconds("last_slot") - F.unix_seconds("first_slot")) / step_seconds).cast("bigint") + 1
    return per.select("device_id", "heartbeat_date", "first_slot", "last_slot", expected.alias("expected"),
                      "received", (F.col("received") / expected).alias("completeness"))


def group_daily_rollup(silver: DataFrame, devices: DataFrame, sample_seconds: int = 60) -> DataFrame:
    """Daily energy and reporting devices per registry group.

    Group names are compared without case and surrounding white space, so
    'Setor 3', ' setor 3 ' and 'SETOR 3' are one group; unregistered devices
    and blank groups fall in the NULL group. Energy is aggregated per device
    and day first, so the registry join sees one row per device-day.
    """
    p, va = F.col(POWER), F.col("voltage_a")
    daily = (silver.where(p.isNotNull() & va.isNotNull())
             .groupBy("device_id", "measured_date")
             .agg((F.sum(p) / F.lit(3_600_000.0 / sample_seconds)).alias("total_kwh")))
    groups = devices.select(F.col("id").alias("device_id"), normalise_name("group").alias("group_name"))
    return (daily.join(groups, "device_id", "left")
            .groupBy("group_name", "measured_date")
            .agg(F.count(F.lit(1)).alias("devices"), F.sum("total_kwh").alias("total_kwh")))


# ---- reference SQL (DuckDB), for tests ------------------------------------
def _clean(body):
    from triphase.operators.cleaning import with_clean
    return with_clean(body)


DEVICE_STATUS_SQL = _clean("""
SELECT d.id, r.last_reading, h.last_heartbeat, h.firmware_app_ver, h.bringup_at
FROM meter_devices d
LEFT JOIN (SELECT device_id, max(measured_at) AS last_reading FROM clean_readings GROUP BY ALL) r
  ON d.id = r.device_id
LEFT JOIN (SELECT device_id, measure_datetime AT TIME ZONE 'UTC' AS last_heartbeat, firmware_app_ver, bringup_at
           FROM heartbeats
           QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY measure_datetime DESC,
                                      firmware_app_ver DESC NULLS LAST, bringup_at DESC NULLS LAST) = 1) h
  ON d.id = h.device_id""")

DEVICE_UPTIME_SQL = """
SELECT device_id, measure_datetime AT TIME ZONE 'UTC' AS measure_datetime, bringup_at,
       CASE WHEN epoch_us(measure_datetime) - bringup_at * 1000000 >= 0
            THEN CAST(floor((epoch_us(measure_datetime) - bringup_at * 1000000) / 1000000) AS BIGINT) END
         AS uptime_seconds
FROM heartbeats"""

GROUP_DAILY_ROLLUP_SQL = _clean("""
SELECT g.group_name, d.measured_date, count(*) AS devices, sum(d.total_kwh) AS total_kwh
FROM (SELECT device_id, measured_date, sum(threephase_active_power) / 60000e0 AS total_kwh
      FROM clean_readings WHERE threephase_active_power IS NOT NULL AND voltage_a IS NOT NULL GROUP BY ALL) d
LEFT JOIN (SELECT id, nullif(lower(regexp_replace("group", '^\\s+|\\s+$', '', 'g')), '') AS group_name
           FROM meter_devices) g ON d.device_id = g.id
GROUP BY ALL""")


HEARTBEAT_COMPLETENESS_SQL = """
SELECT device_id, heartbeat_date, first_slot, last_slot, expected, received, received / expected AS completeness
FROM (SELECT device_id, CAST(t AS DATE) AS heartbeat_date, min(slot) AS first_slot, max(slot) AS last_slot,
             CAST((epoch(max(slot)) - epoch(min(slot))) / 300 AS BIGINT) + 1 AS expected,
             count(DISTINCT slot) AS received
      FROM (SELECT device_id, measure_datetime AT TIME ZONE 'UTC' AS t,
                   make_timestamp(CAST(floor(epoch_us(measure_datetime) / 300000000) * 300000000 AS BIGINT)) AS slot
            FROM heartbeats)
      GROUP BY ALL)"""
