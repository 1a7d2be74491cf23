"""Gold summaries over Silver: hourly energy, daily device summary, fleet rollup.

Each function takes a Silver-shaped DataFrame (one row per device and
instant, with ``measured_date``) and returns an aggregate. All three are
plain grouped aggregates, so Spark computes them with a partial aggregate
before the shuffle: only one partial row per group and task crosses the
network, however many readings a device sends.

The two energy figures deliberately differ:

* hourly ``kwh`` treats the hour's mean power as lasting the whole hour
  (one 6,000 W sample gives 6 kWh);
* daily ``total_kwh`` treats each sample as lasting one sampling step
  (``sample_seconds``, 60 by default), so one 6,000 W sample gives 0.1 kWh.

NaN is a value: it makes any sum, mean or maximum it enters NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.functions.timeparse import utc_hour

POWER = "threephase_active_power"

HOURLY_COLUMNS = [POWER]
DAILY_COLUMNS = [POWER, "voltage_a", "power_factor_a"]

HOURLY_VIEW = "hourly_energy"
DAILY_VIEW = "daily_device_summary"
FLEET_VIEW = "fleet_daily_rollup"


def hourly_energy(silver: DataFrame) -> DataFrame:
    """Per device, date and UTC hour over readings with power: mean power, kWh, samples."""
    p = F.col(POWER)
    return (silver.where(p.isNotNull())
            .groupBy("device_id", "measured_date", utc_hour("measured_at").alias("hour_of_day"))
            .agg(F.avg(p).alias("avg_active_power_w"), F.count(F.lit(1)).alias("sample_count"))
            .select("device_id", "measured_date", "hour_of_day", "avg_active_power_w",
                    (F.col("avg_active_power_w") / F.lit(1000.0)).alias("kwh"), "sample_count"))


def daily_device_summary(silver: DataFrame, sample_seconds: int = 60) -> DataFrame:
    """Per device and date over readings with power and phase-A voltage.

    ``total_kwh`` counts every sample as ``sample_seconds`` long. A NULL power
    factor is skipped by its mean but the reading still counts.
    """
    p, va = F.col(POWER), F.col("voltage_a")
    divisor = F.lit(3_600_000.0 / sample_seconds)
    return (silver.where(p.isNotNull() & va.isNotNull())
            .groupBy("device_id", "measured_date")
            .agg(F.min(va).alias("min_voltage"),
                 F.avg(va).alias("avg_voltage"),
                 F.max(va).alias("max_voltage"),
                 F.max(p).alias("peak_power_w"),
                 (F.sum(p) / divisor).alias("total_kwh"),
                 F.count(F.lit(1)).alias("measurement_count"),
                 F.avg("power_factor_a").alias("avg_power_factor")))


def fleet_daily_rollup(daily: DataFrame) -> DataFrame:
    """Per date over daily summaries: devices, total kWh, mean and largest device peak.

    ``fleet_peak_power_w`` is one device's peak, not the fleet's simultaneous
    load. Daily summaries hold one row per device and date, so counting rows
    counts distinct devices without a second distinct aggregation.
    """
    return (daily.groupBy("measured_date")
            .agg(F.count(F.lit(1)).alias("device_count"),
                 F.sum("total_kwh").alias("fleet_total_kwh"),
                 F.avg("peak_power_w").alias("fleet_avg_power_w"),
                 F.max("peak_power_w").alias("fleet_peak_power_w")))


def register_gold_views(spark: SparkSession, silver: DataFrame, sample_seconds: int = 60,
                        prefix: str = "") -> list[str]:
    """Publish the three summaries as temporary views, base views first.

    Re-running replaces them. The fleet view reads the daily view by name, so
    the base views must exist before it; ``drop_gold_views`` removes them in
    the opposite order.
    """
    hourly, daily, fleet = (prefix + HOURLY_VIEW, prefix + DAILY_VIEW, prefix + FLEET_VIEW)
    hourly_energy(silver).createOrReplaceTempView(hourly)
    daily_device_summary(silver, sample_seconds).createOrReplaceTempView(daily)
    fleet_daily_rollup(spark.table(daily)).createOrReplaceTempView(fleet)
    return [hourly, daily, fleet]


def drop_gold_views(spark: SparkSession, prefix: str = "") -> None:
    """Drop the derived view before the base views it reads."""
    for name in (FLEET_VIEW, DAILY_VIEW, HOURLY_VIEW):
        spark.catalog.dropTempView(prefix + name)


def publish_gold_views(spark: SparkSession, silver_table: str, database: str = "gold",
                       sample_seconds: int = 60) -> list[str]:
    """Create or replace the three summaries as catalog views over a Silver table, base views first.

    Catalog views outlive the session that made them, so analysts can query
    them with SQL. Their hours and dates are taken from epoch seconds, as in
    the DataFrame versions, so they do not depend on the reader's session
    time zone.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    hourly, daily, fleet = (f"{database}.{HOURLY_VIEW}", f"{database}.{DAILY_VIEW}", f"{database}.{FLEET_VIEW}")
    hour = "CAST(pmod(floor(unix_seconds(measured_at) / 3600), 24) AS INT)"
    divisor = 3_600_000.0 / sample_seconds
    spark.sql(f"""
        CREATE OR REPLACE VIEW {hourly} AS
        SELECT device_id, measured_date, {hour} AS hour_of_day,
               avg({POWER}) AS avg_active_power_w, avg({POWER}) / 1000D AS kwh, count(1) AS sample_count
        FROM {silver_table} WHERE {POWER} IS NOT NULL
        GROUP BY device_id, measured_date, {hour}""")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {daily} AS
        SELECT device_id, measured_date, min(voltage_a) AS min_voltage, avg(voltage_a) AS avg_voltage,
               max(voltage_a) AS max_voltage, max({POWER}) AS peak_power_w,
               sum({POWER}) / {divisor!r}D AS total_kwh, count(1) AS measurement_count,
               avg(power_factor_a) AS avg_power_factor
        FROM {silver_table} WHERE {POWER} IS NOT NULL AND voltage_a IS NOT NULL
        GROUP BY device_id, measured_date""")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {fleet} AS
        SELECT measured_date, count(1) AS device_count, sum(total_kwh) AS fleet_total_kwh,
               avg(peak_power_w) AS fleet_avg_power_w, max(peak_power_w) AS fleet_peak_power_w
        FROM {daily} GROUP BY measured_date""")
    return [hourly, daily, fleet]


def drop_published_views(spark: SparkSession, database: str = "gold") -> None:
    """Drop the catalog views, the derived one before the base views it reads."""
    for name in (FLEET_VIEW, DAILY_VIEW, HOURLY_VIEW):
        spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")


def gold_view_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """One row per view: its name and the rows it returns."""
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(v).alias("view_name"), "row_count") for v in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB), for tests.
_HOURLY = """
SELECT device_id, measured_date, CAST(hour(measured_at) AS INTEGER) AS hour_of_day,
       avg(threephase_active_power) AS avg_active_power_w,
       avg(threephase_active_power) / 1000e0 AS kwh, count(*) AS sample_count
FROM clean_readings WHERE threephase_active_power IS NOT NULL
GROUP BY ALL"""

_DAILY = """
SELECT device_id, measured_date, min(voltage_a) AS min_voltage, avg(voltage_a) AS avg_voltage,
       max(voltage_a) AS max_voltage, max(threephase_active_power) AS peak_power_w,
       sum(threephase_active_power) / 60000e0 AS total_kwh, count(*) AS measurement_count,
       avg(power_factor_a) AS avg_power_factor
FROM clean_readings WHERE threephase_active_power IS NOT NULL AND voltage_a IS NOT NULL
GROUP BY ALL"""

_FLEET = f"""
SELECT measured_date, count(DISTINCT device_id) AS device_count, sum(total_kwh) AS fleet_total_kwh,
       avg(peak_power_w) AS fleet_avg_power_w, max(peak_power_w) AS fleet_peak_power_w
FROM ({_DAILY}) GROUP BY ALL"""

# CTEs ``hourly``, ``daily`` and ``fleet`` for queries over the summaries.
GOLD_CTES = f"hourly AS ({_HOURLY}),\ndaily AS ({_DAILY}),\nfleet AS ({_FLEET})"


def with_gold(body: str, extra_ctes: str = "") -> str:
    from triphase.operators.cleaning import with_clean
    return with_clean(body, GOLD_CTES + (f",\n{extra_ctes}" if extra_ctes else ""))


HOURLY_ENERGY_SQL = with_gold("SELECT * FROM hourly")
DAILY_DEVICE_SUMMARY_SQL = with_gold("SELECT * FROM daily")
FLEET_DAILY_ROLLUP_SQL = with_gold("SELECT * FROM fleet")
REGISTER_GOLD_VIEWS_SQL = with_gold("""
SELECT 'hourly_energy' AS view_name, count(*) AS row_count FROM hourly
UNION ALL SELECT 'daily_device_summary', count(*) FROM daily
UNION ALL SELECT 'fleet_daily_rollup', count(*) FROM fleet""")
