"""Voltage percentiles for any range of dates, from small summaries stored per device and day.

A day's voltages are kept as a quantile sketch, whose size is bounded however
many readings the day has. Sketches of several days merge into one, so a
range is answered without reading Silver again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.functions.clock import date_lit

#: Sketch size: ranks are off by less than half a percent of the readings.
ACCURACY = 800


def store_daily_summaries(silver: DataFrame, path: str, column: str = "voltage_a") -> None:
    """Append a summary per device and date of ``silver`` under ``path``; NULL and NaN don't count.

    Give each date once, with all of its readings.
    """
    value = F.nanvl(F.col(column), F.lit(None))
    (silver.where(value.isNotNull()).groupBy("measured_date", "device_id")
     .agg(F.count("*").alias("readings"), F.kll_sketch_agg_double(column, ACCURACY).alias("sketch"))
     .write.mode("append").partitionBy("measured_date").parquet(path))


def voltage_percentiles(spark: SparkSession, path: str, from_date, to_date) -> DataFrame:
    """``readings`` and approximate ``p05``, ``p50`` and ``p95`` per device over the dates, both included."""
    stored = spark.read.schema("device_id long, readings long, sketch binary, measured_date date").parquet(path)
    merged = stored.where(F.col("measured_date").between(date_lit(from_date), date_lit(to_date))).groupBy("device_id").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", ACCURACY).alias("sketch"))
    return merged.select("device_id", "readings", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name)
        for name, share in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))])
