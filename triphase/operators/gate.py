"""Quality gate: readings with an implausible measurement are set apart from the accepted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triphase.operators.cleaning import with_clean
from triphase.schemas import MEASUREMENTS

#: Plausible values by the first letters of a measurement's name, both ends included; all others are 0 or more.
RANGES = {
    "frequency_": (59.9, 60.1),
    "power_factor_": (0.0, 1.0),
    "temperature": (30.0, 50.0),
    "angle_a": (-2.0, 2.0),
    "angle_b": (118.0, 122.0),
    "angle_c": (238.0, 242.0),
}


def plausible_range(measurement: str) -> tuple[float, float]:
    return next((r for start, r in RANGES.items() if measurement.startswith(start)), (0.0, float("inf")))


def is_out_of_range(measurement: str) -> Column:
    """True for a number outside the measurement's range; NULL and NaN are not."""
    low, high = plausible_range(measurement)
    value = F.col(measurement)
    return F.coalesce(~F.isnan(value) & ~value.between(low, high), F.lit(False))


def write_gated(clean: DataFrame, path: str) -> None:
    """Write clean readings under ``path`` as ``gate=accepted`` and ``gate=quarantined``, each reading once.

    ``failing_columns`` names a reading's measurements that are NaN or out of
    range; it is empty for accepted readings. A missing value does not fail.
    """
    fails = [F.when(F.isnan(m) | is_out_of_range(m), F.lit(m)) for m in MEASUREMENTS]
    checked = clean.withColumn("failing_columns", F.array_compact(F.array(*fails)))
    gate = F.when(F.size("failing_columns") == 0, "accepted").otherwise("quarantined")
    checked.withColumn("gate", gate).write.partitionBy("gate").parquet(path)


def measurement_faults(readings: DataFrame) -> DataFrame:
    """Per measurement column: readings, and how many values are NULL, NaN and out of range.

    One aggregate over all columns; its single row is then turned into one row per column.
    """
    faults = [F.struct(F.lit(m).alias("column_name"), F.count(F.lit(1)).alias("readings"),
                       F.count_if(F.col(m).isNull()).alias("nulls"), F.count_if(F.isnan(m)).alias("nans"),
                       F.count_if(is_out_of_range(m)).alias("out_of_range")) for m in MEASUREMENTS]
    return readings.agg(F.array(*faults).alias("faults")).select(F.inline("faults"))


# Reference SQL (DuckDB), for tests.
def _faults_sql(m: str) -> str:
    low, high = plausible_range(m)
    outside = f"{m} < {low}" + ("" if high == float("inf") else f" OR {m} > {high}")
    return (f"SELECT '{m}' AS column_name, count(*) AS readings, count(*) FILTER (WHERE {m} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE isnan({m})) AS nans, "
            f"count(*) FILTER (WHERE NOT isnan({m}) AND ({outside})) AS out_of_range FROM clean_readings")


MEASUREMENT_FAULTS_SQL = with_clean("\nUNION ALL ".join(_faults_sql(m) for m in MEASUREMENTS))
