"""Gap repair: readings that were delivered but never reached Silver are found and inserted.

The repair is not told which runs were missed. It compares everything
delivered with Silver and leaves the readings that are there as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triphase.functions.clock import instant
from triphase.functions.timeparse import hour_start
from triphase.operators.cleaning import DELIVERY_ORDER, valid_readings, with_clean
from triphase.plans.load import merge_readings
from triphase.schemas import KEY


def repair_gaps(spark: SparkSession, raw: DataFrame, table: str, as_of) -> DataFrame:
    """Insert the readings of ``raw`` that ``table`` lacks, stamped ``as_of``, and report them per delivery hour.

    ``as_of`` must differ from the time of every earlier load: the stamp is
    what tells repaired readings from the others, now and later.
    """
    dates = merge_readings(spark, raw, table, as_of)
    return repaired_hours(raw, spark.table(table).where(F.col("measured_date").isin(list(dates))), as_of)


def repaired_hours(raw: DataFrame, silver: DataFrame, as_of, order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """Delivery hours with readings that the repair at ``as_of`` added to Silver.

    Per hour: ``valid_keys`` delivered, ``missing_keys`` that Silver lacked,
    and ``added_keys``, those whose first delivery lies in this hour.
    """
    per_hour = (valid_readings(raw, ["delivered_at", *order])
                .groupBy(*KEY, hour_start("delivered_at").alias("hour_start")).agg(F.min(F.struct(*order)).alias("first")))
    added = silver.where(F.col("_ingested_at") == instant(as_of)).select(*KEY, F.lit(1).alias("missing"))
    first = F.col("first") == F.min("first").over(Window.partitionBy(*KEY))  # a key has a row per hour
    return (per_hour.withColumn("is_first", first).join(added, KEY, "left").groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("valid_keys"), F.count("missing").alias("missing_keys"),
                 F.count(F.when(F.col("is_first"), F.col("missing"))).alias("added_keys"))
            .where("missing_keys > 0"))


# Reference SQL (DuckDB) for a repair after all deliveries of 2024-03-06 were missed.
REPAIR_AFTER_MISSED_DAY_SQL = with_clean("""
SELECT hour_start, count(DISTINCT (device_id, measured_at)) AS valid_keys,
       count(DISTINCT (device_id, measured_at)) FILTER (WHERE missing) AS missing_keys,
       count(DISTINCT (device_id, measured_at)) FILTER (WHERE missing AND rn = 1) AS added_keys
FROM (SELECT device_id, measured_at, date_trunc('hour', delivered_at) AS hour_start,
             bool_and(CAST(delivered_at AS DATE) = DATE '2024-03-06') OVER (PARTITION BY device_id, measured_at) AS missing,
             row_number() OVER (PARTITION BY device_id, measured_at ORDER BY object_key, line_no) AS rn
      FROM valid_readings)
GROUP BY hour_start HAVING missing_keys > 0""")
