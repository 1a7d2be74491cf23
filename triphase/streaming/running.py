"""Running count, sum and mean of three-phase power over a stream of readings.

A global streaming aggregate in complete mode: after each micro-batch the
one-row result covers every row seen so far. The state is one row, kept in
the checkpoint, so a restart continues the totals. Each micro-batch's row is
appended to a Parquet folder with its batch id; the latest is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

POWER = "threephase_active_power"


def running_power(readings: DataFrame) -> DataFrame:
    """The running aggregate over rows with a finite power (NULL and NaN skipped)."""
    p = F.col(POWER)
    return (readings.where(p.isNotNull() & ~F.isnan(p))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(p).alias("total_power_w"))
            .withColumn("mean_power_w",
                        F.when(F.col("readings") > 0, F.col("total_power_w") / F.col("readings"))))


def start_running_power(readings_stream: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Start the stream; every micro-batch appends its running row, tagged ``batch_id``, to ``out``."""
    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)

    writer = (running_power(readings_stream).writeStream.outputMode("complete")
              .foreachBatch(save).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def latest_running_power(spark: SparkSession, out: str) -> DataFrame:
    """The running row of the latest micro-batch written to ``out`` (zero readings if none ran)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([(0, None, None)],
                                     "readings bigint, total_power_w double, mean_power_w double")
    saved = spark.read.parquet(out)
    return (saved.orderBy(F.desc("batch_id")).limit(1)
            .select("readings", "total_power_w", "mean_power_w"))


# Reference SQL (DuckDB) over ``meter_readings``, for tests: the final running row.
STREAM_RUNNING_POWER_SQL = """
SELECT count(*) AS readings, sum(threephase_active_power) AS total_power_w,
       CASE WHEN count(*) > 0 THEN sum(threephase_active_power) / count(*) END AS mean_power_w
FROM meter_readings WHERE threephase_active_power IS NOT NULL AND NOT isnan(threephase_active_power)"""
