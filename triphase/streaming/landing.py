"""Continuous Bronze landing with the file sink.

The stream of raw lines is written as gzip text under delivery-hour
folders. The file sink commits each micro-batch in its ``_spark_metadata``
log and the checkpoint records the source offsets, so a restart neither
loses nor repeats lines. Readers of the root see only committed files, so a
streamed root must not be mixed with batch landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triphase.sources.bronze import HOUR_PARTS, with_hour_parts

FLUSH_EVERY = "300 seconds"
FILES_PER_HOUR = 16


def stream_land_bronze(lines: DataFrame, root: str, checkpoint: str, line_col: str = "line",
                       delivered_col: str = "delivered_at", available_now: bool = False,
                       flush_every: str = FLUSH_EVERY, files_per_hour: int = FILES_PER_HOUR) -> StreamingQuery:
    """Start landing a stream of raw lines; flushes every ``flush_every`` of processing time.

    A flush adds at most ``files_per_hour`` files to each delivery hour, however many files it reads, as no more
    tasks write it; raise the number where a task would write more than a few hundred MB.
    ``available_now`` processes what is there and stops, for backfills and tests.
    """
    staged = with_hour_parts(lines, delivered_col).select(F.col(line_col).alias("value"), *HOUR_PARTS)
    staged = staged.coalesce(files_per_hour)
    writer = (staged.writeStream.format("text").partitionBy(*HOUR_PARTS)
              .option("compression", "gzip").option("checkpointLocation", checkpoint)
              .option("path", root).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=flush_every)
    return writer.start()
