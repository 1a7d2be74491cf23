"""triphase: three-phase meter analytics on Spark.

Raw meter readings land as JSON lines (Bronze), are cleaned and deduplicated
into a date-partitioned Parquet table keyed on (device_id, measured_at)
(Silver), and are summarised into hourly, daily and fleet reports (Gold).
Every step is a DataFrame -> DataFrame function; I/O sits at the edges and
the clock is always passed in as an ``as_of`` argument.
"""

__all__ = ["schemas", "session", "jobs"]
