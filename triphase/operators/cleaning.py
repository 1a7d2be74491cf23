"""From raw readings to clean readings.

A raw reading is *valid* when it has a device id and a time that parses as
ISO-8601. Clean readings keep one valid reading per (device_id, instant): the
first one delivered, by ``object_key`` then ``line_no`` (the delivery file
and the line within it). Different spellings of one instant are one key.

The survivor is chosen with ``min_by`` inside a grouped aggregate rather than
with a window: the aggregate combines copies map-side before the shuffle, so
a key that is resent many times never sends all of its copies to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triphase.functions.clock import instant
from triphase.functions.timeparse import parse_instant, utc_date
from triphase.schemas import KEY, READING_FIELDS

DELIVERY_ORDER = ["object_key", "line_no"]
PAYLOAD_FIELDS = [c for c in READING_FIELDS if c not in KEY]


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Rows that have both a device id and a time text (not yet parsed)."""
    return raw.where(F.col("device_id").isNotNull() & F.col("measured_at").isNotNull())


def parse_event_time(raw: DataFrame, keep: Sequence[str] = ("object_key", "line_no")) -> DataFrame:
    """Keyed rows whose time parses, with the text kept as ``measured_at_text``.

    Repeats are kept; rows whose time does not parse are dropped.
    """
    # Exploding the parsed time as a one-element array without NULLs drops the
    # rows that do not parse with no filter for Spark to push below the parse,
    # so each text is parsed once.
    return drop_null_keys(raw).select(
        *keep, "device_id",
        F.col("measured_at").alias("measured_at_text"),
        F.explode(F.array_compact(F.array(parse_instant("measured_at")))).alias("measured_at"))


def valid_readings(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Valid raw rows: ``device_id``, the parsed ``measured_at`` and ``columns``."""
    extra = [c for c in columns if c not in KEY]
    return (raw.select("device_id", parse_instant("measured_at").alias("measured_at"), *extra)
            .where(F.col("device_id").isNotNull() & F.col("measured_at").isNotNull()))


def keyed_readings(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Raw rows with a device id: ``device_id``, the parsed ``measured_at`` and ``columns``.

    ``measured_at`` is NULL where the text does not parse.
    """
    extra = [c for c in columns if c not in KEY]
    return (raw.select("device_id", parse_instant("measured_at").alias("measured_at"), *extra)
            .where(F.col("device_id").isNotNull()))


def first_per_key(valid: DataFrame, payload: Sequence[str], order: Sequence[str] = DELIVERY_ORDER,
                  copies: bool = False, last: Sequence[str] = ()) -> DataFrame:
    """One row per key: ``payload`` of the first row by ``order``.

    ``copies`` adds the number of rows of the key; ``last`` adds, as
    ``last_<name>``, those columns of the last row by ``order``. Rows whose
    time is NULL fall into one group per device, which is dropped after the
    aggregate; dropping them there, and not before, keeps the time parse to
    one evaluation per row (a filter before it would be pushed below the
    projection and parse the text a second time).
    """
    payload = [c for c in payload if c not in KEY]
    ordering = F.struct(*order)
    aggs: list[Column] = [F.count("measured_at").alias("_timed")]
    if payload:
        aggs.append(F.min_by(F.struct(*payload), ordering).alias("_first"))
    if last:
        aggs.append(F.max_by(F.struct(*last), ordering).alias("_last"))
    if copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    grouped = valid.groupBy(*KEY).agg(*aggs).where(F.col("_timed") > 0)
    out = [*KEY] + [F.col(f"_first.{c}").alias(c) for c in payload]
    out += [F.col(f"_last.{c}").alias(f"last_{c}") for c in last]
    if copies:
        out.append("copies")
    return grouped.select(*out)


def clean_readings(raw: DataFrame, columns: Sequence[str] = PAYLOAD_FIELDS,
                   order: Sequence[str] = DELIVERY_ORDER, copies: bool = False) -> DataFrame:
    """Clean readings: ``device_id``, ``measured_at``, ``measured_date`` and ``columns``.

    Ask only for the columns a report needs: they are the only ones read
    from storage and moved through the deduplicating shuffle.
    """
    columns = [c for c in columns if c not in KEY]
    needed = list(dict.fromkeys([*columns, *order]))
    kept = first_per_key(keyed_readings(raw, needed), columns, order, copies=copies)
    tail = ["copies"] if copies else []
    return kept.select(*KEY, utc_date("measured_at").alias("measured_date"), *columns, *tail)


def derive_load_columns(clean: DataFrame, as_of, time_column: str = "measured_at") -> DataFrame:
    """Add ``measured_date`` (UTC event date) and ``_ingested_at`` (the run time)."""
    return clean.withColumns({
        "measured_date": utc_date(time_column),
        "_ingested_at": instant(as_of),
    })


# Reference SQL (DuckDB) for raw, valid and clean readings, as common table
# expressions over a view ``meter_readings``; tests check the Spark plans
# against queries built on them with ``with_clean``.
READINGS_SQL = r"""
raw_readings AS (
  SELECT * EXCLUDE (measured_at, delivered_at), measured_at AS measured_at_text,
         delivered_at AT TIME ZONE 'UTC' AS delivered_at,
         CASE WHEN regexp_full_match(measured_at,
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(measured_at, '(Z|[+-]\d{2}:\d{2})$') THEN measured_at
                                 ELSE measured_at || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
         END AS measured_at
  FROM meter_readings
),
valid_readings AS (
  SELECT * FROM raw_readings WHERE device_id IS NOT NULL AND measured_at IS NOT NULL
),
clean_readings AS (
  SELECT * EXCLUDE (rn), CAST(measured_at AS DATE) AS measured_date
  FROM (SELECT *, row_number() OVER (PARTITION BY device_id, measured_at ORDER BY object_key, line_no) AS rn
        FROM valid_readings)
  WHERE rn = 1
)"""


def with_clean(body: str, extra_ctes: str = "") -> str:
    """A reference query over the raw, valid and clean reading expressions (and ``extra_ctes``)."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {READINGS_SQL}{more}\n{body}"


DROP_NULL_KEYS_SQL = with_clean("""
SELECT device_id, measured_at_text AS measured_at, object_key, line_no
FROM raw_readings WHERE device_id IS NOT NULL AND measured_at_text IS NOT NULL""")

PARSE_EVENT_TIME_SQL = with_clean("""
SELECT object_key, line_no, device_id, measured_at_text, measured_at FROM valid_readings""")

DERIVE_LOAD_COLUMNS_SQL = with_clean("""
SELECT device_id, measured_at, measured_date, TIMESTAMP '2024-03-10 12:30:00' AS _ingested_at
FROM clean_readings""")
