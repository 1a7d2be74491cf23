"""Reports along the time line: outages, gaps in power, faults that devices share, and device states as of a reading.

Each device's readings are split by day, and what one day owes to others (the
next reading, the latest heartbeat) comes from a small table of one row per
device and day. So a busy device is worked on by as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triphase.functions.timeparse import utc_date
from triphase.operators.cleaning import with_clean

POWER = "threephase_active_power"
_DAY = 86_400
_SHARED_SLICE = 300  # seconds of the fleet's time line that one task looks at


def _micros(time) -> Column:
    return F.unix_micros(time)


def with_next(readings: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add ``next``, a struct of ``measured_at`` and ``columns`` of the device's following reading; NULL for its last."""
    day, following = ["device_id", "measured_date"], F.struct("measured_at", *columns)
    firsts = readings.groupBy(*day).agg(F.min_by(following, "measured_at").alias("first")).select(
        *day, F.lead("first").over(Window.partitionBy("device_id").orderBy("measured_date")).alias("later"))
    within = F.lead(following).over(Window.partitionBy(*day).orderBy("measured_at"))
    return (readings.withColumn("next", within).join(firsts, day)
            .withColumn("next", F.coalesce("next", "later")).drop("later"))


def latest_before(rows: DataFrame, states: DataFrame, by: Sequence[str], time: str, slice_seconds: int = _DAY,
                  inclusive: bool = True) -> DataFrame:
    """Add to each row the latest ``state`` of the same ``by`` at or before its ``time`` (before it, if not ``inclusive``).

    ``states`` has ``by``, ``time`` and ``state``, once per time. The time line
    is cut into slices of ``slice_seconds``; a slice without an earlier state
    of its own takes the last one of the slices before.
    """
    part = [*by, "_slice"]
    place = F.floor(_micros(F.col(time)) / (slice_seconds * 1_000_000)).alias("_slice")
    state_type = states.schema["state"].dataType
    row_type = rows.select(F.struct(*rows.columns).alias("row")).schema["row"].dataType
    both = rows.select(*by, time, place, F.lit(1).alias("_order"), F.struct(*rows.columns).alias("_row"),
                       F.lit(None).cast(state_type).alias("state")).union(
        states.select(*by, time, place, F.lit(0 if inclusive else 2), F.lit(None).cast(row_type), "state"))
    carried = both.groupBy(*part).agg(F.max_by("state", F.when(F.col("_order") != 1, F.col(time))).alias("last")).select(
        *part, F.last("last", ignorenulls=True).over(
            Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    own = F.last("state", ignorenulls=True).over(Window.partitionBy(*part).orderBy(time, "_order")
                                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("state", own).where(F.col("_row").isNotNull()).join(carried, part)
            .select("_row.*", F.coalesce("state", "carried").alias("state")))


def outage_episodes(clean: DataFrame, heartbeats: DataFrame, outage_seconds: float = 300) -> DataFrame:
    """Spans of more than ``outage_seconds`` between two readings of a device, and its heartbeats meanwhile.

    Returns ``device_id``, ``last_reading``, ``first_back``, ``outage_s`` and
    ``heartbeats``, the distinct times strictly between the two readings.
    Outages that go on over midnight are one.
    """
    seconds = (_micros("next.measured_at") - _micros("measured_at")) / 1_000_000
    outages = with_next(clean).select("device_id", F.col("measured_at").alias("last_reading"),
                                      F.col("next.measured_at").alias("first_back"), seconds.alias("outage_s"))
    outages = outages.where(F.col("outage_s") > outage_seconds)
    beats = heartbeats.select("device_id", F.col("measure_datetime").alias("at")).dropna().distinct()
    states = outages.select("device_id", F.col("last_reading").alias("at"), F.struct("last_reading", "first_back").alias("state"))
    inside = (latest_before(beats, states, ["device_id"], "at", inclusive=False)
              .where(F.col("at") < F.col("state.first_back"))
              .groupBy("device_id", F.col("state.last_reading").alias("last_reading")).agg(F.count("*").alias("heartbeats")))
    return outages.join(inside, ["device_id", "last_reading"], "left").select(
        "device_id", "last_reading", "first_back", "outage_s", F.coalesce("heartbeats", F.lit(0)).alias("heartbeats"))


def reading_device_state(clean: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Each reading's power with the firmware and boot time of its device's latest heartbeat up to then.

    Of several heartbeats at one time, the one with the greatest firmware
    text counts, then the one with the latest boot, NULL being least.
    """
    states = heartbeats.dropna(subset=["device_id", "measure_datetime"]).groupBy(
        "device_id", F.col("measure_datetime").alias("measured_at")).agg(
        F.max(F.struct("firmware_app_ver", "bringup_at")).alias("best"))
    states = states.select("device_id", "measured_at", F.struct(F.col("measured_at").alias("heartbeat_at"), "best.*").alias("state"))
    rows = clean.select("device_id", "measured_at", POWER)
    return latest_before(rows, states, ["device_id"], "measured_at").select("device_id", "measured_at", POWER, "state.*")


def gap_filled_energy(clean: DataFrame, max_gap_seconds: float = 900) -> DataFrame:
    """Energy per device and UTC date with power running straight between readings up to ``max_gap_seconds`` apart.

    ``covered_s`` are the seconds of the date inside such spans; longer gaps
    hold no energy. NULL, NaN and infinite powers are no readings here.
    """
    power = F.col(POWER)
    usable = clean.where(power.isNotNull() & ~F.isnan(power) & (F.abs(power) != float("inf")))
    spans = with_next(usable, [POWER]).select(
        "device_id", "measured_date", _micros("measured_at").alias("a"), _micros("next.measured_at").alias("b"),
        power.alias("p"), F.col(f"next.{POWER}").alias("q"), utc_date("next.measured_at").alias("last_date"))
    spans = spans.where(F.col("b") - F.col("a") <= max_gap_seconds * 1_000_000)
    dates = spans.withColumn("measured_date", F.explode(F.sequence("measured_date", "last_date")))
    midnight = _micros(F.col("measured_date").cast("timestamp"))
    start, end = F.greatest("a", midnight), F.least("b", midnight + _DAY * 1_000_000)
    at = lambda t: F.col("p") + (F.col("q") - F.col("p")) * ((t - F.col("a")) / (F.col("b") - F.col("a")))
    seconds = (end - start) / 1_000_000
    return (dates.select("device_id", "measured_date", ((at(start) + at(end)) / 2 * seconds / 3_600_000).alias("kwh"),
                         seconds.alias("covered_s"))
            .groupBy("device_id", "measured_date").agg(F.sum("kwh").alias("kwh"), F.sum("covered_s").alias("covered_s"))
            .where("covered_s > 0"))


def _out_of_band(clean: DataFrame, configs: DataFrame, longest_seconds: float) -> DataFrame:
    """Spans in which a device is out of its voltage band: ``device_id``, ``at`` and ``until``."""
    band = configs.select("device_id", *[F.round(F.col("nominal_voltage") * (1 + sign * F.col("voltage_variation")), 2).alias(name)
                                         for name, sign in (("low", -1), ("high", 1))])
    phases = [F.nanvl(f"voltage_{p}", F.lit(None)) for p in "abc"]
    following = with_next(clean).join(band, "device_id").where(
        (F.least(*phases) < F.col("low")) | (F.greatest(*phases) > F.col("high")))
    latest = F.timestamp_micros(_micros("measured_at") + int(longest_seconds * 1_000_000))
    return following.select("device_id", F.col("measured_at").alias("at"), F.least("next.measured_at", latest).alias("until"))


def voltage_fault_episodes(clean: DataFrame, configs: DataFrame, longest_seconds: float = 120) -> DataFrame:
    """Unbroken stretches in which at least one device is out of its voltage band, and how many are out together.

    An out reading holds until the device's next reading, but no longer than
    ``longest_seconds``. Returns ``started_at``, ``ended_at``, ``devices`` (out
    at some time), ``peak_devices`` (out at one moment) and ``peak_at``, the
    earliest such moment. Many devices point to the grid, one to itself.
    """
    spans = _out_of_band(clean, configs, longest_seconds)
    # How many devices are out from each instant on: changes per instant, summed up along the time line.
    changes = spans.select(F.explode(F.array(F.struct("at", F.lit(1).alias("change")),
                                             F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("x"))
    place = F.floor(_micros("at") / (_SHARED_SLICE * 1_000_000))
    changes = changes.select("x.*").groupBy("at").agg(F.sum("change").alias("change")).withColumn("slice", place)
    # One row per slice of five minutes: a window over all of them grows with time only.
    earlier = changes.groupBy("slice").agg(F.sum("change").alias("n")).select(
        "slice", (F.sum("n").over(Window.orderBy("slice")) - F.col("n")).alias("earlier"))
    running = F.sum("change").over(Window.partitionBy("slice").orderBy("at"))
    out = changes.withColumn("running", running).join(earlier, "slice").select(
        F.lit(0).alias("fleet"), "at", "change", (F.col("running") + F.col("earlier")).alias("out"))
    starts = out.where((F.col("out") > 0) & (F.col("out") == F.col("change"))).select(
        "fleet", "at", F.struct(F.col("at").alias("started_at")).alias("state"))

    def in_episodes(rows: DataFrame) -> DataFrame:
        return latest_before(rows, starts, ["fleet"], "at", _SHARED_SLICE).groupBy("state.started_at")

    peaks = in_episodes(out.where("out > 0")).agg(
        F.max("out").alias("peak_devices"), F.min_by("at", F.struct(-F.col("out"), "at")).alias("peak_at"))
    devices = in_episodes(spans.withColumn("fleet", F.lit(0))).agg(
        F.max("until").alias("ended_at"), F.count_distinct("device_id").alias("devices"))
    return devices.join(peaks, "started_at").select("started_at", "ended_at", "devices", "peak_devices", "peak_at")


# Reference SQL (DuckDB) for the reports with their default parameters.
OUTAGE_EPISODES_SQL = with_clean("""
SELECT device_id, last_reading, first_back, epoch_us(first_back - last_reading) / 1e6 AS outage_s,
       (SELECT count(DISTINCT measure_datetime) FROM heartbeats h WHERE h.device_id = o.device_id
        AND measure_datetime AT TIME ZONE 'UTC' > last_reading AND measure_datetime AT TIME ZONE 'UTC' < first_back) AS heartbeats
FROM (SELECT device_id, measured_at AS last_reading,
             lead(measured_at) OVER (PARTITION BY device_id ORDER BY measured_at) AS first_back FROM clean_readings) o
WHERE first_back - last_reading > INTERVAL 300 SECOND""")

READING_DEVICE_STATE_SQL = with_clean("""
SELECT c.device_id, c.measured_at, threephase_active_power, heartbeat_at, firmware_app_ver, bringup_at
FROM clean_readings c ASOF LEFT JOIN (
  SELECT device_id, measure_datetime AT TIME ZONE 'UTC' AS heartbeat_at, firmware_app_ver, bringup_at FROM heartbeats
  QUALIFY row_number() OVER (PARTITION BY device_id, measure_datetime
                             ORDER BY firmware_app_ver DESC NULLS LAST, bringup_at DESC NULLS LAST) = 1) h
ON c.device_id = h.device_id AND c.measured_at >= h.heartbeat_at""")

GAP_FILLED_ENERGY_SQL = with_clean("""
SELECT device_id, day AS measured_date, sum((p + (q - p) * (s - a) / (b - a) + p + (q - p) * (e - a) / (b - a)) / 2 * (e - s)) / 3.6e12 AS kwh,
       sum(e - s) / 1e6 AS covered_s
FROM (SELECT *, greatest(a, epoch_us(day::TIMESTAMP)) AS s, least(b, epoch_us(day::TIMESTAMP) + 86400000000) AS e
      FROM (SELECT *, CAST(unnest([measured_date, CAST(next_at AS DATE)]) AS DATE) AS day, measured_date = CAST(next_at AS DATE) AS same,
                   unnest([1, 2]) AS part
            FROM (SELECT device_id, measured_date, threephase_active_power AS p, lead(threephase_active_power) OVER w AS q,
                         epoch_us(measured_at) AS a, epoch_us(lead(measured_at) OVER w) AS b, lead(measured_at) OVER w AS next_at
                  FROM clean_readings WHERE isfinite(threephase_active_power)
                  WINDOW w AS (PARTITION BY device_id ORDER BY measured_at))
            WHERE b - a <= 900000000)
      WHERE NOT (same AND part = 2))
GROUP BY 1, 2 HAVING covered_s > 0""")

VOLTAGE_FAULT_EPISODES_SQL = with_clean("""
SELECT started_at, ended_at, (SELECT count(DISTINCT device_id) FROM spans WHERE t0 >= started_at AND t0 < ended_at) AS devices,
       peak_devices, peak_at
FROM (SELECT min(t0) AS started_at, max(ended) AS ended_at, max(n) AS peak_devices, arg_min(t0, (-n, t0)) AS peak_at
      FROM (SELECT *, sum(fresh) OVER (ORDER BY t0) AS episode
            FROM (SELECT DISTINCT s.t0, (SELECT max(until) FROM spans e WHERE e.t0 = s.t0) AS ended,
                         (SELECT count(*) FROM spans o WHERE o.t0 <= s.t0 AND o.until > s.t0) AS n,
                         CASE WHEN EXISTS (SELECT 1 FROM spans o WHERE o.t0 < s.t0 AND o.until >= s.t0) THEN 0 ELSE 1 END AS fresh
                  FROM spans s))
      GROUP BY episode)""", """spans AS (
  SELECT device_id, measured_at AS t0, least(next_at, measured_at + INTERVAL 120 SECOND) AS until
  FROM (SELECT *, lead(measured_at) OVER (PARTITION BY device_id ORDER BY measured_at) AS next_at FROM clean_readings)
  JOIN (SELECT device_id, round(nominal_voltage * (1 - voltage_variation), 2) AS low,
               round(nominal_voltage * (1 + voltage_variation), 2) AS high FROM device_configs) USING (device_id)
  WHERE list_bool_or([NOT isnan(v) AND (v < low OR v > high) FOR v IN [voltage_a, voltage_b, voltage_c]]))""")
