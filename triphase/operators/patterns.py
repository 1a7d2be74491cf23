"""Patterns in a device's load: periods of steady daily load, and a forecast for the coming day."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triphase.functions.clock import instant
from triphase.functions.timeparse import hour_start, utc_date, utc_hour

POWER = "threephase_active_power"
SHORTEST_PERIOD = 3  # days


def _usable(readings: DataFrame) -> DataFrame:
    """Readings whose power is a finite number."""
    power = F.col(POWER)
    return readings.where(power.isNotNull() & ~F.isnan(power) & (F.abs(power) != float("inf")))


def steady_periods(levels: list[float]) -> list[tuple[int, int]]:
    """Cut a series into periods (start, end) of steady level: least squares, with a price for every cut.

    Periods have at least three values. The price is ``2 ln(n)`` times the
    noise, half the mean squared step between neighbours. Among equally good
    cuts the fewest win, then the earliest.
    """
    n = len(levels)
    if n < 2 * SHORTEST_PERIOD:
        return [(0, n)] if n else []
    middle = sum(levels) / n
    sums, squares = [0.0], [0.0]
    for x in levels:
        sums.append(sums[-1] + x - middle)
        squares.append(squares[-1] + (x - middle) ** 2)
    price = math.log(n) * sum((b - a) ** 2 for a, b in zip(levels, levels[1:])) / (n - 1)
    slack = 1e-9 * (squares[-1] + price)  # what rounding can add to equal costs
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (-price, ())}
    for end in range(SHORTEST_PERIOD, n + 1):
        for start in range(0, end - SHORTEST_PERIOD + 1):
            if start not in best:
                continue
            before, cuts = best[start]
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            found = before + price + max(0.0, spread), cuts + (start,)
            own = best.get(end)
            if own is None or found[0] < own[0] - slack or (
                    found[0] <= own[0] + slack and (len(found[1]), found[1]) < (len(own[1]), own[1])):
                best[end] = found
    starts = best[n][1]
    return list(zip(starts, [*starts[1:], n]))


def load_levels(clean: DataFrame) -> DataFrame:
    """Periods in which a device's daily mean power stays on one level.

    Returns ``device_id``, ``from_date``, ``to_date``, ``days`` with readings,
    ``level_w`` (mean of the daily means) and ``shift_w`` from the period
    before, NULL for the first. Powers that are NULL, NaN or infinite don't
    count. Only one row per device and day reaches the cutting, so the
    history of a device stays small.
    """
    daily = _usable(clean).groupBy("device_id", "measured_date").agg(F.avg(POWER).alias("level"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days, rows = days.sort_values("measured_date"), []
        for start, end in steady_periods(days["level"].tolist()):
            own = days.iloc[start:end]
            level = own["level"].mean()
            rows.append((own["device_id"].iloc[0], own["measured_date"].iloc[0], own["measured_date"].iloc[-1], end - start,
                         level, level - rows[-1][4] if rows else None))
        return pd.DataFrame(rows, columns=["device_id", "from_date", "to_date", "days", "level_w", "shift_w"])

    return daily.groupBy("device_id").applyInPandas(
        cut, "device_id long, from_date date, to_date date, days long, level_w double, shift_w double")


def load_forecast(clean: DataFrame, as_of) -> DataFrame:
    """Expected mean power of each device for each of the 24 hours from ``as_of`` on.

    The mean over past days of the same UTC hour; for hours never seen, the
    device's mean over its hours. ``clean`` must hold only readings delivered
    before ``as_of``; later measurements are left out here. Returns
    ``device_id``, ``hour_start`` and ``forecast_w``.
    """
    past = _usable(clean).where(F.col("measured_at") < instant(as_of))
    hourly = past.groupBy("device_id", utc_date("measured_at").alias("day"), utc_hour("measured_at").alias("hour")).agg(
        F.avg(POWER).alias("w"))
    usual = hourly.groupBy("device_id", "hour").agg(F.avg("w").alias("w"), F.count("*").alias("n"))
    known = usual.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "w"))).alias("by_hour"),  # 24 at most
        (F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("mean"))
    first = hour_start(instant(as_of))
    hours = F.explode(F.sequence(first, first + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR")))
    return known.withColumn("hour_start", hours).select(
        "device_id", "hour_start", F.coalesce(F.element_at("by_hour", utc_hour("hour_start")), "mean").alias("forecast_w"))
