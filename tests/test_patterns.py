"""Load levels, the load forecast and stored percentiles: brute force, accuracy and hand-computed cases."""

import datetime as dt
import itertools
import math
import random

import pytest

from tests.helpers import raw_rows
from tests.oracle import duck_rows
from triphase import jobs
from triphase.operators import patterns, timeline
from triphase.operators.cleaning import clean_readings, with_clean


def _all_cuts(n):
    """Every way to cut n values into periods of at least three."""
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            if all(b - a >= 3 for a, b in zip((0, *cuts), (*cuts, n))):
                yield cuts


def test_steady_periods_are_the_cheapest_cuts():
    rng = random.Random(8)
    for n in [*range(0, 7), *range(6, 14)] * 6:
        levels = [float(rng.choice([0, 0, 1]) + (5 if i > n / 2 else 0) * rng.choice([0, 1, 1])) for i in range(n)]
        got = patterns.steady_periods(levels)
        if n < 6:
            assert got == ([(0, n)] if n else [])
            continue
        price = math.log(n) * sum((b - a) ** 2 for a, b in zip(levels, levels[1:])) / (n - 1)

        def cost(cuts):
            parts = [levels[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            return round(sum((x - sum(p) / len(p)) ** 2 for p in parts for x in p) + price * len(cuts), 7), len(cuts), cuts

        cuts = min(map(cost, _all_cuts(n)))[2]
        assert got == list(zip((0, *cuts), (*cuts, n))), levels


def test_a_lasting_shift_starts_a_new_level(spark):
    rows = [{"device_id": 1, "measured_at": f"2024-01-{d:02d}T{h}:00:00Z",
             "threephase_active_power": (100.0 if d < 8 else 900.0) + (d * 7 + h) % 3} for d in range(1, 15) if d != 4 for h in (10, 11)]
    rows += [{"device_id": 2, "measured_at": "2024-01-01T00:00:00Z", "threephase_active_power": 5.0},
             {"device_id": 2, "measured_at": "2024-01-02T00:00:00Z", "threephase_active_power": float("nan")}]
    got = sorted(tuple(r) for r in patterns.load_levels(clean_readings(raw_rows(spark, rows))).collect())
    day = lambda d: dt.date(2024, 1, d)
    assert [r[:4] for r in got] == [(1, day(1), day(7), 6), (1, day(8), day(14), 7), (2, day(1), day(1), 1)]
    assert got[0][5] is None and got[1][5] == pytest.approx(800, abs=2) and got[2][4] == 5.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_forecast_beats_the_mean(spark, tables, scale):
    truth = duck_rows(tables[scale], with_clean("""
        SELECT device_id, date_trunc('hour', measured_at), avg(threephase_active_power) FROM clean_readings
        WHERE isfinite(threephase_active_power) AND measured_date = DATE '2024-03-10' GROUP BY 1, 2"""))
    means = dict(duck_rows(tables[scale], with_clean("""
        SELECT device_id, avg(threephase_active_power) FROM clean_readings
        WHERE isfinite(threephase_active_power) AND measured_date < DATE '2024-03-10'
          AND delivered_at < TIMESTAMP '2024-03-10 00:00:00' GROUP BY 1""")))
    forecast = {(r.device_id, r.hour_start): r.forecast_w for r in jobs.load_forecast(spark, tables[scale]).collect()}
    assert {d for d, _ in forecast} == set(means) and len(forecast) == 24 * len(means)
    assert all(math.isfinite(w) for w in forecast.values())
    known = [(forecast[d, h], means[d], w) for d, h, w in truth if d in means]
    assert sum(abs(f - w) for f, _, w in known) <= 0.75 * sum(abs(m - w) for _, m, w in known)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_percentiles_are_within_a_percent(spark, tables, scale):
    rows = duck_rows(tables[scale], with_clean("""
        SELECT device_id, list(voltage_a) FROM clean_readings WHERE NOT isnan(voltage_a)
        AND measured_date BETWEEN DATE '2024-03-05' AND DATE '2024-03-09' GROUP BY device_id"""))
    got = {r.device_id: r for r in jobs.voltage_percentile_store(spark, tables[scale]).collect()}
    assert {d: len(v) for d, v in rows} == {d: r.readings for d, r in got.items()}
    for device, values in rows:
        for share, v in zip((0.05, 0.5, 0.95), got[device][2:]):
            assert sum(x < v for x in values) <= (share + 0.01) * len(values)
            assert sum(x <= v for x in values) >= (share - 0.01) * len(values)
        assert got[device].p05 <= got[device].p50 <= got[device].p95


def test_energy_runs_straight_between_readings(spark):
    at = lambda d, h, m, p: {"device_id": 1, "measured_at": f"2024-01-{d:02d}T{h:02d}:{m:02d}:00Z", "threephase_active_power": p}
    rows = [at(1, 23, 55, 0.0), at(2, 0, 5, 1200.0), at(2, 0, 20, 1200.0), at(2, 0, 36, 9999.0)]
    clean = clean_readings(raw_rows(spark, [*rows, at(1, 23, 58, float("inf"))]))
    got = sorted((r.measured_date.day, r.kwh, r.covered_s) for r in timeline.gap_filled_energy(clean).collect())
    # 5 minutes at 300 W on average; then 5 minutes at 900 W and 15 at 1200 W; the last gap is too long.
    assert [(d, pytest.approx(k), s) for d, k, s in got] == [(1, 0.025, 300.0), (2, 0.375, 1200.0)]


def test_faults_of_several_devices_are_one_episode(spark):
    at = lambda device, s, v: {"device_id": device, "measured_at": f"2024-01-01T00:{s // 60:02d}:{s % 60:02d}Z", "voltage_a": v}
    rows = [at(1, 0, 250.0), at(1, 60, 220.0), at(2, 30, 250.0), at(2, 90, float("nan")), at(3, 90, 100.0), at(9, 0, 500.0),
            at(1, 280, 250.0), at(1, 310, 250.0)]
    configs = spark.createDataFrame([(d, 220.0, 0.05) for d in (1, 2, 3)], "device_id long, nominal_voltage double, voltage_variation double")
    got = sorted(timeline.voltage_fault_episodes(clean_readings(raw_rows(spark, rows)), configs).collect())
    second = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    assert [tuple(r) for r in got] == [(second(0), second(210), 3, 2, second(30)), (second(280), second(430), 1, 1, second(280))]
