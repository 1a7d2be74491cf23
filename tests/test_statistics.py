"""Rounded totals, sketched quartiles and approximate distinct counts against exact values."""

import math

import pytest

from triphase import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_round_measurements_is_python_round_of_the_unrounded_values(spark, tables, scale):
    rounded = {(r["device_id"], r["measured_at"]): r for r in jobs.round_measurements(spark, tables[scale]).collect()}
    exact = {(r["device_id"], r["measured_at"]): r for r in jobs.power_triangle(spark, tables[scale]).collect()}
    lines = {(r["device_id"], r["measured_at"]): r for r in jobs.line_voltages(spark, tables[scale]).collect()}
    assert set(rounded) == set(exact)
    for k, r in rounded.items():
        for c in ("threephase_apparent_power", "threephase_active_power", "threephase_reactive_power"):
            e = exact[k][c]
            assert (r[c] is None and e is None) or r[c] == round(e, 2) or (math.isnan(e) and math.isnan(r[c]))
        for c in ("voltage_ab", "voltage_bc", "voltage_ca"):
            e = lines[k][c]
            assert (r[c] is None and e is None) or r[c] == round(e, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketched_quartiles_are_within_rank_error(spark, tables, scale):
    approx = jobs.power_describe_approx(spark, tables[scale]).first()
    exact = jobs.power_describe(spark, tables[scale]).first()
    assert approx["count"] == exact["count"] and approx["min"] == exact["min"] and approx["max"] == exact["max"]
    assert math.isclose(approx["mean"], exact["mean"]) and math.isclose(approx["std"], exact["std"])
    values = sorted(r[0] for r in jobs._clean(spark, tables[scale], ["threephase_active_power"])
                    .select("threephase_active_power").collect() if r[0] is not None and not math.isnan(r[0]))
    n = len(values)
    for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = approx[c]
        assert v in values
        below = sum(1 for x in values if x < v)
        upto = sum(1 for x in values if x <= v)
        assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_device_count_within_five_percent(spark, tables, scale):
    approx = {r["measured_date"]: r["device_count"] for r in jobs.fleet_device_count_approx(spark, tables[scale]).collect()}
    exact = {r["measured_date"]: r["device_count"] for r in jobs.fleet_daily_rollup(spark, tables[scale]).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_quartiles_of_crowded_values_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from triphase.functions import quantiles
    # All values within 1 % of each other, so in one or two buckets.
    values = spark.range(200_001).select((1000 + F.col("id") / 20_000).alias("v"))
    assert tuple(quantiles.exact_quantiles(values, "v", [0.0, 0.25, 0.5, 1.0]).first()) == (1000.0, 1002.5, 1005.0, 1010.0)
    pairs = values.select("v", F.lit(1).alias("c"), F.floor(F.log1p("v") * quantiles.BUCKETS_PER_E).alias("b"))
    crowded = quantiles._holding(pairs, "b", F.lit(0), [], [0.5])
    assert crowded.count() > 50_000
    cut = crowded.withColumn("s", F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * (quantiles.SLICES - 1)))
    assert quantiles._holding(cut, "s", F.col("_outer"), ["b"], [0.5]).count() < 100, "what is sorted at once stays small"
