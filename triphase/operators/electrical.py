"""Per-reading electrical checks and derived quantities.

These are narrow projections over clean readings: each reads only the
measurements it needs, runs as native expressions in one stage, and needs
no shuffle beyond the deduplication that produced the clean readings. The
daily checks are one grouped aggregate with a map-side partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triphase.functions import electrical as ex
from triphase.functions.profiles import default_band, load_factor
from triphase.functions.timeparse import utc_hour

KEY = ["device_id", "measured_at"]
PHASE_VOLTAGES = ["voltage_a", "voltage_b", "voltage_c"]
LINE_VOLTAGES = ["voltage_ab", "voltage_bc", "voltage_ca"]


def line_voltages(clean: DataFrame) -> DataFrame:
    """Line-to-line voltages computed from the phase voltages (measured angles unused)."""
    return clean.select(*KEY, *[ex.line_voltage(f"voltage_{x}", f"voltage_{y}").alias(f"voltage_{x}{y}")
                                for x, y in ex.LINE_PAIRS])


def power_triangle_columns() -> dict:
    cols = {}
    for kind, fn in (("apparent", None), ("active", ex.active_power), ("reactive", ex.reactive_power)):
        for x in ex.PHASES:
            v, i, pf = f"voltage_{x}", f"current_{x}", f"power_factor_{x}"
            cols[f"{kind}_power_{x}"] = ex.apparent_power(v, i) if fn is None else fn(v, i, pf)
    return cols


def power_triangle(clean: DataFrame) -> DataFrame:
    """Per-phase apparent, active and reactive power from V, I and pf; totals are plain sums."""
    cols = power_triangle_columns()
    out = [*KEY]
    for kind in ("apparent", "active", "reactive"):
        phase_cols = [cols[f"{kind}_power_{x}"].alias(f"{kind}_power_{x}") for x in ex.PHASES]
        total = (cols[f"{kind}_power_a"] + cols[f"{kind}_power_b"] + cols[f"{kind}_power_c"])
        out += phase_cols + [total.alias(f"threephase_{kind}_power")]
    return clean.select(*out)


def neutral_current_bound(clean: DataFrame, factor: float = 0.3) -> DataFrame:
    """The A-B current gap, the neutral bound ``factor * gap``, and whether the neutral is within it."""
    gap = ex.neutral_gap("current_a", "current_b")
    bound = F.lit(factor) * gap
    return clean.select(*KEY, gap.alias("current_gap"), bound.alias("neutral_bound"),
                        (F.col("neutral_current") <= bound).alias("within_bound"))


def load_profile(clean: DataFrame) -> DataFrame:
    """Default expected load factor for each reading's UTC hour: centre, low and high."""
    centre, low, high = default_band("measured_at")
    return clean.select(*KEY, utc_hour("measured_at").alias("hour_of_day"),
                        centre.alias("load_centre"), low.alias("load_low"), high.alias("load_high"))


def custom_load_profile(clean: DataFrame, data_centre="data_centre", commercial="commercial") -> DataFrame:
    """Load factor per reading under two replaceable profiles, each clamped to [0, 1].

    Either argument may be a preset name, a ``Column -> Column`` function, or
    a Python function of time wrapped with ``profiles.python_profile``.
    """
    return clean.select(*KEY, utc_hour("measured_at").alias("hour_of_day"),
                        load_factor(data_centre, F.col("measured_at")).alias("data_centre"),
                        load_factor(commercial, F.col("measured_at")).alias("commercial"))


ROUNDED = LINE_VOLTAGES + [f"threephase_{k}_power" for k in ("apparent", "active", "reactive")]


def round_measurements(clean: DataFrame, digits: int = 2) -> DataFrame:
    """Derived line voltages and three-phase totals, summed unrounded and then rounded.

    The unrounded values are projected first, so the rounding expression
    refers to a column instead of repeating the whole formula.
    """
    cols = power_triangle_columns()
    totals = {f"threephase_{k}_power": cols[f"{k}_power_a"] + cols[f"{k}_power_b"] + cols[f"{k}_power_c"]
              for k in ("apparent", "active", "reactive")}
    unrounded = clean.select(*KEY, *[ex.line_voltage(f"voltage_{x}", f"voltage_{y}").alias(f"voltage_{x}{y}")
                                     for x, y in ex.LINE_PAIRS],
                             *[v.alias(k) for k, v in totals.items()])
    return unrounded.select(*KEY, *[ex.round_to(c, digits).alias(c) for c in ROUNDED])


ENVELOPE_CONFIG = ["device_id", "nominal_voltage", "nominal_current", "power_factor",
                   "voltage_variation", "current_variation"]


def _all_within(cols, low, high):
    """True when every value lies in [low, high]; NULL when any value (or bound) is NULL."""
    inside = None
    for c in cols:
        ok = (F.col(c) >= low) & (F.col(c) <= high)
        inside = ok if inside is None else (inside & ok)
    any_null = None
    for c in cols:
        n = F.col(c).isNull()
        any_null = n if any_null is None else (any_null | n)
    return F.when(any_null | low.isNull() | high.isNull(), F.lit(None).cast("boolean")).otherwise(inside)


def operating_envelope(clean: DataFrame, configs: DataFrame) -> DataFrame:
    """Each reading with its device's configured operating range and in-range flags.

    The current range follows the default load band of the reading's hour.
    The config table has one row per device, so it is a dimension; Spark
    broadcasts it when its measured size is under the broadcast threshold
    and falls back to a shuffle join otherwise. Readings without a config
    get NULL bounds and flags.
    """
    cfg = configs.select(*ENVELOPE_CONFIG)
    _, lo, hi = default_band("measured_at")
    nv, nc, pf = F.col("nominal_voltage"), F.col("nominal_current"), F.col("power_factor")
    vv, cv = F.col("voltage_variation"), F.col("current_variation")
    i_low = (nc * lo) * (F.lit(1.0) - cv)
    bounds = {
        "v_low": nv * (F.lit(1.0) - vv),
        "v_high": nv * (F.lit(1.0) + vv),
        "i_low": F.when(i_low < 0, F.lit(0.0)).otherwise(i_low),
        "i_high": (nc * hi) * (F.lit(1.0) + cv),
        "pf_low": F.when(pf - F.lit(0.05) < 0, F.lit(0.0)).otherwise(pf - F.lit(0.05)),
        "pf_high": F.when(pf + F.lit(0.05) > 1, F.lit(1.0)).otherwise(pf + F.lit(0.05)),
    }
    joined = clean.join(cfg, "device_id", "left").select(
        *KEY, *[v.alias(k) for k, v in bounds.items()],
        *PHASE_VOLTAGES, "current_a", "current_b", "current_c",
        "power_factor_a", "power_factor_b", "power_factor_c")
    return joined.select(
        *KEY, *bounds.keys(),
        _all_within(PHASE_VOLTAGES, F.col("v_low"), F.col("v_high")).alias("voltage_ok"),
        _all_within(["current_a", "current_b", "current_c"], F.col("i_low"), F.col("i_high")).alias("current_ok"),
        _all_within(["power_factor_a", "power_factor_b", "power_factor_c"],
                    F.col("pf_low"), F.col("pf_high")).alias("pf_ok"))


def envelope_violation_daily(clean: DataFrame, configs: DataFrame) -> DataFrame:
    """Per device and day: readings, readings with a phase voltage outside the nominal band, share."""
    cfg = configs.select("device_id", "nominal_voltage", "voltage_variation")
    low = F.col("nominal_voltage") * (F.lit(1.0) - F.col("voltage_variation"))
    high = F.col("nominal_voltage") * (F.lit(1.0) + F.col("voltage_variation"))
    out = None
    for c in PHASE_VOLTAGES:
        o = F.col(c).isNotNull() & ((F.col(c) < low) | (F.col(c) > high))
        out = o if out is None else (out | o)
    return (clean.join(cfg, "device_id", "inner")
            .groupBy("device_id", "measured_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(out, F.lit(1))).alias("voltage_out"))
            .withColumn("share", F.col("voltage_out") / F.col("readings")))


def power_reconciliation(clean: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Per device and day: readings whose stored total disagrees with the sum of stored phases."""
    def check(kind):
        total = F.col(f"threephase_{kind}_power")
        phases = [F.col(f"{kind}_power_{x}") for x in ex.PHASES]
        checked = total.isNotNull() & phases[0].isNotNull() & phases[1].isNotNull() & phases[2].isNotNull()
        any_nan = F.isnan(total) | F.isnan(phases[0]) | F.isnan(phases[1]) | F.isnan(phases[2])
        mismatch = checked & (any_nan | (F.abs(total - (phases[0] + phases[1] + phases[2])) > tolerance))
        return (F.count(F.when(checked, F.lit(1))).alias(f"{kind}_checked"),
                F.count(F.when(mismatch, F.lit(1))).alias(f"{kind}_mismatch"))
    return clean.groupBy("device_id", "measured_date").agg(*check("active"), *check("apparent"))


def line_voltage_deviation(clean: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Per device: readings checked, largest |stored - computed| line voltage, readings above tolerance."""
    cols = PHASE_VOLTAGES + LINE_VOLTAGES
    checked = None
    for c in cols:
        nn = F.col(c).isNotNull()
        checked = nn if checked is None else (checked & nn)
    devs = [F.abs(F.col(f"voltage_{x}{y}") - ex.line_voltage(f"voltage_{x}", f"voltage_{y}"))
            for x, y in ex.LINE_PAIRS]
    worst = F.greatest(*devs)
    return (clean.where(checked).select("device_id", worst.alias("dev"))
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("checked"), F.max("dev").alias("max_deviation"),
                 F.count(F.when(F.col("dev") > tolerance, F.lit(1))).alias("mismatches")))


# ---- reference SQL (DuckDB), for tests ------------------------------------
def _clean(body):
    from triphase.operators.cleaning import with_clean
    return with_clean(body)


def _lv(a, b):
    return f"sqrt(voltage_{a} * voltage_{a} + voltage_{b} * voltage_{b} + voltage_{a} * voltage_{b})"


def _pf(x):
    return (f"(CASE WHEN power_factor_{x} < 0 THEN 0e0 WHEN power_factor_{x} > 1 THEN 1e0 "
            f"ELSE power_factor_{x} END)")


def _s(x):
    return f"(voltage_{x} * current_{x})"


def _p(x):
    return f"({_s(x)} * {_pf(x)})"


def _q(x):
    d = f"({_s(x)} * {_s(x)} - {_p(x)} * {_p(x)})"
    return f"sqrt(CASE WHEN {d} < 0 THEN 0e0 ELSE {d} END)"


LINE_VOLTAGES_SQL = _clean(f"""
SELECT device_id, measured_at, {_lv('a', 'b')} AS voltage_ab, {_lv('b', 'c')} AS voltage_bc,
       {_lv('c', 'a')} AS voltage_ca FROM clean_readings""")

POWER_TRIANGLE_SQL = _clean(f"""
SELECT device_id, measured_at,
       {_s('a')} AS apparent_power_a, {_s('b')} AS apparent_power_b, {_s('c')} AS apparent_power_c,
       {_s('a')} + {_s('b')} + {_s('c')} AS threephase_apparent_power,
       {_p('a')} AS active_power_a, {_p('b')} AS active_power_b, {_p('c')} AS active_power_c,
       {_p('a')} + {_p('b')} + {_p('c')} AS threephase_active_power,
       {_q('a')} AS reactive_power_a, {_q('b')} AS reactive_power_b, {_q('c')} AS reactive_power_c,
       {_q('a')} + {_q('b')} + {_q('c')} AS threephase_reactive_power
FROM clean_readings""")

NEUTRAL_CURRENT_BOUND_SQL = _clean("""
SELECT device_id, measured_at, abs(current_a - current_b) AS current_gap,
       0.3e0 * abs(current_a - current_b) AS neutral_bound,
       neutral_current <= 0.3e0 * abs(current_a - current_b) AS within_bound
FROM clean_readings""")

_CENTRE = """(CASE WHEN h < 6 THEN 0.2e0 WHEN h < 12 THEN 0.5e0 + (h - 6) * 0.08e0 WHEN h < 18 THEN 0.85e0
                  WHEN h < 22 THEN 0.6e0 - (h - 18) * 0.1e0 ELSE 0.3e0 END)"""
_HW = "(CASE WHEN h >= 12 AND h < 18 THEN 0.1e0 ELSE 0.05e0 END)"


def _clamp01(x):
    return f"(CASE WHEN {x} < 0 THEN 0e0 WHEN {x} > 1 THEN 1e0 ELSE {x} END)"


LOAD_PROFILE_SQL = _clean(f"""
SELECT device_id, measured_at, CAST(h AS INTEGER) AS hour_of_day, {_CENTRE} AS load_centre,
       {_clamp01(f'{_CENTRE} - {_HW}')} AS load_low, {_clamp01(f'{_CENTRE} + {_HW}')} AS load_high
FROM (SELECT *, hour(measured_at) AS h FROM clean_readings)""")

CUSTOM_LOAD_PROFILE_SQL = _clean("""
SELECT device_id, measured_at, CAST(h AS INTEGER) AS hour_of_day, 0.85e0 AS data_centre,
       CASE WHEN h BETWEEN 9 AND 18 THEN 0.9e0 WHEN h BETWEEN 6 AND 8 OR h BETWEEN 19 AND 21 THEN 0.5e0
            ELSE 0.1e0 END AS commercial
FROM (SELECT *, hour(measured_at) AS h FROM clean_readings)""")


def _inside(cols, lo, hi):
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    ok = " AND ".join(f"{c} BETWEEN {lo} AND {hi}" for c in cols)
    return f"(CASE WHEN {nulls} OR {lo} IS NULL OR {hi} IS NULL THEN NULL ELSE {ok} END)"


OPERATING_ENVELOPE_SQL = _clean(f"""
SELECT device_id, measured_at, v_low, v_high, i_low, i_high, pf_low, pf_high,
       {_inside(['voltage_a', 'voltage_b', 'voltage_c'], 'v_low', 'v_high')} AS voltage_ok,
       {_inside(['current_a', 'current_b', 'current_c'], 'i_low', 'i_high')} AS current_ok,
       {_inside(['power_factor_a', 'power_factor_b', 'power_factor_c'], 'pf_low', 'pf_high')} AS pf_ok
FROM (SELECT r.*, nominal_voltage * (1 - voltage_variation) AS v_low,
             nominal_voltage * (1 + voltage_variation) AS v_high,
             CASE WHEN (nominal_current * {_clamp01(f'{_CENTRE} - {_HW}')}) * (1 - current_variation) < 0 THEN 0e0
                  ELSE (nominal_current * {_clamp01(f'{_CENTRE} - {_HW}')}) * (1 - current_variation) END AS i_low,
             (nominal_current * {_clamp01(f'{_CENTRE} + {_HW}')}) * (1 + current_variation) AS i_high,
             CASE WHEN c.power_factor - 0.05 < 0 THEN 0e0 ELSE c.power_factor - 0.05 END AS pf_low,
             CASE WHEN c.power_factor + 0.05 > 1 THEN 1e0 ELSE c.power_factor + 0.05 END AS pf_high
      FROM (SELECT *, hour(measured_at) AS h FROM clean_readings) r
      LEFT JOIN device_configs c USING (device_id))""")

ENVELOPE_VIOLATION_DAILY_SQL = _clean("""
SELECT device_id, measured_date, count(*) AS readings, count(*) FILTER (WHERE o) AS voltage_out,
       count(*) FILTER (WHERE o) / count(*) AS share
FROM (SELECT r.device_id, r.measured_date,
             coalesce(voltage_a < lo OR voltage_a > hi, false) OR coalesce(voltage_b < lo OR voltage_b > hi, false)
             OR coalesce(voltage_c < lo OR voltage_c > hi, false) AS o
      FROM clean_readings r
      JOIN (SELECT device_id, nominal_voltage * (1 - voltage_variation) AS lo,
                   nominal_voltage * (1 + voltage_variation) AS hi FROM device_configs) c USING (device_id))
GROUP BY ALL""")


def _recon(kind):
    t, a, b, c = (f"threephase_{kind}_power", f"{kind}_power_a", f"{kind}_power_b", f"{kind}_power_c")
    checked = f"({t} IS NOT NULL AND {a} IS NOT NULL AND {b} IS NOT NULL AND {c} IS NOT NULL)"
    mismatch = (f"({checked} AND (isnan({t}) OR isnan({a}) OR isnan({b}) OR isnan({c}) "
                f"OR abs({t} - ({a} + {b} + {c})) > 0.02))")
    return (f"count(*) FILTER (WHERE {checked}) AS {kind}_checked, "
            f"count(*) FILTER (WHERE {mismatch}) AS {kind}_mismatch")


POWER_RECONCILIATION_SQL = _clean(f"""
SELECT device_id, measured_date, {_recon('active')}, {_recon('apparent')}
FROM clean_readings GROUP BY ALL""")

LINE_VOLTAGE_DEVIATION_SQL = _clean(f"""
SELECT device_id, count(*) AS checked, max(dev) AS max_deviation, count(*) FILTER (WHERE dev > 0.05) AS mismatches
FROM (SELECT device_id, greatest(abs(voltage_ab - {_lv('a', 'b')}), abs(voltage_bc - {_lv('b', 'c')}),
                                 abs(voltage_ca - {_lv('c', 'a')})) AS dev
      FROM clean_readings
      WHERE voltage_a IS NOT NULL AND voltage_b IS NOT NULL AND voltage_c IS NOT NULL
        AND voltage_ab IS NOT NULL AND voltage_bc IS NOT NULL AND voltage_ca IS NOT NULL)
GROUP BY device_id""")
