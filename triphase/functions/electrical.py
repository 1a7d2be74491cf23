"""Electrical formulas of a three-phase meter, as native column expressions.

All of them propagate NULL: a missing input gives a missing output. Clamps
are written with ``when`` because ``greatest``/``least`` skip NULLs and would
turn a missing value into a bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHASES = ("a", "b", "c")
# Phase pairs of the line-to-line voltages: ab, bc, ca.
LINE_PAIRS = (("a", "b"), ("b", "c"), ("c", "a"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(x, low: float, high: float) -> Column:
    """``x`` limited to [low, high]; NULL and NaN stay as they are."""
    x = _col(x)
    return (F.when(x.isNull() | F.isnan(x), x)
            .when(x < low, F.lit(float(low))).when(x > high, F.lit(float(high))).otherwise(x))


def line_voltage(a, b) -> Column:
    """Line-to-line voltage of two phase voltages 120 degrees apart: sqrt(a^2 + b^2 + ab)."""
    a, b = _col(a), _col(b)
    return F.sqrt(a * a + b * b + a * b)


def apparent_power(voltage, current) -> Column:
    """S = V * I."""
    return _col(voltage) * _col(current)


def active_power(voltage, current, power_factor) -> Column:
    """P = S * pf, with the power factor clamped to [0, 1]."""
    return apparent_power(voltage, current) * clamp(power_factor, 0.0, 1.0)


def reactive_power(voltage, current, power_factor) -> Column:
    """Q = sqrt(max(0, S^2 - P^2))."""
    s = apparent_power(voltage, current)
    p = active_power(voltage, current, power_factor)
    d = s * s - p * p
    return F.sqrt(F.when(d < 0, F.lit(0.0)).otherwise(d))


def neutral_gap(current_a, current_b) -> Column:
    """|Ia - Ib|: the phase A-B current gap that bounds the simulated neutral current."""
    return F.abs(_col(current_a) - _col(current_b))


def round_to(x, digits: int) -> Column:
    """Round to ``digits`` decimals exactly as Python's ``round`` does.

    The result is the multiple of 10^-digits nearest to the exact binary
    value of ``x``, exact ties to even (2.675 is stored just below, so it
    gives 2.67), returned as the nearest double. ``x * 10^digits`` is
    computed as an unevaluated sum ``p + e`` (Dekker's error-free product),
    so the decision near a half-way point is exact; every step is plain
    double arithmetic and stays inside generated code.
    """
    x = _col(x)
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    t = x * F.lit(134217729.0)          # 2^27 + 1 splits x into two 26-bit halves
    x_hi = t - (t - x)
    x_lo = x - x_hi
    e = (x_hi * F.lit(scale) - p) + x_lo * F.lit(scale)
    n0 = F.rint(p)
    r = p - n0                          # exact: p and n0 are within 0.5 of each other
    above = (r - F.lit(0.5)) + e        # sign of x*scale - (n0 + 0.5)
    below = (r + F.lit(0.5)) + e        # sign of x*scale - (n0 - 0.5)
    is_even = lambda n: F.pmod(n, F.lit(2.0)) == 0
    n = (F.when(above > 0, n0 + 1)
         .when(above == 0, F.when(is_even(n0), n0).otherwise(n0 + 1))
         .when(below < 0, n0 - 1)
         .when(below == 0, F.when(is_even(n0), n0).otherwise(n0 - 1))
         .otherwise(n0))
    return n / F.lit(scale)


# Meter precision per measurement family: decimals kept by the meter.
METER_DECIMALS = {"voltage": 2, "current": 2, "power": 2, "frequency": 2,
                  "power_factor": 3, "temperature": 1, "angle": 1, "neutral_current": 2}
