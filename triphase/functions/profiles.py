"""Expected load factor by hour of day.

The default daily profile of a commercial or industrial site, by UTC hour h:

* 0-5:   0.2
* 6-11:  0.5 + (h - 6) * 0.08   (rising through the morning)
* 12-17: 0.85                   (afternoon peak)
* 18-21: 0.6 - (h - 18) * 0.1   (falling through the evening)
* 22-23: 0.3

Around the centre the load varies by +/- 0.1 in the afternoon and +/- 0.05
otherwise; the band is clamped to [0, 1]. A profile can be replaced by a
preset or by any function of time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triphase.functions.electrical import clamp
from triphase.functions.timeparse import utc_hour


def _hour(ts) -> Column:
    return utc_hour(ts)


def default_centre(ts) -> Column:
    h = _hour(ts)
    return (F.when(h < 6, F.lit(0.2))
            .when(h < 12, F.lit(0.5) + (h - 6) * F.lit(0.08))
            .when(h < 18, F.lit(0.85))
            .when(h < 22, F.lit(0.6) - (h - 18) * F.lit(0.1))
            .otherwise(F.lit(0.3)))


def default_half_width(ts) -> Column:
    h = _hour(ts)
    return F.when((h >= 12) & (h < 18), F.lit(0.1)).otherwise(F.lit(0.05))


def default_band(ts) -> tuple[Column, Column, Column]:
    """(centre, low, high) of the default profile; low and high clamped to [0, 1]."""
    centre, hw = default_centre(ts), default_half_width(ts)
    return centre, clamp(centre - hw, 0.0, 1.0), clamp(centre + hw, 0.0, 1.0)


# Preset profiles.
def data_centre(ts) -> Column:
    """A data centre: a flat 0.85 around the clock."""
    return F.lit(0.85)


def commercial(ts) -> Column:
    """Office hours: 0.9 for hours 9-18, 0.5 for 6-8 and 19-21, 0.1 at night."""
    h = _hour(ts)
    return (F.when((h >= 9) & (h <= 18), F.lit(0.9))
            .when(((h >= 6) & (h <= 8)) | ((h >= 19) & (h <= 21)), F.lit(0.5))
            .otherwise(F.lit(0.1)))


PRESETS: dict[str, Callable[[Column], Column]] = {"data_centre": data_centre, "commercial": commercial}


def python_profile(fn: Callable) -> Callable[[Column], Column]:
    """Wrap a plain Python function of a ``datetime`` as a vectorised column function.

    The function runs on Arrow batches in a pandas UDF; prefer a column
    function where one can be written, which stays in the JVM.
    """
    @F.pandas_udf(T.DoubleType())
    def _apply(ts: pd.Series) -> pd.Series:
        return ts.map(lambda t: None if pd.isna(t) else float(fn(t.to_pydatetime()))).astype("float64")

    return lambda ts: _apply(F.col(ts) if isinstance(ts, str) else ts)


def load_factor(profile, ts) -> Column:
    """A profile's value for ``ts``, clamped to [0, 1].

    ``profile`` is a preset name, a function ``Column -> Column`` or, via
    ``python_profile``, a Python function of time.
    """
    fn = PRESETS[profile] if isinstance(profile, str) else profile
    return clamp(fn(ts), 0.0, 1.0)
