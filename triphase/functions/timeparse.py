"""Event-time parsing and UTC calendar helpers.

Meters send their time as ISO-8601 text in several spellings: with a
fraction or without, with ``Z``, with a local offset such as ``-03:00``, or
with no offset at all (which means UTC). Anything else - empty text, ``NaT``,
epoch digits, impossible dates - does not parse and yields NULL.

Spark's own string-to-timestamp cast is more lenient than that (it accepts a
bare date or a year), so the text is first checked against the ISO shape and
only then cast. Both steps are native expressions and stay inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T', time, optional fraction of up to 6 digits,
# optional offset 'Z' or +hh:mm / -hh:mm.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """The UTC instant written in ``text``, or NULL when it is not ISO-8601.

    Text without an offset is read as UTC whatever the session zone is, and
    one instant written with different offsets gives equal timestamps.
    """
    t = _col(text)
    # Once the shape matched, an offset is present exactly when the text ends
    # in 'Z' or has a sign six characters from its end; no second regex.
    has_offset = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def is_instant(text) -> Column:
    """True when ``text`` parses as an ISO-8601 date-time (NULL text is false)."""
    return F.coalesce(parse_instant(text).isNotNull(), F.lit(False))


# UTC calendar parts are computed from epoch seconds, so they do not depend
# on the session time zone.
def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day (0-23) of an instant, as INT."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def _truncate(ts, seconds: int) -> Column:
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def hour_start(ts) -> Column:
    """The instant truncated to its UTC hour."""
    return _truncate(ts, 3600)


def quarter_hour_start(ts) -> Column:
    """The instant truncated to :00, :15, :30 or :45."""
    return _truncate(ts, 900)


def minute_start(ts) -> Column:
    """The instant truncated to its minute."""
    return _truncate(ts, 60)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in fractional seconds, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)
