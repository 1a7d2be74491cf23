"""The run clock. Batch jobs never read the wall clock; ``as_of`` is passed in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from triphase.functions.timeparse import parse_instant


def instant_text(as_of) -> str:
    """ISO-8601 UTC text for a datetime (naive means UTC) or a time string."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    text = str(as_of).strip().replace(" ", "T", 1)
    return text


def instant(as_of) -> Column:
    """``as_of`` as a timestamp literal."""
    return parse_instant(F.lit(instant_text(as_of)))


def utc_datetime(as_of) -> dt.datetime:
    """``as_of`` as an aware UTC datetime, for driver-side arithmetic on a few hours."""
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=dt.timezone.utc) if as_of.tzinfo is None \
            else as_of.astimezone(dt.timezone.utc)
    text = instant_text(as_of).replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=dt.timezone.utc) if parsed.tzinfo is None \
        else parsed.astimezone(dt.timezone.utc)


def date_lit(day) -> Column:
    """A calendar date literal from a ``date`` or ``YYYY-MM-DD`` text."""
    if isinstance(day, dt.datetime):
        day = day.date()
    return F.lit(str(day)).cast("date")
