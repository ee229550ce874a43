"""Calendar buckets and local wall-clock time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def local_time(ts_utc, tz) -> Column:
    """Wall-clock time in zone ``tz`` (a column, so it can vary by row).

    ``ts_utc`` is a zone-less timestamp read as UTC. ``convert_timezone``
    keeps the zone-less type, so the result does not depend on the session
    time zone, and it follows daylight-saving changes. NULL in, NULL out.
    """
    return F.convert_timezone(F.lit("UTC"), _c(tz), _c(ts_utc))


def calendar_year(d) -> Column:
    return F.year(_c(d))


def calendar_month(d) -> Column:
    return F.month(_c(d))


def iso_week(d) -> Column:
    """ISO-8601 week number (weeks start on Monday, week 1 holds a Thursday)."""
    return F.weekofyear(_c(d))


def iso_week_year(d) -> Column:
    """ISO week-based year: the calendar year of the Thursday of the date's week."""
    c = _c(d)
    # dayofweek: Sunday = 1 .. Saturday = 7; ISO weekday: Monday = 1 .. Sunday = 7.
    iso_dow = ((F.dayofweek(c) + 5) % 7) + 1
    return F.year(F.date_add(c, (F.lit(4) - iso_dow).cast("int")))


def as_of_literal(as_of: _dt.datetime | str | None = None) -> Column:
    """The run time as a zone-less UTC timestamp literal.

    Fixed once on the driver so every row of a run carries the same value;
    pass ``as_of`` to make a run reproducible.
    """
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, str):
        return F.to_timestamp_ntz(F.lit(as_of))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(as_of).cast("timestamp_ntz")


# Event times of reactions and subscriptions arrive as text in this form.
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def event_time(payload: str = "event") -> Column:
    """When an event happened: its ``message_ts``, else its ``datetime`` text as a zone-less time; NULL if neither can be read."""
    text = F.col(f"{payload}.datetime")
    return F.coalesce(F.col(f"{payload}.message_ts"), F.when(F.regexp_like(text, F.lit(EVENT_TIME)), text).try_cast("timestamp_ntz"))
