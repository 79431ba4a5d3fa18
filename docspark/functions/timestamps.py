"""Processing-time stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone ('YYYY-MM-DD hh:mm:ss')."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86_400)).cast("int"))


def processing_timestamp(clock: dt.datetime | str | None = None) -> Column:
    """The processing time of a run.

    Without a clock this is ``current_timestamp()``, which Spark evaluates once per query, so
    every row of a run gets the same value. A supplied clock (a datetime or an ISO string, read as
    UTC) makes results reproducible.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, dt.datetime):
        if clock.tzinfo is not None:
            clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
        clock = clock.isoformat(sep=" ")
    return utc_timestamp(str(clock))
