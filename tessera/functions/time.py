"""Date and time helpers. They do not depend on the session time zone: days and
hours are computed from epoch arithmetic, so results are the same everywhere."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col
from tessera.functions.text import to_long, trim_ws

SECONDS_PER_DAY = 86400
MILLIS_PER_DAY = 86_400_000

#: Epoch seconds of the first and last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def in_calendar(seconds) -> Column:
    """Epoch seconds within the years 1 to 9999, which dates and timestamps can hold; null for any others."""
    col = as_col(seconds)
    return F.when(col.between(FIRST_SECOND, LAST_SECOND), col)


def millis_in_calendar(millis) -> Column:
    """Epoch milliseconds within the years 1 to 9999; null for any others."""
    col = as_col(millis)
    return F.when(col.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999), col)


def millis_to_timestamp(c) -> Column:
    """Epoch-millisecond text (or number) to a timestamp, keeping the fraction.

    Null, empty and non-numeric values and years beyond 9999 give null.
    """
    col = as_col(c)
    return F.timestamp_millis(millis_in_calendar(to_long(trim_ws(col.cast("string")))))


def epoch_day(seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(as_col(seconds) / SECONDS_PER_DAY).cast("int"))


def epoch_ms_day(millis) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(as_col(millis) / MILLIS_PER_DAY).cast("int"))


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Strict date parse; impossible or differently formatted dates give null.

    ``2019-02-30`` and ``03/14/2007`` are null under ``yyyy-MM-dd``.
    """
    col = as_col(c)
    pattern = {"yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"}.get(fmt)
    parsed = F.try_to_date(col, fmt)
    return parsed if pattern is None else F.when(col.rlike(pattern), parsed)


def parse_date_bound(text: str, fmt: str = "%m/%d/%Y") -> _dt.date:
    """Parse a date parameter on the driver; a malformed bound raises ``ValueError``."""
    return _dt.datetime.strptime(text, fmt).date()
