"""Day-first time text: parsing, formatting and query bounds.

Stored and published times are text ``dd/MM/yyyy HH:mm:ss`` in UTC.  Data
may carry unpadded fields (``1/7/2024 0:00:05``), so parsing accepts one or
two digits per field and a four-digit year; anything else, and impossible
dates such as 31 February, parse to null.  Sessions run in UTC
(:func:`linkflow.session.use_utc`).
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkflow.schemas import TIME_FORMAT

_DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$"
_LENIENT_PATTERN = "d/M/yyyy H:m:s"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: str | Column) -> Column:
    """Day-first text to a timestamp; null for null, malformed or impossible text."""
    text = _col(c)
    return F.when(text.rlike(_DAY_FIRST), F.try_to_timestamp(text, F.lit(_LENIENT_PATTERN)))


def format_day_first(c: str | Column) -> Column:
    """Timestamp to zero-padded ``dd/MM/yyyy HH:mm:ss`` text, truncated to seconds."""
    return F.date_format(_col(c), TIME_FORMAT)


def timestamp_from_micros(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def seconds_after(start: str | Column, seconds: str | Column) -> Column:
    """``start`` plus a whole number of seconds, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + _col(seconds).cast("long") * F.lit(1_000_000))


def parse_bound(text: str) -> datetime:
    """A query bound in day-first text; raises ``ValueError`` on bad text."""
    return datetime.strptime(text, "%d/%m/%Y %H:%M:%S")


def bound_micros(text: str) -> int:
    """Microseconds since the epoch of a day-first bound read as UTC."""
    moment = parse_bound(text)
    return calendar.timegm(moment.timetuple()) * 1_000_000
