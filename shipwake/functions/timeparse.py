"""Log date and log hour to a naive timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipwake.functions.numbers import safe_double

# Year-month-day joined by '-', four-digit year, one- or two-digit month
# and day, trailing white space allowed. Group 1 is the date text.
_DATE_TEXT = r"(?U)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$"

# The valid log hours 1..24 as numbers: the position of a value in this
# list is the value itself.
_WHOLE_HOURS = [float(h) for h in range(1, 25)]

# Each reader below names every costly sub-expression once, so no row
# parses the same text twice (conditional branches escape common
# sub-expression elimination).


def log_hour(hour_text: Column) -> Column:
    """Hour of the log (1..24, the hour ending) as INT, or null when unusable."""
    hours = F.array(*[F.lit(h) for h in _WHOLE_HOURS])
    return F.nullif(F.array_position(hours, safe_double(hour_text)), F.lit(0)).cast("int")


def log_date(date_text: Column) -> Column:
    """Calendar date of 'yyyy-m-d' text (trailing space allowed), else null."""
    return F.try_to_date(F.regexp_extract(date_text, _DATE_TEXT, 1), "yyyy-M-d")


def at_log_hour(date: Column, hour: Column) -> Column:
    """Naive timestamp at clock hour (hour - 1) of a parsed date and log hour."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour - 1)


def log_epoch_hour(date: Column, hour: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a parsed date and log hour (BIGINT)."""
    return F.unix_date(date).cast("long") * 24 + (hour - 1)


def log_datetime(date_text: Column, hour_text: Column) -> Column:
    """Naive timestamp at clock hour (hour - 1) of the log date."""
    return at_log_hour(log_date(date_text), log_hour(hour_text))


def log_instant(date_text: Column, hour_text: Column) -> Column:
    """Same wall clock as `log_datetime`, as a TIMESTAMP read as UTC."""
    return F.timestamp_seconds(log_epoch_hour(log_date(date_text), log_hour(hour_text)) * 3600)


def iso_seconds(ts: Column) -> Column:
    """Timestamp as text yyyy-MM-ddTHH:mm:ss."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def as_instant(ts: Column) -> Column:
    """Naive timestamp as a TIMESTAMP of the same wall clock in UTC.

    Independent of the session time zone, so hour and year arithmetic done
    on the naive value and the stored instant always agree.
    """
    secs = (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
    return F.timestamp_seconds(secs)
