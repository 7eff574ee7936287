"""Time helpers that work in UTC whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_HOUR_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its whole UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC month."""
    return F.trunc(utc_date(ts), "MM")


def date_start(d: Column) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86_400)


def parse_hour_text(text: Column) -> Column:
    """Instant of ``YYYY-MM-DD[T ]HH:MM:SS`` text read as UTC; NULL for other text."""
    iso = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return F.when(
        text.rlike(_HOUR_TEXT),
        F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def as_of_date(as_of: dt.date | str | None) -> Column:
    """A report date as a literal; None means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def window_start(as_of: dt.date | str | None, months: int) -> Column:
    """00:00 UTC of ``as_of`` minus ``months`` calendar months (30 April - 2 months = 29 February)."""
    return date_start(F.add_months(as_of_date(as_of), -months))


def round2(x: Column) -> Column:
    """Round to two decimals, half to even, in double arithmetic (0.125 -> 0.12, 8.345 -> 8.35)."""
    return F.rint(x * 100.0) / 100.0


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(_MICROS_PER_HOUR)
