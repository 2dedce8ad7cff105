"""Time bucketing that does not depend on the session time zone.

Batches, hours and minutes are aligned to the Unix epoch, so a 10-second batch
or an hour is the same interval on every executor and in every session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the epoch, that contains ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, as a DATE."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_string(ts: Column | str) -> Column:
    """UTC calendar date of an instant as ``yyyyMMdd``."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def day_string_to_date(day: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string to a DATE (NULL when it is not one)."""
    return F.try_to_date(_col(day), "yyyyMMdd")


def utc_instant(text: str) -> Column:
    """The instant written as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    return F.to_timestamp(F.lit(text.strip() + "Z"))
