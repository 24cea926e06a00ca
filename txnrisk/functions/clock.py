"""Time arithmetic. Transaction times are stored as integer offsets in seconds from a fixed origin."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

ORIGIN = int(datetime(2025, 7, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def event_time(
    offset: Column | str = "transaction_dt", origin: Column | int = ORIGIN
) -> Column:
    """Return the timestamp ``offset`` seconds after ``origin`` (epoch seconds), or null on overflow."""
    seconds = F.try_add(offset, F.lit(origin).cast("bigint"))
    return F.timestamp_seconds(
        F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def period_start(time: Column, period_seconds: int) -> Column:
    """Return the start of the fixed-length period containing ``time``."""
    return time - F.pmod(time, F.lit(period_seconds))


def period_index(time: Column, period_seconds: int) -> Column:
    """Return ``floor(time / period_seconds)`` using exact integer arithmetic."""
    return F.call_function(
        "div", period_start(time, period_seconds), F.lit(period_seconds)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return F.date_from_unix_date(
        period_index(F.unix_seconds(timestamp), DAY).cast("int")
    )
