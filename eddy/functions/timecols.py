"""Epoch-millisecond helpers for epoch-aligned, half-open time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, sub-millisecond digits truncated."""
    return F.unix_millis(ts)


def _into_window(ms: Column, size_ms: int) -> Column:
    return F.pmod(ms, F.lit(size_ms).cast("bigint"))


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms`` (floor, also for negatives); null if it is below 64 bits."""
    return F.try_subtract(ms, _into_window(ms, size_ms))


def window_last_ms(ms: Column, size_ms: int) -> Column:
    """The last millisecond of that window; null if it is above 64 bits."""
    return F.try_add(ms, F.lit(size_ms - 1).cast("bigint") - _into_window(ms, size_ms))


def window_end_ms(ms: Column, size_ms: int) -> Column:
    """The end of that window, which is the start of the next; null if it is above 64 bits."""
    return F.try_add(window_last_ms(ms, size_ms), F.lit(1).cast("bigint"))


def window_number(ms: Column, size_ms: int) -> Column:
    """The number of the epoch-aligned window holding ``ms``, for any 64-bit time."""
    return F.floor(ms.cast("decimal(19,0)") / size_ms).cast("bigint")


def clipped_difference(later: Column, earlier: Column) -> Column:
    """``later - earlier``, or the nearest number that fits in 64 bits."""
    limit = F.when(later < earlier, F.lit(-(1 << 63))).when(later > earlier, F.lit((1 << 63) - 1))
    return F.coalesce(F.try_subtract(later, earlier), limit)


def hour_start_ms(ms: Column) -> Column:
    """Start of the UTC hour holding the epoch-millisecond value ``ms``."""
    return window_start_ms(ms, HOUR_MS)


def utc_hour_start(ts: Column) -> Column:
    """The first instant of the UTC hour holding ``ts``, whatever the session time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_MS * 1000).cast("bigint")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))
