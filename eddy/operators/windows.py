"""Time windows over timestamps or epoch milliseconds.

``tumbling`` and ``sliding`` use Spark's ``window`` function, so they work on
streams (where state for a window is evicted once the watermark passes it)
and on batch tables alike.  Windows are epoch-aligned and half-open, and each
row is labelled with ``window_start_ms`` and ``window_end_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ms_duration(ms: int) -> str:
    return f"{ms} milliseconds"


def tumbling(ts: Column, size_ms: int) -> Column:
    """Window struct for an epoch-aligned tumbling window of ``size_ms``."""
    return F.window(ts, _ms_duration(size_ms))


def sliding(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """Window struct for windows of ``size_ms`` starting every ``slide_ms``; a row falls in several."""
    return F.window(ts, _ms_duration(size_ms), _ms_duration(slide_ms))


def window_bounds_ms(window_col: str = "window") -> list[Column]:
    """``window_start_ms`` and ``window_end_ms`` from a window struct column."""
    return [F.unix_millis(F.col(f"{window_col}.start")).alias("window_start_ms"),
            F.unix_millis(F.col(f"{window_col}.end")).alias("window_end_ms")]


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp (for windowing payload times)."""
    return F.timestamp_millis(ms)


def windowed_counts(df: DataFrame, ts: Column, size_ms: int, keys: list[str],
                    slide_ms: int | None = None, out: str = "cnt") -> DataFrame:
    """Rows per window and key; empty windows give no row."""
    win = tumbling(ts, size_ms) if slide_ms is None else sliding(ts, size_ms, slide_ms)
    agg = df.groupBy(win.alias("window"), *keys).agg(F.count(F.lit(1)).alias(out))
    return agg.select(*window_bounds_ms("window"), *keys, out)
