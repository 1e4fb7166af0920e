"""Exact late-row replay for event-time windows with a zero-delay watermark.

An ordered stream with a per-record watermark marks a row late when the end
of its window (minus 1 ms) is at or below the largest event time seen before
it.  Spark's streaming watermark moves only between micro-batches, so to get
that exact answer over a captured log this module replays the rule in batch:
it computes, for each row, the maximum event time over all rows earlier in
arrival order.

That running maximum is computed hierarchically so that no task ever sees more
than ``2**bits`` rows: rows are bucketed by ``order >> bits``, a window gives
the maximum before each row inside its bucket, and a per-bucket maximum table
(one row per bucket) is solved the same way one level up.  With three levels of
16 bits the top level has at most 65,536 rows for any 64-bit order key.  The
order key must be unique (a log position), which bounds every bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.timecols import window_end_ms, window_last_ms, window_start_ms
from eddy.session import work_root


def max_before(df: DataFrame, order_col: str, value_col: str, out: str,
               bits: int = 16, levels: int = 3, materialize: bool = True) -> DataFrame:
    """Add ``out``: the maximum of ``value_col`` over rows with a smaller ``order_col`` (null if none).

    ``order_col`` must be unique and non-null.  With ``materialize`` the
    bucketed rows are checkpointed once into the session's shared checkpoint
    folder, because both the per-bucket table and the final join read them;
    without it the input would be scanned and parsed once per reader.
    """
    if levels == 0:
        w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.max(value_col).over(w))
    bucket = f"_b{levels}"
    inner = f"_in{levels}"
    bucket_max = f"_bm{levels}"
    carry = f"_carry{levels}"
    with_bucket = df.withColumn(bucket, F.shiftright(F.col(order_col), bits))
    w = Window.partitionBy(bucket).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = with_bucket.withColumn(inner, F.max(value_col).over(w))
    if materialize:
        work_root(df.sparkSession)
        inside = inside.checkpoint(eager=True)
    # Aggregating the windowed rows reuses their shuffle (already partitioned by bucket),
    # so the input is scanned and exchanged once.
    buckets = inside.groupBy(bucket).agg(F.max(value_col).alias(bucket_max))
    carried = max_before(buckets, bucket, bucket_max, carry, bits, levels - 1, materialize=False).select(bucket, carry)
    joined = inside.join(carried, bucket, "left")
    return joined.withColumn(out, F.greatest(F.col(inner), F.col(carry))).drop(bucket, inner, carry)


def flag_late(df: DataFrame, order_col: str, time_ms_col: str, window_ms: int,
              watermark_col: str = "watermark_ms") -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``watermark_ms`` and ``late``.

    ``watermark_ms`` is the largest ``time_ms_col`` of earlier rows in
    ``order_col`` order; a row is late when its window end minus 1 ms is at
    or below it.  A start or end that does not fit in 64 bits is null.
    """
    t = F.col(time_ms_col)
    with_wm = max_before(df, order_col, time_ms_col, watermark_col)
    return (with_wm.withColumn("window_start_ms", window_start_ms(t, window_ms))
            .withColumn("window_end_ms", window_end_ms(t, window_ms))
            .withColumn("late", F.coalesce(window_last_ms(t, window_ms) <= F.col(watermark_col), F.lit(False))))
