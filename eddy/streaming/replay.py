"""Event-time windows of ordered logs with a watermark that is exact across micro-batches.

The watermark before a row is the largest event time of all rows with a smaller position
in the log.  A row is late if it had passed the last millisecond of the row's window.
Spark's own watermark moves between batches only, so this module carries one itself: for
every window, the position of the first row that passed its end.  A row behind that
position is late, whichever batch it comes in.

Usually a batch follows those before it in the log, and its rows are judged once.  If a
batch brings rows from before others that have been judged, the watermark may have passed
a window earlier than thought.  Only windows in which rows were used beyond the new
position are then judged again, from the rows that every batch keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.timecols import window_number
from eddy.streaming.current import CurrentTable

ROWS = "source string, record_id bigint, window bigint, passed bigint, name string, value bigint"
#: Windows whose watermark positions are put in order together.
_BLOCK_BITS = 16


def with_windows(rows: DataFrame, size_ms: int) -> DataFrame:
    """``(source, record_id, ms, name, value)`` with the row's window and the last one whose end it passes."""
    window = window_number(F.col("ms"), size_ms)
    at_end = F.pmod("ms", F.lit(size_ms).cast("bigint")) == size_ms - 1
    return rows.select("source", "record_id", window.alias("window"), F.when(at_end, window).otherwise(window - 1).alias("passed"), "name", "value")


def passed_at(positions: DataFrame) -> DataFrame:
    """For every window, the smallest position of those given for it and for later windows of its source."""
    blocks = positions.groupBy("source", "window").agg(F.min("position").alias("position")).withColumn("block", F.shiftright("window", _BLOCK_BITS))
    later = Window.partitionBy("source").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.groupBy("source", "block").agg(F.min("position").alias("first")).select("source", "block", F.min("first").over(later).alias("carried"))
    inside = Window.partitionBy("source", "block").orderBy(F.desc("window"))
    return blocks.withColumn("position", F.min("position").over(inside)).join(carried, ["source", "block"]).select(
        "source", "window", F.least("position", "carried").alias("position"))


def judged(rows: DataFrame, passed: DataFrame) -> DataFrame:
    """Used and late rows per source, window and name, the sum of the used values and the last position used."""
    late = F.coalesce(F.col("position") < F.col("record_id"), F.lit(False))
    used = rows.join(passed, ["source", "window"], "left").withColumn("used", ~late)
    return used.groupBy("source", "window", "name").agg(
        F.count_if("used").alias("used"), F.count_if(~F.col("used")).alias("late"),
        F.sum(F.when(F.col("used"), F.col("value").cast("decimal(38,0)"))).alias("total"), F.max(F.when(F.col("used"), F.col("record_id"))).alias("last_used"))


class ReplayedWindows:
    """Windows kept under ``folder``; ``keep`` adds one micro-batch of valid rows, ``read`` returns all windows so far."""

    def __init__(self, spark: SparkSession, folder: str, size_ms: int):
        self.spark, self.size_ms, self.rows = spark, size_ms, os.path.join(folder, "rows")
        self.watermark = CurrentTable(spark, os.path.join(folder, "watermark"), "source string, window bigint, position bigint", ["source", "window"])
        self.windows = CurrentTable(spark, os.path.join(folder, "windows"), "source string, window bigint, name string, used bigint, late bigint, "
                                    "total decimal(38,0), last_used bigint", ["source", "window", "name"])

    def keep(self, batch: DataFrame, number: int) -> None:
        rows = with_windows(batch, self.size_ms)
        rows.write.mode("append").parquet(os.path.join(self.rows, f"batch-{number:09}"))
        # what has been written is read from now on, so the source is parsed once
        rows = self.spark.read.schema(ROWS).parquet(os.path.join(self.rows, f"batch-{number:09}")).dropDuplicates(["source", "record_id"])
        reached = rows.groupBy("source", F.col("passed").alias("window")).agg(F.min("record_id").alias("position"))
        self.watermark.update(number, self.watermark.merged(number, reached, F.min))
        earlier = self.windows.read(before=number)
        asked = rows.select("source", "window").unionByName(earlier.select("source", "window")).withColumn("position", F.lit(None).cast("bigint"))
        passed = passed_at(self.watermark.read(before=number + 1).unionByName(asked)).persist()
        try:
            again = earlier.join(passed, ["source", "window"]).filter("last_used > position").select("source", "window").distinct().persist()
            if again.isEmpty():
                self.windows.update(number, self.windows.merged(number, judged(rows, passed), _combined))
            else:
                all_rows = self.spark.read.schema(ROWS).parquet(os.path.join(self.rows, "batch-*")).dropDuplicates(["source", "record_id"])
                anew = judged(all_rows.join(again, ["source", "window"], "left_semi"), passed)
                others = judged(rows.join(again, ["source", "window"], "left_anti"), passed)
                self.windows.update(number, self.windows.merged(number, others, _combined).unionByName(anew))
            again.unpersist()
        finally:
            passed.unpersist()

    def read(self) -> DataFrame:
        """``(source, window_start_ms, window_end_ms, name, used, late, mean, closed)``.

        ``mean`` is the integer mean of the used values, cut towards zero, or null without any;
        ``closed`` tells whether the watermark has passed the window.  A start or end that does
        not fit in 64 bits is null.
        """
        reached = self.watermark.read().groupBy("source").agg(F.max("window").alias("reached"))
        size, windows = F.lit(self.size_ms).cast("bigint"), self.windows.read().join(reached, "source", "left")
        return windows.select("source", F.try_multiply("window", size).alias("window_start_ms"), F.try_multiply(F.col("window") + 1, size).alias("window_end_ms"),
                              "name", "used", "late", F.when(F.col("used") > 0, F.expr("total div used")).alias("mean"),
                              (F.col("window") <= F.col("reached")).alias("closed"))


def _combined(column: str) -> Column:
    return F.max(column) if column == "last_used" else F.sum(column)
