"""Jobs that judge each row by its place in the log: event-time windows with late rows told apart exactly.

They follow a live topic as well as a captured one.  ``start_replay`` runs until it is
stopped; the jobs that return a table process what is there and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators.ingest import INVALID, VALID, tag_messages, tag_readings
from eddy.plans.common import job_folder, stream, sub
from eddy.plans.sql_common import VALID_MESSAGES_SQL, VALID_READINGS_SQL
from eddy.streaming.batches import Output, catch_up, run_batches
from eddy.streaming.replay import ReplayedWindows

WINDOW_MS = 2000
#: How often a live topic is looked at and a checkpoint made.
EVERY = "5 seconds"


def reading_rows(raw: DataFrame) -> DataFrame:
    """Readings as rows to be replayed, named by host."""
    return tag_readings(raw).select(F.lit("host_readings").alias("source"), "record_id", "status", "reason", "raw_value",
                                    F.col("ts_ms").alias("ms"), F.col("host").alias("name"), "value")


def message_rows(raw: DataFrame) -> DataFrame:
    """JSON messages as rows to be replayed, by the name they carry; they have no value."""
    return tag_messages(raw).select(F.lit("message_log").alias("source"), "record_id", "status", "reason", "raw_value",
                                    F.col("time_long").alias("ms"), "name", F.lit(None).cast("bigint").alias("value"))


def start_replay(spark: SparkSession, rows: DataFrame, folder: str, window_ms: int = WINDOW_MS,
                 every: str = EVERY) -> tuple[StreamingQuery, ReplayedWindows]:
    """Follow a stream of rows until stopped; malformed ones go to the quarantine, valid ones to the windows returned.

    Started again with the same ``folder``, it goes on where it was, with the watermark it had.
    """
    windows = ReplayedWindows(spark, sub(folder, "state"), window_ms)
    outputs = [Output("quarantine", project=lambda b: b.filter(F.col("status") == INVALID).select("source", "record_id", "raw_value", "reason")),
               Output("windows", project=lambda b: b.filter(F.col("status") == VALID), keep=windows.keep)]
    return run_batches(rows, sub(folder, "out"), outputs, sub(folder, "checkpoint"), processing_time=every), windows


def replay(spark: SparkSession, rows: DataFrame, folder: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """All windows after everything that is there has been processed."""
    query, windows = start_replay(spark, rows, folder, window_ms)
    catch_up(query)
    return windows.read()


def ordered_replay_stream(spark: SparkSession, root: str, window_ms: int = WINDOW_MS, work_dir: str | None = None,
                          readings: DataFrame | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Used and late rows of the readings and messages topics, for every event-time window and host or name.

    One stream follows both topics.  Each has its own watermark, the largest event time so
    far in the order of the log, which a batch passes on to the next.  Files may come in any
    order and be cut anywhere, and the stream may stop and go on: the result is the same.
    """
    rows = reading_rows(readings if readings is not None else stream(spark, root, "host_readings")).unionByName(
        message_rows(messages if messages is not None else stream(spark, root, "message_log")))
    return replay(spark, rows, job_folder(spark, "ordered_replay", work_dir), window_ms).select(
        "source", "window_start_ms", "name", "used", "late", "mean")


def _replay_sql(source: str, valid: str, ms: str, name: str, value: str) -> str:
    return f"""
SELECT '{source}' AS source, start_ms AS window_start_ms, name, count(*) FILTER (WHERE NOT late) AS used, count(*) FILTER (WHERE late) AS late,
       CAST(trunc(sum(value) FILTER (WHERE NOT late) / count(*) FILTER (WHERE NOT late)) AS BIGINT) AS mean
FROM (SELECT *, COALESCE(start_ms + 1999 <= max(ms) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
      FROM (SELECT record_id, {ms} AS ms, {name} AS name, CAST({value} AS HUGEINT) AS value, {ms} - ({ms} % 2000 + 2000) % 2000 AS start_ms
            FROM ({valid})))
GROUP BY start_ms, name
"""


ORDERED_REPLAY_STREAM_SQL = (_replay_sql("host_readings", VALID_READINGS_SQL, "ts_ms", "host", "value") + "UNION ALL"
                             + _replay_sql("message_log", VALID_MESSAGES_SQL, "time_long", "name", "NULL"))
