"""Jobs over the JSON message topic (table ``message_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.dedup import collapse_copies
from eddy.operators.ingest import MESSAGE_COLUMNS, tag_messages, valid_messages
from eddy.operators.lateness import flag_late
from eddy.operators.lookup import latest_per_key, lookup_left
from eddy.plans.common import checkpointed, job_folder, stream, table, write_tagged
from eddy.plans.replays import message_rows, replay
from eddy.plans.sql_common import VALID_MESSAGES_SQL

HOUR_MS = 3_600_000


def messages(spark: SparkSession, root: str) -> DataFrame:
    return valid_messages(table(spark, root, "message_log"))


def message_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse JSON messages to five typed fields (missing time = 0); write typed rows and quarantine in one pass."""
    folder = job_folder(spark, "message_ingest", out_dir)
    return write_tagged(tag_messages(table(spark, root, "message_log")), folder, MESSAGE_COLUMNS, "raw_value")


MESSAGE_INGEST_SQL = VALID_MESSAGES_SQL


def message_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct raw message text with its first record, first arrival and number of copies."""
    return collapse_copies(table(spark, root, "message_log"))


MESSAGE_DEDUP_SQL = """
SELECT value, min(record_id) AS first_record_id, arg_min(arrival_ts, record_id) AS first_arrival, count(*) AS copies
FROM message_log WHERE value IS NOT NULL GROUP BY value
"""


def _late_flagged(spark: SparkSession, root: str, window_ms: int) -> DataFrame:
    return flag_late(messages(spark, root).select("record_id", "name", "time_long"), "record_id", "time_long", window_ms)


def windowed_message_count(spark: SparkSession, root: str, window_ms: int = 2000, work_dir: str | None = None,
                           console_rows: int = 20, source: DataFrame | None = None) -> DataFrame:
    """Messages per name per event-time window from the JSON stream, late messages dropped.

    A message is late when the last millisecond of its window is at or below the largest
    event time of any valid message with a smaller ``record_id``; a missing time counts as 0.
    A checkpoint is made every five seconds; neither the order of files nor a restart changes
    the counts.  Null names form one group, and unparsable messages are quarantined.
    """
    folder = job_folder(spark, "windowed_message_count", work_dir)
    windows = replay(spark, message_rows(source if source is not None else stream(spark, root, "message_log")), folder, window_ms)
    counts = windows.filter("used > 0").select("window_start_ms", "window_end_ms", "name", F.col("used").alias("cnt"))
    if console_rows:
        counts.show(console_rows, truncate=False)
    return counts


LATE_MESSAGES_BASE_SQL = f"""
WITH v AS ({VALID_MESSAGES_SQL}),
w AS (SELECT *, max(time_long) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms,
             time_long - (time_long % 2000 + 2000) % 2000 AS window_start_ms FROM v)
SELECT *, COALESCE(window_start_ms + 2000 - 1 <= watermark_ms, false) AS late FROM w
"""

WINDOWED_MESSAGE_COUNT_SQL = f"""
SELECT window_start_ms, window_start_ms + 2000 AS window_end_ms, name, count(*) AS cnt
FROM ({LATE_MESSAGES_BASE_SQL}) WHERE NOT late GROUP BY window_start_ms, name
"""


def late_message_report(spark: SparkSession, root: str, window_ms: int = 2000) -> DataFrame:
    """Valid messages the windowed count drops as late, with the watermark that made them late."""
    late = _late_flagged(spark, root, window_ms).filter(F.col("late"))
    return late.select("record_id", "name", "time_long", "window_start_ms", "watermark_ms")


LATE_MESSAGE_REPORT_SQL = f"""
SELECT record_id, name, time_long, window_start_ms, watermark_ms FROM ({LATE_MESSAGES_BASE_SQL}) WHERE late
"""


def sender_ages(spark: SparkSession, root: str) -> DataFrame:
    """The name-to-age lookup reduced to one age per name: the latest load wins."""
    return latest_per_key(table(spark, root, "person_ages"), "name", "load_seq", ["age"])


def message_sender_ages(spark: SparkSession, root: str) -> DataFrame:
    """Every valid message with its sender's age from the broadcast lookup (exact name match, else null)."""
    m = messages(spark, root).select("record_id", "name")
    return lookup_left(m, sender_ages(spark, root), "name", "name").select("record_id", "name", "age")


MESSAGE_SENDER_AGES_SQL = f"""
WITH a AS (SELECT name, arg_max({{'age': age}}, load_seq).age AS age FROM person_ages GROUP BY name)
SELECT m.record_id, m.name, a.age FROM ({VALID_MESSAGES_SQL}) m LEFT JOIN a ON m.name = a.name
"""


def message_volume_forecast(spark: SparkSession, root: str, window_ms: int = HOUR_MS, alpha: float = 0.3) -> DataFrame:
    """Forecast each sender's message count for the window after the last one in the data.

    Valid messages are counted per sender and event-time window.  The forecast
    is an exponentially weighted mean of the sender's window counts, where
    windows without messages count as zero:
    ``sum(alpha * (1 - alpha) ** (T - t) * count_t)`` with ``T`` the last window
    of the whole input.  Empty windows add nothing to the sum, so it is one
    grouped aggregate with no need to materialise them.  Messages without a
    time (time 0) are left out.
    """
    m = messages(spark, root).filter(F.col("time_long") > 0)
    per = (m.withColumn("w", F.expr(f"time_long div {window_ms}"))
           .groupBy("name", "w").agg(F.count(F.lit(1)).alias("n")))
    per = checkpointed(per)
    last = per.agg(F.max("w")).first()[0]
    if last is None:
        last = 0
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.lit(last) - F.col("w"))
    agg = per.groupBy("name").agg(F.count(F.lit(1)).alias("windows_seen"), F.sum("n").alias("messages"),
                                  F.max("w").alias("_lw"), F.sum(weight * F.col("n")).alias("forecast"))
    following = F.try_multiply(F.lit(last + 1).cast("bigint"), F.lit(window_ms).cast("bigint"))
    return agg.select("name", "windows_seen", "messages", (F.col("_lw") * window_ms).alias("last_window_start_ms"),
                      following.alias("forecast_window_start_ms"), "forecast")
