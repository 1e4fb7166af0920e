"""Jobs over one live topic on which clicks, host readings and JSON messages arrive mixed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eddy.operators.ingest import recognise
from eddy.plans.common import job_folder, stream, sub
from eddy.plans.readings import publish_readings
from eddy.plans.replays import EVERY
from eddy.plans.sql_common import VALID_CLICKS_SQL, VALID_MESSAGES_SQL, VALID_READINGS_SQL
from eddy.plans.text import tumbling_word_count
from eddy.sinks.topics import publish_to_topic
from eddy.sources.streams import read_socket_stream, read_topic_stream
from eddy.streaming.batches import Output, catch_up, read_committed, run_batches

_ID = "source string, record_id bigint, arrival_ts timestamp"
#: The tables that rows land in, and where each has its event time and who it is about.
TABLES = {
    "message": (f"{_ID}, time_long bigint, name string, biz_id string, time string, message string", "time_long", "name"),
    "click": (f"{_ID}, user_id string, item_id string, category_id string, behavior string, timestampin bigint", "timestampin", "user_id"),
    "reading": (f"{_ID}, ts_ms bigint, host string, value bigint", "ts_ms", "host"),
    "unknown": (f"{_ID}, raw_value string", "CAST(NULL AS BIGINT)", "CAST(NULL AS STRING)"),
}


def start_mixed_ingest(topic: DataFrame, folder: str, every: str = EVERY) -> StreamingQuery:
    """Follow any stream with ``source, record_id, arrival_ts, value`` until stopped.

    Each row lands in the table for its kind, once, also after a restart with the same
    ``folder``; rows of no known kind are kept with their raw value.
    """
    def fields(kind: str):
        return lambda batch: batch.filter(F.col("kind") == kind).select(
            "source", "record_id", "arrival_ts", "raw_value" if kind == "unknown" else f"{kind}.*")

    return run_batches(recognise(topic), sub(folder, "tables"), [Output(kind, project=fields(kind)) for kind in TABLES],
                       sub(folder, "checkpoint"), processing_time=every)


def landed(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The table of one kind."""
    return read_committed(spark, sub(folder, "tables"), kind, StructType.fromDDL(TABLES[kind][0]))


def mixed_topic_ingest(spark: SparkSession, root: str, work_dir: str | None = None, topic: DataFrame | None = None) -> DataFrame:
    """What each message of a mixed topic is, when it happened and whom it is about.

    Without a ``topic`` the three captured ones are read as one stream.  Everything that is
    there is processed; ``start_mixed_ingest`` keeps running instead.
    """
    if topic is None:
        topic = reduce(DataFrame.unionByName, [stream(spark, root, name).select(F.lit(name).alias("source"), "record_id", "arrival_ts", "value")
                                               for name in ("click_log", "host_readings", "message_log")])
    folder = job_folder(spark, "mixed_topic", work_dir)
    catch_up(start_mixed_ingest(topic, folder))
    return reduce(DataFrame.unionByName, [landed(spark, folder, kind).selectExpr("source", "record_id", f"'{kind}' AS kind", f"{time} AS event_ms", f"{who} AS subject")
                                          for kind, (_, time, who) in TABLES.items()])


def follow_topic(spark: SparkSession, servers: str, topic: str, folder: str) -> StreamingQuery:
    """Land a live Kafka topic in the tables below ``folder`` until stopped."""
    return start_mixed_ingest(read_topic_stream(spark, servers, topic, "earliest").withColumn("source", F.lit(topic)), folder)


def count_socket_words(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Words per 5 seconds of the lines that a TCP socket has sent so far."""
    return tumbling_word_count(spark, "", source=read_socket_stream(spark, host, port))


def publish_readings_to_topic(spark: SparkSession, root: str, servers: str, topic: str) -> DataFrame:
    """Send all valid readings to a Kafka topic; returns the payloads."""
    return publish_readings(spark, root, lambda payloads: publish_to_topic(payloads, servers, topic))


MIXED_TOPIC_INGEST_SQL = f"""
WITH topic AS (SELECT 'click_log' AS source, record_id AS id, 'c' || record_id AS record_id, arrival_ts, value FROM click_log
               UNION ALL SELECT 'host_readings', record_id, 'h' || record_id, arrival_ts, value FROM host_readings
               UNION ALL SELECT 'message_log', record_id, 'm' || record_id, arrival_ts, value FROM message_log),
m AS ({VALID_MESSAGES_SQL.replace('FROM message_log', 'FROM topic')}),
c AS ({VALID_CLICKS_SQL.replace('FROM click_log', 'FROM topic')}),
r AS ({VALID_READINGS_SQL.replace('FROM host_readings', 'FROM topic')})
SELECT source, id AS record_id,
       CASE WHEN m.record_id IS NOT NULL THEN 'message' WHEN c.record_id IS NOT NULL THEN 'click' WHEN r.record_id IS NOT NULL THEN 'reading' ELSE 'unknown' END AS kind,
       CASE WHEN m.record_id IS NOT NULL THEN time_long WHEN c.record_id IS NOT NULL THEN timestampin ELSE ts_ms END AS event_ms,
       CASE WHEN m.record_id IS NOT NULL THEN name WHEN c.record_id IS NOT NULL THEN user_id ELSE host END AS subject
FROM topic LEFT JOIN m USING (record_id) LEFT JOIN c USING (record_id) LEFT JOIN r USING (record_id)
"""
