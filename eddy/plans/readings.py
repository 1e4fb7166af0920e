"""Jobs over the host-readings topic (table ``host_readings``: ``epochMillis,host,freeBytes``).

One host can hold a large share of all readings, so per-host work is either a
partial aggregate or is cut into (host, time bucket) pieces.  Late readings
are replayed exactly by arrival order (see ``eddy.operators.lateness``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.timecols import HOUR_MS, hour_start_ms, window_number, window_start_ms
from eddy.operators import sketches
from eddy.operators.ingest import READING_COLUMNS, tag_readings, valid_readings, valid_rows
from eddy.operators.lateness import flag_late
from eddy.operators.sequences import consecutive_gaps, with_next
from eddy.plans.common import checkpointed, job_folder, stream, sub, table, write_tagged
from eddy.plans.replays import reading_rows, replay
from eddy.plans.sql_common import VALID_READINGS_SQL
from eddy.sinks.files import append_new_lines
from eddy.streaming.batches import Output, run_to_completion
from eddy.streaming.current import CurrentTable

GIB = 1 << 30
MARCH_4_2024_MS = 1_709_510_400_000  # 2024-03-04 00:00 UTC, the reference time of the trend level


def readings(spark: SparkSession, root: str) -> DataFrame:
    return valid_readings(table(spark, root, "host_readings"))


def reading_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse readings; comma-free and null lines are dropped, malformed ones quarantined; return typed rows."""
    folder = job_folder(spark, "reading_ingest", out_dir)
    return write_tagged(tag_readings(table(spark, root, "host_readings")), folder, READING_COLUMNS, "raw_value")


READING_INGEST_SQL = VALID_READINGS_SQL


def host_reading_gaps(spark: SparkSession, root: str, min_gap_ms: int = 60_000) -> DataFrame:
    """Silences longer than ``min_gap_ms`` between consecutive distinct reading times of each host."""
    return consecutive_gaps(readings(spark, root), "host", "ts_ms", min_gap_ms)


HOST_READING_GAPS_SQL = f"""
SELECT host, prev AS gap_start_ms, ts_ms AS gap_end_ms, ts_ms - prev AS gap_ms FROM (
  SELECT host, ts_ms, lag(ts_ms) OVER (PARTITION BY host ORDER BY ts_ms) AS prev
  FROM (SELECT DISTINCT host, ts_ms FROM ({VALID_READINGS_SQL})))
WHERE prev IS NOT NULL AND ts_ms - prev > 60000
"""


def exact_mean(column: str) -> Column:
    """Mean of whole numbers as a double: their exact sum divided by their number."""
    return F.sum(F.col(column).cast("decimal(38,0)")).cast("double") / F.count(column)


def _hourly(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start_ms", hour_start_ms(F.col("ts_ms")))


def host_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per host and event hour: readings, min, max and mean free bytes."""
    return _hourly(readings(spark, root)).groupBy("host", "hour_start_ms").agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_free"), F.max("value").alias("max_free"),
        exact_mean("value").alias("mean_free"))


HOST_HOURLY_STATS_SQL = f"""
SELECT host, ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms, count(*) AS readings,
       min(value) AS min_free, max(value) AS max_free, avg(value) AS mean_free
FROM ({VALID_READINGS_SQL}) GROUP BY 1, 2
"""


def host_free_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per host and event hour: readings and approximate median and 95th percentile of free bytes."""
    q = _hourly(readings(spark, root)).groupBy("host", "hour_start_ms").agg(
        F.count(F.lit(1)).alias("readings"), sketches.approx_quantiles(F.col("value"), [0.5, 0.95]).alias("_q"))
    return q.select("host", "hour_start_ms", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def host_free_trend(spark: SparkSession, root: str, level_at_ms: int = MARCH_4_2024_MS) -> DataFrame:
    """Per host with at least two distinct times: least-squares slope (bytes per second) and level at ``level_at_ms``.

    Spark's regression aggregates update centred moments, so large epoch
    values do not cancel catastrophically.
    """
    r = readings(spark, root).select("host", F.col("ts_ms").cast("double").alias("x"), F.col("value").cast("double").alias("y"))
    fit = r.groupBy("host").agg(F.count(F.lit(1)).alias("readings"), F.min("x").alias("_lo"), F.max("x").alias("_hi"),
                                F.regr_slope("y", "x").alias("_b"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    fit = fit.filter(F.col("_lo") < F.col("_hi"))
    return fit.select("host", "readings", (F.col("_b") * 1000).alias("slope_bytes_per_s"),
                      (F.col("_my") + F.col("_b") * (F.lit(float(level_at_ms)) - F.col("_mx"))).alias("level_at_start"))


HOST_FREE_TREND_SQL = f"""
SELECT host, count(*) AS readings, regr_slope(value, ts_ms) * 1000 AS slope_bytes_per_s,
       avg(value) + regr_slope(value, ts_ms) * (1709510400000 - avg(ts_ms)) AS level_at_start
FROM (SELECT host, CAST(ts_ms AS DOUBLE) AS ts_ms, CAST(value AS DOUBLE) AS value FROM ({VALID_READINGS_SQL}))
GROUP BY host HAVING min(ts_ms) < max(ts_ms)
"""


def host_reading_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their host-hour mean.

    Group statistics are a partial aggregate (one row per host-hour, a hot
    host is pre-summed per task).  They are joined back on (host, hour):
    adaptive execution measures the materialised statistics and broadcasts
    them only when they are below its broadcast threshold, otherwise it keeps
    a shuffle join and splits a skewed host-hour partition.
    """
    r = _hourly(readings(spark, root))
    stats = r.groupBy("host", "hour_start_ms").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_sd"))
    stats = stats.filter(F.col("_sd") > 0)
    j = r.join(stats, ["host", "hour_start_ms"])
    z = (F.col("value") - F.col("_m")) / F.col("_sd")
    return j.filter(F.abs(F.col("value") - F.col("_m")) > threshold * F.col("_sd")).select(
        "record_id", "host", "hour_start_ms", "value", z.alias("z"))


HOST_READING_ANOMALIES_SQL = f"""
WITH r AS (SELECT *, ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms FROM ({VALID_READINGS_SQL})),
s AS (SELECT host, hour_start_ms, avg(value) AS m, stddev_pop(value) AS sd FROM r GROUP BY 1, 2)
SELECT r.record_id, r.host, r.hour_start_ms, r.value, (r.value - s.m) / s.sd AS z
FROM r JOIN s USING (host, hour_start_ms) WHERE s.sd > 0 AND abs(r.value - s.m) > 3 * s.sd
"""


def low_memory_windows(spark: SparkSession, root: str, size_ms: int = 60_000, below: int = GIB) -> DataFrame:
    """Host-minutes whose mean free bytes are below ``below``."""
    r = readings(spark, root).withColumn("window_start_ms", window_start_ms(F.col("ts_ms"), size_ms))
    g = r.groupBy("host", "window_start_ms").agg(F.count(F.lit(1)).alias("readings"),
                                                 exact_mean("value").alias("mean_free"))
    return g.filter(F.col("mean_free") < below)


LOW_MEMORY_WINDOWS_SQL = f"""
SELECT host, ts_ms - (ts_ms % 60000 + 60000) % 60000 AS window_start_ms, count(*) AS readings, avg(value) AS mean_free
FROM ({VALID_READINGS_SQL}) GROUP BY 1, 2 HAVING avg(value) < 1073741824
"""


def host_memory_incidents(spark: SparkSession, root: str, size_ms: int = 60_000, below: int = GIB) -> DataFrame:
    """Incidents of low memory: runs of a host's minutes with a mean below ``below``, until the next minute that is sound.

    Minutes without readings are skipped.  Low minutes with the same next sound minute are
    one incident; ``with_next`` finds that minute for pieces of a host's time.
    """
    minutes = readings(spark, root).groupBy("host", window_number(F.col("ts_ms"), size_ms).alias("minute")).agg(
        exact_mean("value").alias("mean"), F.min("value").alias("min_free"))
    low = with_next(minutes, "host", "minute", F.col("mean") >= below, "recovered").filter(F.col("mean") < below)
    incidents = low.groupBy("host", "recovered").agg(
        F.min("minute").alias("start"), F.count(F.lit(1)).alias("low_minutes"), F.min("min_free").alias("min_free"))
    size = F.lit(size_ms).cast("bigint")
    return incidents.select("host", F.try_multiply("start", size).alias("start_ms"), F.try_multiply("recovered", size).alias("recovered_ms"), "low_minutes", "min_free")


HOST_MEMORY_INCIDENTS_SQL = f"""
WITH m AS (SELECT host, ts_ms - (ts_ms % 60000 + 60000) % 60000 AS minute, avg(value) < 1073741824 AS low, min(value) AS min_free
           FROM ({VALID_READINGS_SQL}) GROUP BY 1, 2),
n AS (SELECT *, min(CASE WHEN NOT low THEN minute END) OVER (PARTITION BY host ORDER BY minute ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_ms FROM m)
SELECT host, min(minute) AS start_ms, recovered_ms, count(*) AS low_minutes, min(min_free) AS min_free FROM n WHERE low GROUP BY host, recovered_ms
"""


def host_memory_forecast(spark: SparkSession, root: str, horizon_ms: int = HOUR_MS) -> DataFrame:
    """Forecast each host's mean free bytes for the hour after its last reading hour.

    A least-squares line is fitted per host through its hourly means (each
    hour weighted equally, so bursts of readings do not dominate); the
    forecast is that line continued to the next hour, floored at zero.
    Hosts with a single hour get that hour's mean.
    """
    hourly = (_hourly(readings(spark, root)).groupBy("host", "hour_start_ms")
              .agg(F.avg(F.col("value").cast("double")).alias("mean_free")))
    x = (F.col("hour_start_ms") / F.lit(float(HOUR_MS)))
    fit = hourly.groupBy("host").agg(
        F.count(F.lit(1)).alias("hours"), F.max("hour_start_ms").alias("last_hour_start_ms"),
        F.regr_slope("mean_free", x).alias("_b"), F.avg(x).alias("_mx"), F.avg("mean_free").alias("_my"),
        F.max_by("mean_free", "hour_start_ms").alias("last_mean_free"))
    next_start = F.try_add(F.col("last_hour_start_ms"), F.lit(horizon_ms).cast("bigint"))
    at = next_start / F.lit(float(HOUR_MS))  # hours are placed by their start, as in the fit
    line = F.col("_my") + F.coalesce(F.col("_b"), F.lit(0.0)) * (at - F.col("_mx"))
    return fit.select("host", "hours", "last_hour_start_ms", "last_mean_free",
                      next_start.alias("forecast_hour_start_ms"),
                      F.greatest(line, F.lit(0.0)).alias("forecast_free"),
                      F.coalesce(F.col("_b"), F.lit(0.0)).alias("slope_bytes_per_hour"))


# Exact 2-second event-time means with late readings dropped ------------------------------------------

def _late_flagged(spark: SparkSession, root: str, window_ms: int) -> DataFrame:
    return flag_late(readings(spark, root).select("record_id", "ts_ms", "host", "value"), "record_id", "ts_ms", window_ms)


def windowed_host_mean(spark: SparkSession, root: str, window_ms: int = 2000, work_dir: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Integer mean free bytes per host per event-time window from the readings stream, late readings dropped.

    A reading is late when the last millisecond of its window is at or below the largest
    event time of any valid reading with a smaller ``record_id``.  A checkpoint is made every
    five seconds; neither the order of files nor a restart changes the means.  They are exact
    sums divided by counts, truncated toward zero, and are written once each as text lines
    ``start,end,host,mean`` to ``means`` in the work folder.  With a live ``source`` only
    windows that the watermark has passed are written; the others follow in a later run.
    """
    folder = job_folder(spark, "windowed_host_mean", work_dir)
    windows = replay(spark, reading_rows(source if source is not None else stream(spark, root, "host_readings")), folder, window_ms)
    means = checkpointed(windows.filter("used > 0").select("window_start_ms", "window_end_ms", F.col("name").alias("host"), "mean", "closed"))
    append_new_lines(means.filter("closed") if source is not None else means, ["window_start_ms", "window_end_ms", "host"], "mean", sub(folder, "means"))
    return means.drop("closed")


LATE_READINGS_BASE_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms,
             ts_ms - (ts_ms % 2000 + 2000) % 2000 AS window_start_ms FROM v)
SELECT *, COALESCE(window_start_ms + 2000 - 1 <= watermark_ms, false) AS late FROM w
"""

WINDOWED_HOST_MEAN_SQL = f"""
SELECT window_start_ms, window_start_ms + 2000 AS window_end_ms, host,
       CAST(trunc(sum(CAST(value AS HUGEINT)) / count(*)) AS BIGINT) AS mean
FROM ({LATE_READINGS_BASE_SQL}) WHERE NOT late GROUP BY window_start_ms, host
"""


def late_readings_report(spark: SparkSession, root: str, window_ms: int = 2000) -> DataFrame:
    """The valid readings the windowed mean drops as late, with the watermark that made them late."""
    late = _late_flagged(spark, root, window_ms).filter(F.col("late"))
    return late.select("record_id", "ts_ms", "host", "value", "window_start_ms", "watermark_ms")


LATE_READINGS_REPORT_SQL = f"""
SELECT record_id, ts_ms, host, value, window_start_ms, watermark_ms FROM ({LATE_READINGS_BASE_SQL}) WHERE late
"""


# Latest reading per host, kept current by a stream ------------------------------------------------------

LAST_READING_SCHEMA = "host string, ts_ms bigint, value bigint, record_id bigint"


def latest_reading_per_host(df: DataFrame) -> DataFrame:
    """Per host the reading with the largest ``ts_ms``, then the largest ``record_id``."""
    best = F.max_by(F.struct("ts_ms", "value", "record_id"), F.struct("ts_ms", "record_id")).alias("_b")
    return df.groupBy("host").agg(best).select("host", "_b.ts_ms", "_b.value", "_b.record_id")


def host_last_reading(spark: SparkSession, root: str, work_dir: str | None = None,
                      upsert: Callable[[DataFrame], None] | None = None, source: DataFrame | None = None) -> DataFrame:
    """Latest reading per host, kept by a stream as a table keyed by host; ``upsert`` gets the hosts that changed."""
    folder = job_folder(spark, "host_last_reading", work_dir)
    last = CurrentTable(spark, sub(folder, "last"), LAST_READING_SCHEMA, ["host"])

    def keep(batch: DataFrame, number: int) -> None:
        hosts = batch.select("host").distinct()
        earlier = last.read(before=number).join(hosts, "host", "left_semi")
        last.update(number, latest_reading_per_host(batch.unionByName(earlier)))
        if upsert is not None:
            upsert(last.changes(number))

    valid = valid_rows(tag_readings(source if source is not None else stream(spark, root, "host_readings")), ["host", "ts_ms", "value", "record_id"])
    run_to_completion(valid, sub(folder, "out"), [Output("last", keep=keep)], sub(folder, "checkpoint"))
    return last.read()


HOST_LAST_READING_SQL = f"""
SELECT host, arg_max(ts_ms, (ts_ms, record_id)) AS ts_ms, arg_max(value, (ts_ms, record_id)) AS value,
       arg_max(record_id, (ts_ms, record_id)) AS record_id
FROM ({VALID_READINGS_SQL}) GROUP BY host
"""


def encoded_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings encoded as ``epochMillis,host,freeBytes`` payloads."""
    r = readings(spark, root)
    return r.select("record_id", F.concat_ws(",", F.col("ts_ms").cast("string"), F.col("host"),
                                             F.col("value").cast("string")).alias("value"))


def publish_readings(spark: SparkSession, root: str, publish: Callable[[DataFrame], None]) -> DataFrame:
    """Encode valid readings and hand them to ``publish`` (for example a keyless topic writer); return the payloads."""
    payloads = encoded_readings(spark, root)
    publish(payloads.select("value"))
    return payloads


PUBLISH_READINGS_SQL = f"SELECT record_id, CAST(ts_ms AS VARCHAR) || ',' || host || ',' || CAST(value AS VARCHAR) AS value FROM ({VALID_READINGS_SQL})"
