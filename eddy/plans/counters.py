"""Jobs over numbers from parallel counter tasks (table ``counter_ticks``).

These are projections and filters, so each runs as one pipelined stage on a
table or a stream; routed rows carry an array of labels, so a row matching
several labels is still emitted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.routing import keep_even, merge_typed, pick_route, pick_routes, square, with_routes
from eddy.plans.common import job_folder, stream, sub, table
from eddy.streaming.batches import run_to_files


def even_squares(spark: SparkSession, root: str) -> DataFrame:
    """The square of every even counter value, per tick."""
    return square(keep_even(table(spark, root, "counter_ticks").select("tick_id", "n")))


EVEN_SQUARES_SQL = "SELECT tick_id, n * n AS n FROM counter_ticks WHERE n % 2 = 0"

def _ticks(spark: SparkSession, root: str, source: DataFrame | None) -> DataFrame:
    return (source if source is not None else stream(spark, root, "counter_ticks")).select("tick_id", "n")


def _shown(rows: DataFrame, console_rows: int) -> DataFrame:
    if console_rows:
        rows.show(console_rows, truncate=False)
    return rows


def stream_filter_to_files(spark: SparkSession, root: str, work_dir: str | None = None, console_rows: int = 20,
                           source: DataFrame | None = None) -> DataFrame:
    """Keep even values from all counter tasks as a stream; write each as a text line to ``lines``, print, and keep the rows.

    A restart from the checkpoint neither loses nor repeats written values.
    """
    folder = job_folder(spark, "stream_filter_to_files", work_dir)
    evens = keep_even(_ticks(spark, root, source))
    run_to_files({"lines": evens.select(F.col("n").cast("string").alias("value")), "ticks": evens}, sub(folder, "out"), sub(folder, "checkpoint"), {"lines": "text"})
    return _shown(spark.read.schema(evens.schema).parquet(sub(folder, "out/ticks")), console_rows)


STREAM_FILTER_TO_FILES_SQL = "SELECT tick_id, n FROM counter_ticks WHERE n % 2 = 0"


def routed(df: DataFrame) -> DataFrame:
    """Ticks with their route labels (``even`` or ``odd``)."""
    return with_routes(df.select("tick_id", "n"))


def stream_route(spark: SparkSession, root: str, work_dir: str | None = None, console_rows: int = 20, source: DataFrame | None = None) -> DataFrame:
    """Label every streamed tick with its route, printed to the console and kept."""
    folder = job_folder(spark, "stream_route", work_dir)
    labelled = routed(_ticks(spark, root, source)).select("tick_id", F.col("routes")[0].alias("route"), "n")
    run_to_files({"routed": labelled}, sub(folder, "out"), sub(folder, "checkpoint"))
    return _shown(spark.read.schema(labelled.schema).parquet(sub(folder, "out/routed")), console_rows)


STREAM_ROUTE_SQL = "SELECT tick_id, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS route, n FROM counter_ticks"


def route_pick(spark: SparkSession, root: str, label: str = "odd") -> DataFrame:
    """Ticks carrying the route ``label``."""
    return pick_route(routed(table(spark, root, "counter_ticks")), label).select("tick_id", "n")


ROUTE_PICK_SQL = "SELECT tick_id, n FROM counter_ticks WHERE n % 2 <> 0"


def route_union(spark: SparkSession, root: str, labels: tuple[str, ...] = ("odd", "even")) -> DataFrame:
    """Ticks carrying any of ``labels``, each once, with its route."""
    picked = pick_routes(routed(table(spark, root, "counter_ticks")), list(labels))
    return picked.select("tick_id", F.col("routes")[0].alias("route"), "n")


ROUTE_UNION_SQL = STREAM_ROUTE_SQL

def stream_merge(spark: SparkSession, root: str, work_dir: str | None = None, console_rows: int = 20, numbers: DataFrame | None = None,
                 texts: DataFrame | None = None) -> DataFrame:
    """Merge a number stream and a text stream of counter ticks, each side mapped separately."""
    folder = job_folder(spark, "stream_merge", work_dir)
    left = _ticks(spark, root, numbers).select("tick_id", F.col("n").alias("num"))
    right = _ticks(spark, root, texts).select("tick_id", F.concat(F.lit("str_"), F.col("n").cast("string")).alias("text"))
    merged = merge_typed(left, "num", right, "text").select("side", "tick_id", "num", "text")
    run_to_files({"merged": merged}, sub(folder, "out"), sub(folder, "checkpoint"))
    return _shown(spark.read.schema(merged.schema).parquet(sub(folder, "out/merged")), console_rows)


STREAM_MERGE_SQL = """
SELECT 'num' AS side, tick_id, n AS num, CAST(NULL AS VARCHAR) AS text FROM counter_ticks
UNION ALL
SELECT 'text' AS side, tick_id, CAST(NULL AS BIGINT) AS num, 'str_' || CAST(n AS VARCHAR) AS text FROM counter_ticks
"""


def task_counter_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per counter task: ticks, highest value, distinct values, values repeated after restarts, first and last tick."""
    t = table(spark, root, "counter_ticks")
    g = t.groupBy("source_task").agg(
        F.count(F.lit(1)).alias("ticks"), F.max("n").alias("max_n"), F.countDistinct("n").alias("distinct_n"),
        F.min("emitted_at").alias("first_at"), F.max("emitted_at").alias("last_at"))
    return g.select("source_task", "ticks", "max_n", "distinct_n", (F.col("ticks") - F.col("distinct_n")).alias("repeated"),
                    "first_at", "last_at")


TASK_COUNTER_PROGRESS_SQL = """
SELECT source_task, count(*) AS ticks, max(n) AS max_n, count(DISTINCT n) AS distinct_n,
       count(*) - count(DISTINCT n) AS repeated, min(emitted_at) AS first_at, max(emitted_at) AS last_at
FROM counter_ticks GROUP BY source_task
"""

