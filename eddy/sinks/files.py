"""Text and delimited file output.

Spark's CSV writer quotes empty values and values holding the separator, so
delimited lines are built with ``concat_ws`` and written with the text writer,
which writes every line exactly as given.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def delimited_line(cols: list[str], sep: str = " ") -> F.Column:
    """One text line of ``cols`` joined by ``sep``; nulls are written as the text ``null``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def write_lines(df: DataFrame, line: F.Column, path: str, num_files: int | None = None) -> None:
    """Write one text line per row to the new folder ``path``; ``num_files`` fixes the file count."""
    out = df.select(line.alias("value"))
    if num_files:
        out = out.repartition(num_files)
    out.write.mode("errorifexists").text(path)


def append_new_lines(df: DataFrame, keys: list[str], value: str, path: str) -> None:
    """Write a comma-separated line of ``keys`` and ``value`` for every row whose keys have no line below ``path`` yet.

    ``value`` holds no comma.  A run that was cut short is completed by the next one.
    """
    spark = df.sparkSession
    rows = df.select(delimited_line(keys, ",").alias("key"), delimited_line([*keys, value], ",").alias("value"))
    written = spark.read.schema("value string").option("recursiveFileLookup", "true").option("lineSep", "\n")
    try:
        known = written.text(path).select(F.regexp_replace("value", ",[^,]*$", "").alias("key"))
        rows = rows.join(known, "key", "left_anti")
    except AnalysisException:  # nothing has been written yet
        pass
    rows.select("value").write.mode("append").text(path)


def write_lines_counted(df: DataFrame, line: F.Column, path: str) -> int:
    """Write one text line per row and return the number written, counted during the same pass."""
    obs = Observation("lines_written")
    df.select(line.alias("value")).observe(obs, F.count(F.lit(1)).alias("num_lines")).write.mode(
        "errorifexists").text(path)
    return int(obs.get["num_lines"])


def read_lines(spark, path: str) -> DataFrame:
    return spark.read.text(path)
