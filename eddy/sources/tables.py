"""Parquet tables stored as ``<root>/<name>.parquet``.

Reads are lazy: Catalyst prunes columns and pushes filters into the scan, so
a job that uses two columns of a table reads only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root`` as a batch DataFrame."""
    return spark.read.parquet(table_path(root, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line in column ``line``; no header handling."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_whole_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(file, number, line)``: the line's place in its file, from 0.  Only line feeds end a line.

    Files are read in blocks by many tasks.  Within a block, lines have consecutive ids; the
    lines of earlier blocks are added.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"))
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    ahead = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file", "block", (F.coalesce(F.sum("lines").over(ahead), F.lit(0)) - F.col("first")).alias("shift"))
    # each line has exactly one block, so Spark leaves this join and its scan out where numbers are not used
    return lines.join(before, ["file", "block"], "left").select("file", (F.col("id") + F.col("shift")).alias("number"), "line")


def first_of_equal_files(lines: DataFrame) -> DataFrame:
    """One ``file`` of every group with equal text, the smallest name, from rows as ``read_whole_lines`` gives them.

    Equal texts have as many lines and the same sums of two hashes over their numbered lines.
    """
    one, other = F.xxhash64("number", "line"), F.xxhash64("line", "number")
    sums = [F.sum(value.cast("decimal(38,0)")) for value in (one, other)]
    texts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), *[total.alias(f"sum{i}") for i, total in enumerate(sums)])
    return texts.groupBy("lines", "sum0", "sum1").agg(F.min("file").alias("file")).select("file")
