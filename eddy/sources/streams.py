"""Streaming readers.

The jobs read message topics and text sockets.  A table captured from a topic
is read as a file stream with the same columns, so the very same transforms run
on live topics and on captured logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_folder(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream all Parquet files of table ``name`` under ``root``.

    The table may be a folder of part files, of which new ones are picked up as
    they land, or one file.  Spark streams folders only, so a single file is
    reached through its folder with a filter on the file's name.
    """
    path = f"{root}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").option("recursiveFileLookup", "false").parquet(root)


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as ``(record_id, kafka_partition, arrival_ts, value)``.

    ``record_id`` combines partition and offset so that it is unique per
    message; ``arrival_ts`` is the broker timestamp.  Needs the Spark Kafka
    connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return topic_rows(reader.load())


def topic_rows(raw: DataFrame) -> DataFrame:
    """The connector's columns as ``(record_id, kafka_partition, arrival_ts, value)``."""
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as ``(arrival_ts, line)``.

    The socket source is not replayable, so it suits interactive use only; a
    production job reads the same lines from a topic or a file stream.
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", "true").load())
    return socket_rows(raw)


def socket_rows(raw: DataFrame) -> DataFrame:
    """The socket source's columns as ``(arrival_ts, line)``."""
    return raw.select(F.col("timestamp").alias("arrival_ts"), F.col("value").alias("line"))
