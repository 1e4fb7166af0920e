"""Publishing rows as keyless messages to a Kafka topic (needs the Spark Kafka connector)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def messages_of(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``value_col`` as the text the connector sends; without a key the broker spreads messages evenly."""
    return df.select(F.col(value_col).cast("string").alias("value"))


def publish_to_topic(df: DataFrame, servers: str, topic: str, value_col: str = "value",
                     options: dict[str, str] | None = None) -> None:
    """Send ``value_col`` of every row as one message without a key."""
    (messages_of(df, value_col).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .options(**(options or {})).save())
