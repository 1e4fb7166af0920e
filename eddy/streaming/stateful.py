"""Running counts: every occurrence of a key with the number of occurrences so far.

Counts are summed with a partial aggregate, then each key's range of new counts is
cut into chunks that are spread over tasks before they are expanded, so even a key
holding a third of all rows is emitted in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.streaming.batches import Output
from eddy.streaming.current import CurrentTable


def expand_counts(counts: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """``(word, cnt)`` with ``cnt`` from ``before + 1`` to ``before + new`` for every row of ``(word, before, new)``."""
    first = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(new - 1) div {chunk}"))).alias("part")
    spread = counts.select("word", "before", "new", first).repartition("word", "part")
    low = F.col("before") + F.col("part") * chunk + 1
    high = F.col("before") + F.least((F.col("part") + 1) * chunk, F.col("new"))
    return spread.select("word", F.explode(F.sequence(low, high)).alias("cnt"))


def running_counts_batch(tokens: DataFrame, key: str = "word", chunk: int = 1 << 20) -> DataFrame:
    """``(word, cnt)`` with ``cnt`` = 1..k for a key seen k times."""
    counts = tokens.groupBy(F.col(key).alias("word")).agg(F.count(F.lit(1)).alias("new"))
    return expand_counts(counts.withColumn("before", F.lit(0).cast("bigint")), chunk)


def counts_with_carry(table: CurrentTable) -> Callable[[DataFrame, int], DataFrame]:
    """A batch preparation step: tokens of one micro-batch to ``(word, before, new)``, where ``before`` counts earlier batches.

    ``table`` holds ``(word, cnt)`` as counted so far.
    """
    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        new = batch.groupBy("word").agg(F.count(F.lit(1)).alias("new"))
        both = new.withColumn("before", F.lit(0).cast("bigint")).unionByName(
            table.read(before=batch_id).select("word", F.lit(0).cast("bigint").alias("new"), F.col("cnt").alias("before")))
        return both.groupBy("word").agg(F.sum("before").alias("before"), F.sum("new").alias("new")).filter("new > 0")
    return prepare


def new_counts_output(table: CurrentTable) -> Output:
    """An output that keeps the counts after each batch prepared by ``counts_with_carry``."""
    return Output(table.path, project=lambda b: b.select("word", (F.col("before") + F.col("new")).alias("cnt")),
                  keep=lambda rows, batch: table.update(batch, rows))
