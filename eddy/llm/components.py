"""Connected components of a graph given as a table of links, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.session import new_work_dir, work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there: lost executors cost no recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node with a link: root is the smallest node that links lead to.

    Nodes are of one orderable type; repeated links, links to the node itself and
    links with a null count as none.  Each round hangs every node's neighbours on
    the smallest of them, first for larger neighbours, then for smaller ones, so
    the number of rounds grows with the logarithm of the number of nodes.  Minima
    are computed before the shuffle, so no task holds all links of a node.
    """
    stars = checkpointed(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                         .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    known = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == known or state[0] == 0:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        known = state
        both = stars.union(stars.select("low", "high")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.min("next").alias("best")).withColumn("best", F.least("node", "best"))
        large = both.filter("next > node").join(lowest, "node").select(F.col("next").alias("node"), F.col("best").alias("next")).distinct()
        lowest = large.groupBy("node").agg(F.min("next").alias("best"))
        small = large.join(lowest, "node")
        stars = checkpointed(small.select(F.explode(F.array(
            F.struct(F.col("next").alias("high"), F.col("best").alias("low")),
            F.struct(F.col("node").alias("high"), F.col("best").alias("low")))).alias("x"))
            .select("x.*").filter("high != low").distinct())


def stored(df: DataFrame) -> DataFrame:
    """``df`` read back from a table written to the shared work folder, which takes less room than a checkpoint."""
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the filter of ``likely_among``, in blocks of 32,768.
_FILTER_BLOCKS = 256


def likely_among(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is a value of ``wanted``'s only column, and some others.

    Tells them by a bitmap of one megabyte, whatever the number of values, before rows are
    shuffled for a join.  The more values there are, the more other rows stay; none is lost.
    """
    def slot(value: str) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(_FILTER_BLOCKS << 15)).cast("int")

    low = (1 << 15) - 1
    marks = wanted.toDF("_value").select(slot("_value").alias("_slot")).groupBy(F.shiftright("_slot", 15).alias("_block")).agg(
        F.bitmap_construct_agg(F.col("_slot").bitwiseAND(F.lit(low))).alias("_bits"))
    bit = F.col("_slot").bitwiseAND(F.lit(low))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.lit([1 << i for i in range(8)]), bit.bitwiseAND(F.lit(7)) + 1)
    keyed = rows.withColumn("_slot", slot(column)).withColumn("_block", F.shiftright("_slot", 15))
    return keyed.join(F.broadcast(marks), "_block").filter(byte.bitwiseAND(mask) > 0).select(*rows.columns)
