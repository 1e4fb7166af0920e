"""Broadcast lookups.

A lookup table is first reduced to one row per key (the latest load wins), so
a join can never multiply probe rows.  Spark decides by its size in bytes whether
to broadcast it; a shuffle join splits a hot probe key at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def latest_per_key(dim: DataFrame, key: str, order_col: str, value_cols: list[str]) -> DataFrame:
    """One row per non-null ``key``: the values of the row with the largest ``order_col``."""
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order_col)).alias("_latest")
    return (dim.filter(F.col(key).isNotNull()).groupBy(key).agg(latest)
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols]))


def lookup_left(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left-join ``facts`` to a one-row-per-key ``dim``; every fact row appears exactly once.

    Null fact keys never match.  Spark broadcasts ``dim`` if its size in bytes is
    below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    renamed = dim.withColumnRenamed(dim_key, "_lookup_key")
    joined = facts.join(renamed, facts[fact_key] == renamed["_lookup_key"], "left")
    return joined.drop("_lookup_key")
