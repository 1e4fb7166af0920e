"""Row-level stream plumbing: prefixes, keys, parity filters, route labels and typed merges.

All of these are projections or filters, so they run unchanged on batch and
streaming DataFrames and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_even(n: Column) -> Column:
    """``n % 2 == 0``; Spark's ``%`` keeps the dividend's sign, so odd is tested as ``!= 0``."""
    return (n % 2) == 0


def keep_even(df: DataFrame, col: str = "n") -> DataFrame:
    return df.filter(is_even(F.col(col)))


def square(df: DataFrame, col: str = "n") -> DataFrame:
    """Replace ``col`` by its square as a 64-bit integer."""
    c = F.col(col).cast("bigint")
    return df.withColumn(col, c * c)


def with_prefix(df: DataFrame, col: str, prefix: str, out: str = "value") -> DataFrame:
    """``out`` = ``prefix`` followed by ``col`` as text."""
    return df.select(F.concat(F.lit(prefix), F.col(col).cast("string")).alias(out))


def keyed(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Pair every value with the constant key ``key`` as ``(key, value)``."""
    return df.select(F.lit(key).alias("key"), F.col(value_col).alias("value"))


def parity_routes(n: Column) -> Column:
    """The route labels of a number: ``["even"]`` or ``["odd"]``."""
    return F.array(F.when(is_even(n), F.lit("even")).otherwise(F.lit("odd")))


def with_routes(df: DataFrame, labeler=parity_routes, col: str = "n", out: str = "routes") -> DataFrame:
    """Attach an array of route labels to every row; a row may carry several labels."""
    return df.withColumn(out, labeler(F.col(col)))


def pick_route(df: DataFrame, label: str, routes: str = "routes") -> DataFrame:
    """Rows carrying ``label``."""
    return df.filter(F.array_contains(F.col(routes), label))


def pick_routes(df: DataFrame, labels: list[str], routes: str = "routes") -> DataFrame:
    """Rows carrying any of ``labels``, each row once however many labels it matches."""
    wanted = F.array(*[F.lit(x) for x in labels])
    return df.filter(F.arrays_overlap(F.col(routes), wanted))


def merge_typed(left: DataFrame, left_side: str, right: DataFrame, right_side: str) -> DataFrame:
    """Union two differently typed inputs into one stream tagged by ``side``.

    Each input keeps its own typed columns and the other side's columns are
    null, so a long and a string never have to share one column.
    """
    return (left.withColumn("side", F.lit(left_side))
            .unionByName(right.withColumn("side", F.lit(right_side)), allowMissingColumns=True))
