"""Approximate aggregates for dashboards over very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches per task, so the shuffle carries one small sketch per group and task
instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% (16 KiB per group).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: Column, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """An array with one value of ``col`` per quantile in ``qs``; each is an actual input value."""
    return F.percentile_approx(col, qs, accuracy)
