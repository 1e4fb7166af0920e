"""Collapsing redelivered payloads.

Grouping by the payload uses only aggregates with a map-side partial step
(``min``, ``min_by``, ``count``), so a payload redelivered many times is
reduced inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, value_col: str = "value", id_col: str = "record_id",
                    ts_col: str = "arrival_ts") -> DataFrame:
    """One row per distinct non-null payload with its first id, that row's time and the copy count."""
    return (df.filter(F.col(value_col).isNotNull())
            .groupBy(value_col)
            .agg(F.min(id_col).alias("first_record_id"),
                 F.min_by(F.col(ts_col), F.col(id_col)).alias("first_arrival"),
                 F.count(F.lit(1)).alias("copies")))
