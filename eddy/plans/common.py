"""Helpers shared by the jobs: reading inputs and choosing output folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eddy.session import new_work_dir, work_root
from eddy.sources.streams import read_table_stream
from eddy.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Upper bound on files per micro-batch, so a catch-up run over a large capture
# proceeds in bounded batches instead of one batch holding everything.
MAX_FILES_PER_TRIGGER = 256


def stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    return read_table_stream(spark, root, name, max_files_per_trigger)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder (reliable, lineage cut).

    Used for small aggregates that a job reads twice, for example once for a
    scalar threshold and once for the result, so the raw input is parsed once.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, job: str, folder: str | None) -> str:
    """``folder`` when given (to resume a stream from its checkpoint), else a fresh work folder."""
    return folder or new_work_dir(spark, job)


def sub(folder: str, name: str) -> str:
    return os.path.join(folder, name)


def write_tagged(tagged: DataFrame, folder: str, typed: list[str], raw_col: str) -> DataFrame:
    """Write a tagged ingest in one pass and return its typed rows, read back from the written table.

    Valid and invalid rows go to ``status=valid`` and ``status=invalid`` of one
    table partitioned by status; silently dropped rows are not written.  The
    raw text is kept only for invalid rows (the quarantine), with its reason.
    """
    from pyspark.sql import functions as F
    from eddy.operators.ingest import DROPPED, INVALID, VALID
    out = tagged.filter(F.col("status") != DROPPED).select(
        *typed, F.when(F.col("status") == INVALID, F.col(raw_col)).alias(raw_col), "reason", "status")
    path = sub(folder, "ingest")
    out.write.partitionBy("status").mode("errorifexists").parquet(path)
    written = tagged.sparkSession.read.schema(out.schema).parquet(path)
    return written.filter(F.col("status") == VALID).select(*typed)


def read_quarantine(spark: SparkSession, folder: str, ids: list[str], raw_col: str) -> DataFrame:
    """The quarantined rows written by ``write_tagged``: ids, raw text and reason."""
    from pyspark.sql import functions as F
    from eddy.operators.ingest import INVALID
    data = spark.read.parquet(sub(folder, "ingest"))
    return data.filter(F.col("status") == INVALID).select(*ids, raw_col, "reason")
