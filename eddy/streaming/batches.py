"""Exactly-once, multi-output micro-batch sinks.

``foreachBatch`` lets one streaming query feed several outputs (a Parquet
table, text files, the console) from a single read of the source, but Spark
only promises at-least-once for it: after a failure a micro-batch can run
again.  This module makes such outputs exactly-once without ever deleting
anything:

* every output of batch ``b`` goes to a fresh folder ``<name>/batch=b/attempt=a``;
* after all outputs are written, ``a`` is put into partition ``b`` of a ``_commits`` table;
* a batch that has such a partition is skipped when it is replayed;
* readers keep only committed ``(batch, attempt)`` folders, with a semi-join.

An attempt that died before its commit leaves an orphan folder that no reader
sees.  Outputs that hold one current row per key are kept by ``eddy.streaming.current``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

COMMITS = "_commits"


@dataclass
class Output:
    """One output of a micro-batch.

    The batch (or ``project(batch)``) is written under ``name`` in format
    ``fmt``.  ``action``, when given, is a side effect run on the same rows
    before the batch commits (for example a push to an external store); it is
    repeated if the batch is replayed, so it is at-least-once.  ``keep``, when
    given, stores the batch instead, under its number, and must do so only once.
    """
    name: str
    fmt: str = "parquet"
    project: Callable[[DataFrame], DataFrame] | None = None
    action: Callable[[DataFrame], None] | None = None
    keep: Callable[[DataFrame, int], None] | None = None


def _committed(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("attempt string, batch long").parquet(os.path.join(root, COMMITS))
    except AnalysisException:
        return None


def _is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    files = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, COMMITS, f"batch={batch_id}", "*.parquet"))
    return len(files.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(files) or []) > 0


def batch_writer(root: str, outputs: list[Output], console_rows: int = 0,
                 prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``outputs`` of every batch exactly once under ``root``.

    ``prepare``, when given, turns the micro-batch and its number into the rows all
    outputs share; it runs once per attempt and may read what earlier batches kept.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _is_committed(spark, root, batch_id):
            return
        attempt = "a" + uuid.uuid4().hex
        if prepare is not None:
            batch = prepare(batch, batch_id)
        batch.persist()
        try:
            for out in outputs:
                data = out.project(batch) if out.project else batch
                if out.keep is not None:
                    out.keep(data, batch_id)
                    continue
                if out.action is not None:
                    out.action(data)
                path = os.path.join(root, out.name, f"batch={batch_id}", f"attempt={attempt}")
                data.write.format(out.fmt).mode("errorifexists").save(path)
            spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string").coalesce(1) \
                .write.mode("append").partitionBy("batch").parquet(os.path.join(root, COMMITS))
            if console_rows:
                print(f"-------------------------------------------\nBatch: {batch_id}\n"
                      f"-------------------------------------------")
                batch.show(console_rows, truncate=False)
        finally:
            batch.unpersist()
    return handle


def run_batches(stream: DataFrame, root: str, outputs: list[Output], checkpoint: str,
                output_mode: str = "append", console_rows: int = 0, available_now: bool = True,
                processing_time: str | None = None, query_name: str | None = None,
                prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Start ``stream`` with the exactly-once batch writer; bounded runs use ``availableNow``."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(root, outputs, console_rows, prepare)))
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_completion(stream: DataFrame, root: str, outputs: list[Output], checkpoint: str,
                      output_mode: str = "append", console_rows: int = 0,
                      prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> None:
    """Process everything currently available, then stop; raises the query's error if it failed."""
    query = run_batches(stream, root, outputs, checkpoint, output_mode, console_rows, available_now=True,
                        prepare=prepare)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def catch_up(query: StreamingQuery) -> None:
    """Let a query that keeps running process everything available, then stop it; raises its error if it failed."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_to_files(streams: dict[str, DataFrame], folder: str, checkpoints: str, formats: dict[str, str] | None = None,
                 every: str | None = None) -> None:
    """Write each stream to its own folder with Spark's file sink, which neither loses nor repeats rows.

    Everything available is processed, in batches ``every`` so often if given.  Readers of
    the folders see finished batches only.
    """
    queries = []
    for name, stream in streams.items():
        writer = stream.writeStream.format((formats or {}).get(name, "parquet")).option("checkpointLocation", os.path.join(checkpoints, name))
        queries.append(writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start(os.path.join(folder, name)))
    for query in queries:
        catch_up(query)


def read_committed(spark: SparkSession, root: str, name: str, schema: StructType, fmt: str = "parquet",
                   keep_batch: bool = False) -> DataFrame:
    """Rows of output ``name`` from committed batches only."""
    commits = _committed(spark, root)
    path = os.path.join(root, name)
    if commits is None:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch", F.lit(None).cast("long")) if keep_batch else empty
    data = (spark.read.format(fmt).option("basePath", path).load(path)
            .withColumn("batch", F.col("batch").cast("long")).withColumn("attempt", F.col("attempt").cast("string")))
    kept = data.join(commits, ["batch", "attempt"], "left_semi")
    cols = [f.name for f in schema.fields] + (["batch"] if keep_batch else [])
    return kept.select(*cols)
