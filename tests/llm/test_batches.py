"""Rows on their way to Python workers, and the memory that workers keep."""

import re

import numpy as np
import pyarrow as pa

from eddy.llm.batches import BATCH_BYTES, map_batches
from eddy.workers import release_memory

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([len(batch)])], ["bytes", "rows"])


def test_long_texts_reach_workers_in_bounded_batches(spark):
    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    found = map_batches(texts, sizes, "bytes bigint, rows bigint").collect()
    assert sum(row.rows for row in found) == 40
    assert max(row.bytes for row in found) <= BATCH_BYTES + 1_100_000


def test_a_limit_of_the_session_stays(spark):
    before = spark.conf.get(LIMIT, None)
    spark.conf.set(LIMIT, "3000000")
    try:
        texts = spark.range(0, 10, 1, 1).selectExpr("repeat('x', 1000000) AS text")
        assert max(row.bytes for row in map_batches(texts, sizes, "bytes bigint, rows bigint").collect()) <= 4_100_000
        assert spark.conf.get(LIMIT) == "3000000"
    finally:
        spark.conf.unset(LIMIT) if before is None else spark.conf.set(LIMIT, before)


def test_freed_memory_is_returned():
    def held() -> int:
        with open("/proc/self/smaps_rollup") as file:
            return int(re.search(r"\nPss_Anon:\s+(\d+)", file.read())[1]) >> 10

    # small arrays of which every fiftieth stays keep the C library from shrinking its heap by itself
    arrays = [np.ones(10_000, np.uint8) for _ in range(20_000)]
    kept = arrays[::50]
    del arrays
    before = held()
    release_memory()
    assert before - held() > 50 and len(kept) == 400
