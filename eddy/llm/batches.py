"""Arrow batches of texts in pieces of bounded size, and words as numpy arrays.

A word is a run of characters other than the six ASCII white-space ones, so
words can be found in the UTF-8 bytes of a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eddy.workers import release_memory

#: Rows go to Python in batches of about this size, of which an executor and its workers hold several at a time.
BATCH_BYTES = 11 << 20
CHUNK_BYTES = 4 << 20
_RUNS_AT_ONCE = 1 << 18
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` in less memory.

    Sets the session's limit on the bytes of a batch to ``BATCH_BYTES``, unless it has
    one of its own.  Workers outlive their tasks and wait next to those of later
    steps, so each returns the memory that it no longer uses.
    """
    conf = rows.sparkSession.conf
    if conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return rows.mapInArrow(run, schema)


def chunks(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with at most ``max_bytes`` of text each, or a single longer text."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
        start = 0
        while start < len(column):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """Words of several texts: a 64-bit hash of each, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    begin: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (the finishing steps of the SplitMix generator)."""
    z = values.astype(np.uint64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def hash_words(texts: pa.StringArray) -> Words:
    """Hashes of the words of each text, A-Z read as a-z; a null text has none."""
    n = len(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int32, n + 1, texts.offset * 4).astype(np.int64)
    if n == 0 or ends[-1] == ends[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(n + 1, np.int64))
    raw = np.frombuffer(texts.buffers()[2], np.uint8, ends[-1] - ends[0], ends[0])
    ends = ends - ends[0]
    inside = ~_SPACES[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(raw)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(n + 1, np.int64))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))), axis=0) if starts[0] == 0 else \
        np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(raw)]))))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _ODD))
    values = (_FOLD[raw].astype(np.uint64) + np.uint64(1)) * powers[place]
    values[~inside] = 0
    return Words(mix(np.add.reduceat(values, starts)), np.searchsorted(starts, ends))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices starts[0], starts[0]+1, ... of ``lengths[0]`` entries, then those of the next run, and so on."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def joined_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs of ``values`` whose numbers are in ``order``, one after the other; only some of their places are in memory at once."""
    return np.concatenate([values[ragged(starts[some], lengths[some])] for some in np.array_split(order, len(order) // _RUNS_AT_ONCE + 1)])
