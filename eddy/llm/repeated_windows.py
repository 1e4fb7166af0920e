"""Windows of bytes that an earlier document has too, found by a radix sort of suffixes.

Whether two suffixes share their first ``length`` bytes is all that matters, so they are
ordered through that depth only, most significant digit first, and a digit is looked at
only where the ones before it left suffixes tied:

1. The first digit of a suffix is the smallest (by hash) short piece within its window.
   Neighbouring windows mostly share it, so a stretch of up to half a window's length of
   suffixes is sent once.  A stretch that occurs as a whole in an earlier document is done.
2. Suffixes whose piece also lies in another stretch are ordered by their whole window.
   Equal groups are then exactly the repeated windows.

Documents are dealt to chunks of bounded size in the order of their ids.  A chunk sends
each key once, however often it occurs in it, and a key that an earlier chunk sent too is
repeated; what a common passage costs therefore does not depend on how common it is.
Keys are 64-bit hashes, parted by further bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.batches import mix, ragged

CHUNK_BYTES = 8 << 20
#: Windows examined at once; arrays of this length stay in a processor's cache.
_SLICE = 1 << 16
_ODD = 0x9E3779B97F4A7C15
_UPPER = np.uint64(0xFFFFFFFF00000000)
_32 = np.uint64(32)
#: Chunks whose keys meet in one task.
_CHUNKS_PER_PART = 4
_REPLY = "chunk int, digit int, part int, flags binary"


def window_hashes(raw: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, a 64-bit hash of every run of so many bytes, put together from runs of powers of two."""
    runs, size = {1: raw.astype(np.uint64) + np.uint64(1)}, 1
    power = {n: np.uint64(pow(_ODD, n, 1 << 64)) for n in (1 << i for i in range(max(lengths).bit_length()))}
    while 2 * size <= max(lengths):
        runs[2 * size] = runs[size][:-size] * power[size] + runs[size][size:]
        size *= 2
    found = []
    for length in lengths:
        out, done = None, 0
        for size in sorted(runs, reverse=True):
            if done + size <= length:
                places = len(raw) - done - size + 1
                out = runs[size][:places] if out is None else out[:places] * power[size] + runs[size][done:done + places]
                done += size
        found.append(mix(out))
    return found


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size, low = 1, values
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    return np.minimum(low[:len(values) - width + 1], low[width - size:]) if size < width else low


class Stretches(NamedTuple):
    """Runs of neighbouring windows with the same smallest piece, and the hash of every window."""

    piece: np.ndarray
    content: np.ndarray
    first: np.ndarray
    count: np.ndarray
    windows: np.ndarray


def stretches(raw: np.ndarray, ends: np.ndarray, length: int) -> Stretches:
    """The stretches of documents that lie one after another in ``raw``; no window crosses an end."""
    places = max(0, len(raw) - length + 1)
    crossing = np.zeros(len(raw) + 1, np.int32)
    np.add.at(crossing, np.maximum(ends - length + 1, 0), 1)
    np.add.at(crossing, ends, -1)
    inside = np.cumsum(crossing)[:places] == 0
    piece_length = max(1, length // 2 - 1, length - 62)
    parts, windows = [], np.zeros(places, np.uint64)
    for at in range(0, places, _SLICE):
        pieces, whole = window_hashes(raw[at:at + _SLICE + length - 1], piece_length, length)
        # the place in the last bits tells equal pieces of one window apart
        marked = (pieces & ~np.uint64(63)) | (np.arange(len(pieces), dtype=np.uint64) & np.uint64(63))
        smallest, valid = sliding_min(marked, length - piece_length + 1), inside[at:at + _SLICE]
        change = smallest[1:] != smallest[:-1]
        first = np.flatnonzero(valid & np.append(True, change | ~valid[:-1]))
        last = np.flatnonzero(valid & np.append(change | ~valid[1:], True))
        count = last - first + 1
        content = mix(whole[first] * np.uint64(3) + whole[last] * np.uint64(5) + count.astype(np.uint64))
        parts.append((mix(smallest[first] >> np.uint64(6)), content, first + at, count))
        windows[at:at + _SLICE] = whole
    if not parts:
        return Stretches(*(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.uint64)))
    return Stretches(*map(np.concatenate, zip(*parts)), windows)


def _deal(keys: np.ndarray, by: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in the order of their parts, where each part begins, and the place of every key among them."""
    part = ((by & ~_UPPER) * np.uint64(parts)) >> _32
    order = np.lexsort((keys, part))
    keys, part = keys[order], part[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (part[1:] != part[:-1]))[:len(keys)]
    place = np.zeros(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return keys[new], np.searchsorted(part[new], np.arange(parts + 1)), place


def _earliest(place: np.ndarray, rank: np.ndarray, size: int) -> np.ndarray:
    """The smallest rank at each of ``size`` places."""
    low = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(low, place, rank)
    return low


class _Chunk:
    """The documents of one chunk and what has been found out about their windows."""

    def __init__(self, rows: pa.Table, length: int, parts: int):
        order = np.lexsort((rows["hash"].to_numpy(), rows["place"].to_numpy()))
        rows = rows.take(order).combine_chunks()
        self.number, self.ids, self.length, self.parts = rows["chunk"][0].as_py(), rows["id"], length, parts
        texts = rows["text"].chunk(0)
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
        self.raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.bounds = offsets - offsets[0]
        self.found = stretches(self.raw, self.bounds[1:], length)
        place = rows["place"].to_numpy()
        rank = np.cumsum(np.append(0, place[1:] != place[:-1]))
        self.rank = rank[np.searchsorted(self.bounds[:-1], self.found.first, "right") - 1]
        self.keys, self.begin, self.at = _deal((self.found.piece & _UPPER) | (self.found.content >> _32), self.found.piece, parts)

    def flags(self, replies: pa.Table, digit: int, size: int, begin: np.ndarray) -> np.ndarray:
        out = np.zeros(size, np.uint8)
        for kind, part, flags in zip(*(replies[name].to_pylist() for name in ("digit", "part", "flags"))):
            if kind == digit:
                out[begin[part]:begin[part + 1]] = np.frombuffer(flags, np.uint8)
        return out

    def compare(self, replies: pa.Table) -> None:
        """Tell whole stretches that are repeated from those whose windows have to be looked at one by one."""
        flags = self.flags(replies, 1, len(self.keys), self.begin)[self.at]
        self.repeated = (flags & 1 > 0) | (self.rank > _earliest(self.at, self.rank, len(self.keys))[self.at])
        tied = np.flatnonzero((flags & 2 > 0) & ~self.repeated)
        self.tied = ragged(self.found.first[tied], self.found.count[tied])
        self.tied_rank = np.repeat(self.rank[tied], self.found.count[tied])
        hashes = self.found.windows[self.tied]
        self.tied_keys, self.tied_begin, self.tied_at = _deal(hashes, mix(hashes), self.parts)

    def cut(self, replies: pa.Table) -> pa.Table:
        """Every document with its repeated bytes taken out."""
        earlier = self.flags(replies, 2, len(self.tied_keys), self.tied_begin)[self.tied_at] & 1 > 0
        earlier |= self.tied_rank > _earliest(self.tied_at, self.tied_rank, len(self.tied_keys))[self.tied_at]
        first, single = self.found.first[self.repeated], self.tied[earlier]
        cover = np.zeros(len(self.raw) + 1, np.int32)
        for starts, ends in ((first, first + self.found.count[self.repeated] - 1 + self.length), (single, single + self.length)):
            np.add.at(cover, starts, 1)
            np.add.at(cover, ends, -1)
        out = np.cumsum(cover)[:-1] > 0
        edge = np.zeros(len(self.raw) + 1, bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(out & (edge[:-1] | ~np.append(False, out[:-1])))
        ends = np.flatnonzero(out & (edge[1:] | ~np.append(out[1:], False))) + 1
        doc = np.searchsorted(self.bounds[:-1], starts, "right") - 1
        removed = np.append(0, np.cumsum(out))[self.bounds]
        spans = pa.StructArray.from_arrays([pa.array(starts - self.bounds[doc]), pa.array(ends - starts)], ["start", "length"])
        kept = pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, [
            None, pa.py_buffer((self.bounds - removed).astype(np.int32)), pa.py_buffer(self.raw[~out].tobytes())])
        return pa.table({"id": self.ids, "n_bytes": np.diff(self.bounds), "kept": kept, "removed": pa.ListArray.from_arrays(
            pa.array(np.searchsorted(doc, np.arange(len(self.bounds))), pa.int32()), spans)})


def _messages(chunk: _Chunk, digit: int, keys: np.ndarray, begin: np.ndarray) -> pa.Table:
    sent = [part for part in range(chunk.parts) if begin[part] < begin[part + 1]]
    return pa.table({"chunk": pa.array([chunk.number] * len(sent), pa.int32()), "digit": pa.array([digit] * len(sent), pa.int32()),
                     "part": pa.array(sent, pa.int32()),
                     "keys": pa.array([keys[begin[part]:begin[part + 1]].tobytes() for part in sent], pa.binary())})


def _answer(rows: pa.Table) -> pa.Table:
    """For every key sent: 1 if an earlier chunk sent it too, and 2 if other keys share its upper half."""
    rows = rows.take(np.argsort(rows["chunk"].to_numpy()))
    sent = [np.frombuffer(keys, np.uint64) for keys in rows["keys"].to_pylist()]
    keys = np.concatenate(sent)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    again = np.append(False, keys[1:] == keys[:-1])
    near = (keys[1:] != keys[:-1]) & (keys[1:] >> _32 == keys[:-1] >> _32)
    group = np.cumsum(np.append(True, keys[1:] >> _32 != keys[:-1] >> _32)) - 1
    several = np.bincount(group[1:], near, int(group[-1]) + 1)[group] > 0
    flags = np.zeros(len(keys), np.uint8)
    flags[order] = again + 2 * several
    ends = np.cumsum([len(keys) for keys in sent])
    return pa.table({"chunk": rows["chunk"], "digit": rows["digit"], "part": rows["part"],
                     "flags": pa.array([part.tobytes() for part in np.split(flags, ends[:-1])], pa.binary())})


def chunk_starts(places: DataFrame, limit: int) -> list[int]:
    """The smallest place of every chunk of about ``limit`` bytes, from ``(place, bytes)``; one number for each chunk."""
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = limit
        for batch in batches:
            starts = []
            for place, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held >= limit:
                    starts.append(place)
                    held = 0
                held += size
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64())], ["place"])

    ordered = places.repartitionByRange("place").sortWithinPartitions("place")
    return sorted({row[0] for row in ordered.mapInArrow(begin, "place bigint").collect()})


def _last_start(starts: list[int], place: Column) -> Column:
    """How many chunks start before the one that holds ``place``: a binary search in the literal list of starts."""
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.try_element_at(F.lit(starts), at + step + 1) <= place, at + step).otherwise(at))


def cut_repeated_windows(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                         chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove every byte in a run of ``length`` bytes that also starts in a document of smaller id.

    Returns ``(id_col, n_bytes, kept, removed)`` for every row: the size of its text as
    UTF-8, the bytes left, and the removed runs as ``(start, length)``.  Runs are judged on
    the texts as given and never cross documents.  Ids are whole numbers; rows of equal id
    count as one document.  Rows without an id come after all others, in an order that
    their texts decide.  A null text is empty; nothing is removed from texts shorter than
    ``length``.  Further columns are not read.
    """
    if length < 2:
        raise ValueError("a window has at least two bytes")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # no id is so large, so rows without one come last
    place = F.coalesce(F.col(id_col).cast("bigint"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62))
    starts = chunk_starts(docs.select(place.alias("place"), F.octet_length(text).alias("bytes")), chunk_bytes)
    parts = -(-len(starts) // _CHUNKS_PER_PART) or 1
    chunked = docs.select(_last_start(starts or [0], place).alias("chunk"), place.alias("place"), F.xxhash64(text).alias("hash"),
                          F.col(id_col).alias("id"), text.cast("binary").alias("text"))
    sent = "chunk int, digit int, part int, keys binary"

    def send_stretches(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, length, parts)
        return _messages(chunk, 1, chunk.keys, chunk.begin)

    def send_windows(rows: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, length, parts)
        chunk.compare(replies)
        return _messages(chunk, 2, chunk.tied_keys, chunk.tied_begin)

    def cut(rows: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, length, parts)
        chunk.compare(replies)
        return chunk.cut(replies)

    first = chunked.groupBy("chunk").applyInArrow(send_stretches, sent).groupBy("part").applyInArrow(_answer, _REPLY)
    second = chunked.groupBy("chunk").cogroup(first.groupBy("chunk")).applyInArrow(send_windows, sent).groupBy("part").applyInArrow(_answer, _REPLY)
    id_type = docs.schema[id_col].dataType.simpleString()
    done = chunked.groupBy("chunk").cogroup(first.unionByName(second).groupBy("chunk")).applyInArrow(
        cut, f"id {id_type}, n_bytes bigint, kept binary, removed array<struct<start: bigint, length: bigint>>")
    return done.withColumnRenamed("id", id_col)
