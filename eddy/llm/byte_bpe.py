"""Byte-level byte-pair encoding of whole texts, and its decoding.

A text is cut into pieces by the vocabulary's split pattern.  Many pieces
repeat, so each bounded batch of texts is first turned into its distinct pieces
and the order in which they occur.  Every distinct piece is encoded once: starting
from single bytes, the adjacent pair of lowest rank is merged until no pair has a
rank.  Spark's array functions do this for pieces of up to ``LONG_PIECE`` bytes,
and Python for longer ones, which are most.  No row is shuffled.

Bytes are held as characters U+0000 to U+00FF, one for each byte, so that
string functions concatenate, hash and look up byte sequences.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.batches import chunks, joined_runs, map_batches, ragged

#: How texts are cut before merging; matches never span two pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spark's fold takes time with the square of a piece's length, so pieces of more bytes are merged in Python.
LONG_PIECE = 6
_BUCKETS = 1 << 16
_TEXT_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file of a vocabulary: a base64 byte sequence and its rank (also its id) on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def rank_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """The ranks as ``rank_map``, the only value of a table of one row.

    Looking up a key in one of Spark's maps reads the map from its start, so the
    value holds many small maps, found by checksum.  As a literal it would be part
    of every description of the query's plan, which the driver keeps after the query.
    """
    small: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for piece, rank in ranks.items():
        key = piece.decode("latin-1")
        small[zlib.crc32(key.encode()) % _BUCKETS][key] = rank
    maps = pa.array([[list(part.items()) for part in small]], pa.list_(pa.map_(pa.string(), pa.int32())))
    return spark.createDataFrame(pa.table({"rank_map": maps}))


#: Ids of the byte sequence ``piece`` by the map ``ranks``, as an array.  The fold's state holds the parts, the rank
#: of each adjacent pair and the place of the lowest rank.  A merge changes two pairs, so only those are looked up.
#: A mark that no vocabulary entry holds stands at both ends, and ``transform`` over one value gives that value a name.
RANK = "coalesce(try_element_at(get(ranks, cast(crc32(cast({0} AS binary)) % {1} AS int)), {0}), 1073741824)"
ENCODE_PIECE = f"""
aggregate(
  sequence(2, length(piece)),
  transform(array(concat(array('\u0100'), split(piece, ''), array('\u0100'))), parts -> named_struct('parts', parts,
    'ranks', transform(sequence(1, size(parts) - 1), i ->
      get(transform(array(concat(get(parts, i - 1), get(parts, i))), pair -> {RANK.format('pair', _BUCKETS)}), 0))))[0],
  (state, step) -> if(array_min(state.ranks) = 1073741824, state, get(transform(
    array(cast(array_position(state.ranks, array_min(state.ranks)) AS int)), i -> get(transform(
      array(concat(get(state.parts, i - 1), get(state.parts, i))), pair -> named_struct(
        'parts', concat(slice(state.parts, 1, i - 1), array(pair), slice(state.parts, i + 2, 1000)),
        'ranks', concat(slice(state.ranks, 1, i - 2),
          transform(array(concat(get(state.parts, i - 2), pair), concat(pair, get(state.parts, i + 1))),
                    next -> {RANK.format('next', _BUCKETS)}),
          slice(state.ranks, i + 2, 1000)))), 0)), 0)),
  state -> transform(slice(state.parts, 2, size(state.parts) - 2), part -> {RANK.format('part', _BUCKETS)}))
"""


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece, in time near its length where it matters: a heap of pairs over linked parts."""
    parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
    if len(piece) < 64:
        none = len(ranks) + 256
        found = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while found and (best := min(found)) < none:
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del found[i]
            if i:
                found[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(found):
                found[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]
    left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    heap = [(ranks[pair], i, pair) for i in range(len(parts) - 1) if (pair := piece[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = right[i]
        if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j], right[i] = pair, None, right[j]
        if right[j] < len(parts):
            left[right[j]] = i
        for a, b in ((left[i], i), (i, right[i])):
            if a >= 0 and b < len(parts) and (new := parts[a] + parts[b]) in ranks:
                heapq.heappush(heap, (ranks[new], a, new))
    return [ranks[p] for p in parts if p is not None]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row ``(id_col, token_ids)`` per document; ids are packed as little-endian unsigned 32-bit integers.

    A null or empty text gives no ids.  Rows that repeat are encoded each.
    ``ranks`` must hold all 256 single bytes.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    long_piece = LONG_PIECE

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find = regex.compile(pattern).findall

        def split_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
            index: dict[str, int] = {}
            order, counts = [], []
            for text in batch.column(1):
                found = find(text.as_py() or "")
                order.append(np.fromiter((index.setdefault(piece, len(index)) for piece in found), np.uint32, len(found)))
                counts.append(len(found))
            pieces, lengths, long_ids = [], [], array("i")
            for piece in index:
                p = piece.encode()
                ids = [ranks[p]] if p in ranks else merge_long(p, ranks) if len(p) > long_piece else None
                pieces.append(p.decode("latin-1") if ids is None else None)
                if ids is not None:
                    lengths.append(len(ids))
                    long_ids.extend(ids)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths, dtype=np.int32)).astype(np.int32), np.frombuffer(long_ids, np.int32))
            return pa.RecordBatch.from_arrays([
                pa.array([batch.column(0).to_pylist()], pa.list_(batch.schema.field(0).type)), pa.array([counts], pa.list_(pa.int32())),
                pa.array([np.concatenate(order).tobytes()], pa.binary()),
                pa.array([pieces], pa.list_(pa.string())), pa.ListArray.from_arrays(np.array([0, len(lists)], np.int32), lists)],
                ["ids", "counts", "order", "pieces", "long_ids"])

        # nothing of a batch stays in memory while the next one is split
        for batch in chunks(batches, "text", _TEXT_BYTES):
            yield split_texts(batch)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, counts, order, long_ids, encoded = (column[row] for column in batch.columns)
                lists, rest = encoded.values, long_ids.values
                lengths = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
                flat = np.asarray(lists.flatten()).astype("<u4")
                starts = np.cumsum(lengths) - lengths
                if len(rest):
                    own = np.flatnonzero(np.asarray(lists.is_null()))
                    more = np.asarray(rest.value_lengths()).astype(np.int64)
                    starts[own], lengths[own] = len(flat) + np.cumsum(more) - more, more
                    flat = np.concatenate([flat, np.asarray(rest.flatten()).astype("<u4")])
                order = np.frombuffer(order.as_buffer(), np.uint32)
                tokens = joined_runs(flat, starts, lengths, order)
                pieces_end = np.cumsum(np.asarray(counts.values))
                ends = np.append(0, np.cumsum(lengths[order]))[np.append(0, pieces_end)] * 4
                packed = pa.Array.from_buffers(pa.binary(), len(pieces_end), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays([keys.values, packed], [id_col, "token_ids"])

    batched = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).transform(
        map_batches,
        split, f"ids array<{id_type}>, counts array<int>, order binary, pieces array<string>, long_ids array<array<int>>")
    encoded = batched.crossJoin(F.broadcast(rank_table(docs.sparkSession, ranks))).selectExpr(
        "ids", "counts", "order", "long_ids",
        f"transform(array(rank_map), ranks -> transform(pieces, piece -> {ENCODE_PIECE}))[0] AS encoded")
    return encoded.transform(map_batches, spread, f"{id_col} {id_type}, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``, the bytes that the packed ids of ``ids_col`` stand for; null ids give null.

    An id that the vocabulary does not hold is an error.  A column already named
    ``out_col`` is replaced.
    """
    kept = encoded.drop(out_col)
    pieces = sorted(ranks.items(), key=lambda item: item[1])
    lengths = np.zeros(pieces[-1][1] + 1, np.int64)
    lengths[[rank for _, rank in pieces]] = [len(piece) for piece, _ in pieces]
    flat, starts = np.frombuffer(b"".join(piece for piece, _ in pieces), np.uint8), np.cumsum(lengths) - lengths
    at = kept.columns.index(ids_col)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(at)
            texts = []
            for value in packed:
                if not value.is_valid:
                    texts.append(None)
                    continue
                ids = np.frombuffer(value.as_buffer(), "<u4")
                if (lengths[ids] == 0).any():
                    raise ValueError("an id is not in the vocabulary")
                texts.append(flat[ragged(starts[ids], lengths[ids])].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, out_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.transform(map_batches, join, f"{schema}, `{out_col}` binary")
