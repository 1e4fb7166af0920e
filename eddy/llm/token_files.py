"""Token ids of a corpus in compressed files, in ascending order of document id.

Every file row is a segment: the documents it holds, their numbers of ids, and the
ids of all of them in blocks of ``BLOCK_IDS``.  A block is coded by itself, with its
own checksum, so any block can be read without those before it.

A range coder codes each id.  Tables that start empty in every block remember which
id last followed the previous two ids (order 2) and the previous one (order 1).  How
often each of them was right lately weighs the two against each other; if both are
wrong, the id is coded by how frequent ids of its size are in the block (order 0).
A block is cut into strands with intervals of their own and common tables.  All
strands of a segment advance together, one id of each at a time, so every step is
an operation on long numpy arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.batches import chunks, joined_runs

BLOCK_IDS = 8192
#: Parts of a block that are coded side by side and learn from each other.
STRANDS = 16
MAX_ID = 1 << 20
SEGMENT = "part int, segment int, doc_ids array<{0}>, counts array<bigint>, n_ids bigint, blocks array<binary>, checksums array<bigint>"
#: Text of one segment; its ids and the coder's tables take about 20 times as much memory.
_SEGMENT_BYTES = 4 << 20
_SLOTS = 4096
#: Chances are parts of this; they and the counts of size classes share one coding step.
_BITS = 12
_WEIGHTS = 1 << _BITS
_CLASSES = 40
_WORDS_AT_ONCE = 1 << 14
_WORDS_KEPT = 1 << 19
_CUT = r"([a-zA-ZÀ-ÖØ-öø-ÿ])([!-&(-/:;=?@\[-`{}~])"
_REFRESH = 16
#: From words to how many ids each has, and these ids.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
_HALF, _LOW = np.uint64(32), np.uint64((1 << 32) - 1)


class _Predictor:
    """What the blocks have seen so far, the same for writer and reader.

    An entry of a table holds an id and, in its last two bits, how far to trust it.
    If strands of a block change the same entry at once, the last one's change stays.
    """

    def __init__(self, blocks: int):
        self.block = np.repeat(np.arange(blocks), STRANDS)
        self.base, self.contexts, self.classes = self.block * _SLOTS, self.block * 16, self.block * _CLASSES
        self.last, self.before = np.zeros(len(self.block), np.int32), np.zeros(len(self.block), np.int32)
        self.second, self.first = np.zeros(blocks * _SLOTS, np.int32), np.zeros(blocks * _SLOTS, np.int32)
        self.chance2, self.chance1 = np.full(blocks * 16, _WEIGHTS // 4, np.int32), np.full(blocks * 16, _WEIGHTS // 4, np.int32)
        self.sizes = np.ones(blocks * _CLASSES, np.int32)
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Put the counts of size classes gathered since the last time into force, as shares of ``_WEIGHTS``."""
        seen = self.sizes.reshape(-1, _CLASSES).cumsum(axis=1, dtype=np.int64)
        ends = seen * (_WEIGHTS - _CLASSES) // seen[:, -1:] + np.arange(1, _CLASSES + 1)
        shares = np.diff(ends, axis=1, prepend=0)
        self.below, self.shares = (ends - shares).ravel(), shares.ravel()
        self.sizes = (self.sizes + 1) >> 1

    def class_at(self) -> np.ndarray:
        """The size class at each of the ``_WEIGHTS`` places of every block."""
        return np.repeat(np.tile(np.arange(_CLASSES, dtype=np.int8), len(self.shares) // _CLASSES), self.shares)

    def guess(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids that orders 2 and 1 expect, and the weights that the first and that either of them is right."""
        self.slot2 = self.base + ((self.last * np.int32(1619) + self.before * np.int32(1201) >> 3) & (_SLOTS - 1))
        self.slot1 = self.base + (self.last & (_SLOTS - 1))
        self.entry2, self.entry1 = self.second[self.slot2], self.first[self.slot1]
        self.context = self.contexts + ((self.entry2 & 3) * 4 + (self.entry1 & 3))
        self.right2, self.right1 = self.chance2[self.context], self.chance1[self.context]
        return self.entry2 >> 2, self.entry1 >> 2, self.right2, self.right2 + self.right1

    def learn(self, ids: np.ndarray, second: np.ndarray, first: np.ndarray, missed: np.ndarray, size: np.ndarray) -> bool:
        """Take in the next id of every strand; ``second`` and ``first`` tell which expected ids were right.  True if counts changed."""
        # steps of a sixteenth towards a limit short of certainty
        self.chance2[self.context] = self.right2 + ((second * np.int32(3868) + np.int32(32) - self.right2) >> 4)
        self.chance1[self.context] = self.right1 + (((first > second) * np.int32(3868) + np.int32(32) - self.right1) >> 4)
        fresh = ids << 2
        for table, slot, entry, right in ((self.second, self.slot2, self.entry2, second), (self.first, self.slot1, self.entry1, first)):
            trust = entry & 3
            table[slot] = np.where(right, entry + (trust < 3), np.where(trust > 0, entry - 1, fresh))
        self.sizes[self.classes[missed] + size] += 32
        self.before, self.last = self.last, ids
        self.steps += 1
        if self.steps % _REFRESH and self.steps not in (1, 2, 4, 8):
            return False
        self._refresh()
        return True


class _Range:
    """The interval that each strand's symbols so far have narrowed down, of which settled halves are moved out."""

    def __init__(self, strands: int):
        self.low, self.width = np.zeros(strands, np.uint64), np.full(strands, ~np.uint64(0))

    def narrow(self, unit: np.ndarray, start: np.ndarray, share: np.ndarray) -> Iterator[np.ndarray]:
        """Narrow the intervals; yields the strands whose upper 32 bits are settled and about to go."""
        self.low += start.view(np.uint64) * unit
        self.width = share.view(np.uint64) * unit
        rows = np.flatnonzero((self.low ^ (self.low + self.width) <= _LOW) | (self.width <= _LOW))
        while len(rows):
            low, width = self.low[rows], self.width[rows]
            # an interval too narrow to divide further is cut at the border that it crosses
            width = np.where((low ^ (low + width)) > _LOW, (~low + np.uint64(1)) & _LOW, width)
            yield rows
            self.low[rows], self.width[rows] = low, width = low << _HALF, width << _HALF
            rows = rows[((low ^ (low + width)) <= _LOW) | (width <= _LOW)]


def _size_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size class of each id (two for every power of two), its place in the class and the place's number of bits."""
    value = ids + np.int32(2)
    bits = (np.frexp(value.astype(np.float32))[1] - 2).astype(np.int32)
    return (bits * 2 + (value >> bits) - 2).astype(np.int8), value & ((1 << bits) - 1), bits.astype(np.int8)


def _shape(count: int) -> tuple[int, int]:
    """Numbers of blocks and of ids in each strand."""
    return -(-count // BLOCK_IDS), -(-min(count, BLOCK_IDS) // STRANDS)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The coded blocks of a run of ids, each below ``MAX_ID - 2``.

    Places within a size class are as good as random; they follow the range
    coder's words of their strand as plain bits.
    """
    if len(ids) == 0:
        return []
    if ids.min() < 0 or ids.max() >= MAX_ID - 2:
        raise ValueError(f"ids must be from 0 to {MAX_ID - 3}")
    blocks, steps = _shape(len(ids))
    strands = blocks * STRANDS
    columns = np.zeros(strands * steps, np.int32)
    columns[:len(ids)] = ids
    size_of, place_of, bits_of = (x.reshape(strands, steps) for x in _size_of(columns))
    size_of, columns = np.ascontiguousarray(size_of.T), np.ascontiguousarray(columns.reshape(strands, steps).T)
    hits = np.zeros((steps, strands), bool)
    out, used = np.zeros((strands, steps + 4), ">u4"), np.zeros(strands, np.int64)
    model, interval = _Predictor(blocks), _Range(strands)
    for step in range(steps):
        now = columns[step]
        second, first, right2, right = model.guess()
        second, first = second == now, first == now
        hit = np.logical_or(second, first, out=hits[step])
        # first as if one of the two were right, then the others
        start = np.where(second, 0, right2).astype(np.int64) << _BITS
        share = np.where(second, right2, right - right2).astype(np.int64) << _BITS
        missed = np.flatnonzero(~hit)
        size, either = size_of[step][missed], right[missed].astype(np.int64)
        place = model.classes[missed] + size
        start[missed] = (either << _BITS) + model.below[place] * (_WEIGHTS - either)
        share[missed] = model.shares[place] * (_WEIGHTS - either)
        for rows in interval.narrow(interval.width >> np.uint64(2 * _BITS), start, share):
            out[rows, used[rows]] = interval.low[rows] >> _HALF
            used[rows] += 1
        model.learn(now, second, first, missed, size)
    for shift in (_HALF, np.uint64(0)):
        out[np.arange(strands), used] = interval.low >> shift & _LOW
        used += 1
    bits_of = np.where(hits.T, 0, bits_of)
    coded = []
    for block in range(0, strands, STRANDS):
        parts = []
        for strand in range(block, block + STRANDS):
            bits = bits_of[strand]
            ends = np.cumsum(bits, dtype=np.int32)
            every = np.repeat(ends, bits) - np.arange(1, ends[-1] + 1, dtype=np.int32)
            parts += [out[strand, :used[strand]].tobytes(), np.packbits((np.repeat(place_of[strand], bits) >> every & 1).astype(np.uint8)).tobytes()]
        coded.append(np.array([len(part) for part in parts], ">u2").tobytes() + b"".join(parts))
    return coded


def decode_blocks(coded: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids of these blocks."""
    if not coded:
        return np.zeros(0, np.int64)
    blocks, steps = _shape(count)
    strands, parts = blocks * STRANDS, []
    for block in coded:
        ends = np.cumsum(np.frombuffer(block, ">u2", 2 * STRANDS), dtype=np.int64) + 4 * STRANDS
        parts += [block[start:end] for start, end in zip([4 * STRANDS, *ends.tolist()], ends.tolist())]
    longest, plainest = max(map(len, parts[::2])), max(map(len, parts[1::2])) + 4
    words = np.frombuffer(b"".join(part.ljust(longest, b"\0") for part in parts[::2]), ">u4").astype(np.uint32)
    raw = np.frombuffer(b"".join(part.ljust(plainest, b"\0") for part in parts[1::2]) + bytes(4), np.uint8)
    plain = raw[:-3].astype(np.uint32)  # the 32 bits that begin at each byte
    for later in (raw[1:-2], raw[2:-1], raw[3:]):
        plain <<= 8
        plain |= later
    model, interval = _Predictor(blocks), _Range(strands)
    at, bit_at = np.arange(strands) * (longest // 4) + 2, np.arange(strands) * plainest * 8
    code = words[at - 2].astype(np.uint64) << _HALF | words[at - 1]
    out = np.zeros((steps, strands), np.int32)
    class_at, places = model.class_at(), model.block * _WEIGHTS
    for step in range(steps):
        expected2, expected1, right2, right = model.guess()
        unit = interval.width >> np.uint64(2 * _BITS)
        value = ((code - interval.low) // unit).view(np.int64)
        above = value >> _BITS
        second, hit = above < right2, above < right
        now = np.where(second, expected2, expected1)
        start = np.where(second, 0, right2).astype(np.int64) << _BITS
        share = np.where(second, right2, right - right2).astype(np.int64) << _BITS
        missed = np.flatnonzero(~hit)
        either = right[missed].astype(np.int64)
        missing = _WEIGHTS - either
        either <<= _BITS
        size = class_at[places[missed] + np.minimum((value[missed] - either) // missing, _WEIGHTS - 1)]
        place = model.classes[missed] + size
        start[missed] = either + model.below[place] * missing
        share[missed] = model.shares[place] * missing
        for rows in interval.narrow(unit, start, share):
            code[rows] = code[rows] << _HALF | words[np.minimum(at[rows], len(words) - 1)]
            at[rows] += 1
        bits, from_bit = (size >> 1).astype(np.int64), bit_at[missed]
        now[missed] = ((size & 1) + 2 << bits) + (plain[from_bit >> 3] >> (32 - (from_bit & 7) - bits) & (1 << bits) - 1) - 2
        bit_at[missed] = from_bit + bits
        out[step] = now
        if model.learn(now, second, expected1 == now, missed, size):
            class_at = model.class_at()
    return out.T.ravel()[:count]


class _Words:
    """The words that a task has met, with their ids; each is encoded once, unless there are too many to keep."""

    def __init__(self, encode: Encoder, end_id: int):
        self.encode, self.end_id = encode, end_id
        self._forget()

    def _forget(self) -> None:
        # number 0 is the end of a document
        self.words, self.lengths, self.flat = pa.array([], pa.string()), np.ones(1, np.int32), np.full(1, self.end_id, np.int32)

    def _add(self, words: pa.StringArray) -> None:
        if len(words):
            # no word has a space
            names = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py().split(" ")
            lengths, flat = zip(*(self.encode(names[i:i + _WORDS_AT_ONCE]) for i in range(0, len(names), _WORDS_AT_ONCE)))
            self.words = pa.concat_arrays([self.words, words])
            self.lengths, self.flat = np.concatenate([self.lengths, *lengths]), np.concatenate([self.flat, *flat])

    def ids_of(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and how many each text has."""
        if len(self.words) > _WORDS_KEPT:
            self._forget()
        spaced = pc.replace_substring_regex(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), _CUT, r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        found = split.flatten().dictionary_encode()
        self._add(found.dictionary.filter(pc.is_null(pc.index_in(found.dictionary, value_set=self.words))))
        numbers = pc.index_in(found.dictionary, value_set=self.words).to_numpy(zero_copy_only=False) + 1
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False) + 1) - 1
        order, is_word = np.zeros(len(found) + len(texts), np.int32), np.ones(len(found) + len(texts), bool)
        is_word[ends] = False
        order[is_word] = numbers[found.indices.to_numpy(zero_copy_only=False)]
        return (joined_runs(self.flat, np.cumsum(self.lengths) - self.lengths, self.lengths, order),
                np.diff(np.cumsum(self.lengths[order], dtype=np.int64)[ends], prepend=0))


def write_tokens(docs: DataFrame, path: str, make_encoder: Callable[[], Encoder], end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, add ``end_id`` to each document and write the files to ``path``, which must not exist.

    ``make_encoder`` runs in each task and returns a function from words to their
    numbers of ids and all their ids, one word after the other.  Texts are cut at
    spaces and line breaks, which the tokenizer must treat as breaks that give no
    ids, and between a Latin letter and a punctuation mark after it (other than
    ``'<>|``), which it must not join.  A null text counts as empty.  Rows with equal ids are all kept, in an
    order that may vary; null ids come first.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, part = _Words(make_encoder(), end_id), TaskContext.get().partitionId()

        def segment(number: int, batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, counts = words.ids_of(batch.column(1))
            blocks = encode_blocks(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": number, "doc_ids": batch.column(0).to_pylist(), "counts": counts, "n_ids": len(ids),
                "blocks": blocks, "checksums": [zlib.crc32(block) for block in blocks]}], pa.schema([
                    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(batch.schema.field(0).type)), ("counts", pa.list_(pa.int64())),
                    ("n_ids", pa.int64()), ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))]))

        # nothing of a segment stays in memory while the next one is encoded
        for number, batch in enumerate(chunks(batches, "text", _SEGMENT_BYTES)):
            yield segment(number, batch)

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, SEGMENT.format(id_type)).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, ids)`` from written files: each document's ids, packed as little-endian unsigned 32-bit
    integers, and how many ids come before it.  A damaged block is an error."""
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    # one small row per segment, not per document
    before = segments.select("part", "segment", (F.sum("n_ids").over(Window.orderBy("part", "segment")) - F.col("n_ids")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, counts, n_ids, blocks, checksums, start = (column[row] for column in batch.columns)
                blocks = blocks.as_py()
                if [zlib.crc32(block) for block in blocks] != checksums.as_py():
                    raise ValueError("a block of token ids is damaged")
                ids = decode_blocks(blocks, n_ids.as_py()).astype("<u4")
                ends = np.append(0, np.cumsum(np.asarray(counts.values)))
                packed = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(ends[:-1] + start.as_py()), packed], [id_col, "start", "ids"])

    return segments.join(before, ["part", "segment"]).select("doc_ids", "counts", "n_ids", "blocks", "checksums", "before").mapInArrow(
        read, f"`{id_col}` {id_type}, start bigint, ids binary")
