"""Passages that later documents share, word for word or nearly, with earlier ones.

Texts are read as sequences of five-word shingles.  Under a hash function, every run
of shingles has a smallest hash; all runs for which this is the same occurrence form
a compact window, given by the first and last shingle they can reach.  These windows
are the nodes of the Cartesian tree over the hashes.  Nodes that reach fewer
shingles than a passage has are not needed, and the others are just the stretches
over which the minimum of a sliding window stays the same.

Windows with equal minima are joined with the earliest of them where their reaches
overlap by a passage.  Pairs of documents with such overlaps under enough hash
functions are then compared shingle by shingle.  Windows for which this finds no
passage are compared again, with the earliest one of the same minimum that also has
the same pieces of text near the start and the end of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.batches import chunks, hash_words, map_batches, mix
from eddy.llm.components import likely_among, stored

SHINGLE_WORDS = 5
MIN_WORDS = 50
SIMILARITY = 0.8
HASHES, ENOUGH_HASHES = 5, 2
#: Bits for how far a window reaches to either side of its minimum, and for the number of the hash function.
_REACH_BITS, _NUMBER_BITS = 14, 3
#: How far insertions may shift two passages against each other.
_SHIFT = 8


def shingles(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text in turn, and where each text's begin."""
    words = hash_words(texts)
    n = len(words.hashes)
    hashes = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        hashes[:max(0, n - i)] += words.hashes[i:] * np.uint64(2 * i + 3)
    counts = np.maximum(np.diff(words.begin) - (SHINGLE_WORDS - 1), 0)
    begin = np.append(0, np.cumsum(counts))
    return mix(hashes[np.repeat(words.begin[:-1] - begin[:-1], counts) + np.arange(begin[-1])]), begin


def compact_windows(hashes: np.ndarray, begin: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the minimum, first and last shingle of every window that reaches at least ``least`` shingles of one text."""
    n = len(hashes)
    if n < least:
        return (np.zeros(0, np.int64),) * 3
    # the last bits hold the place of the minimum
    lowest = (hashes >> np.uint64(25) << np.uint64(25)) | np.arange(n, dtype=np.uint64)
    span = 1
    while 2 * span <= least:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < least:
        lowest = np.minimum(lowest[:len(lowest) - (least - span)], lowest[least - span:])
    starts = np.flatnonzero(np.repeat(np.diff(begin) >= least, np.diff(begin))[:len(lowest)])
    text = np.searchsorted(begin, starts, "right")
    inside = starts + least <= begin[text]
    starts, text = starts[inside], text[inside]
    values = lowest[starts]
    # every occurrence of a minimum has its own window, as a passage may hold only one of them
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(starts) else starts
    last = np.append(first[1:], len(starts)) - 1
    return (values[first] & np.uint64((1 << 25) - 1)).astype(np.int64), starts[first], starts[last] + least - 1


def covered(own: np.ndarray, source: np.ndarray, diagonals: np.ndarray, least: int) -> np.ndarray:
    """Which of the words behind ``own`` lie in a passage that ``source`` has too.

    A diagonal is a place in ``own`` less the same place in ``source``.  Those up to
    ``_SHIFT`` places beside a given one count too, as words may be inserted where only
    one half of a passage was found.  Two runs of n shingles that share m are similar
    by m / (2n - m).
    """
    inside = np.zeros(len(own) + SHINGLE_WORDS, np.int64)
    needed = int(np.ceil(2 * least * SIMILARITY / (1 + SIMILARITY)))
    diagonals = np.unique(diagonals)
    for group in np.split(diagonals, np.flatnonzero(np.diff(diagonals) > _SHIFT) + 1):
        same = np.zeros(len(own), bool)
        for shift in np.unique(group[:, None] + np.arange(-_SHIFT, _SHIFT + 1)):
            start, stop = max(0, shift), min(len(own), len(source) + shift)
            if start < stop:
                same[start:stop] |= own[start:stop] == source[start - shift:stop - shift]
        total = np.append(0, np.cumsum(same))
        runs = np.flatnonzero(total[least:] - total[:-least] >= needed) if len(own) >= least else []
        if len(runs):
            # from the first to the last shared shingle of each run
            following = np.searchsorted(np.flatnonzero(same), [runs, runs + least])
            shared = np.flatnonzero(same)
            np.add.at(inside, shared[following[0]], 1)
            np.add.at(inside, shared[following[1] - 1] + SHINGLE_WORDS, -1)
    return np.cumsum(inside)[:-1] > 0


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(id_col, source_id, passages)``: passages of at least ``min_words`` words that a document shares with an earlier one.

    ``passages`` lists first word and length, counted from 0.  Similarity is that of
    the sets of five-word shingles, 0.8 or more.  Documents are ordered by id; each
    shared passage names the earliest document found to share it, so a group of
    copies gives a row for each copy, not for each pair.  Null ids and texts take no
    part; rows that share an id are compared with other ids only.
    """
    id_type, least = docs.schema[id_col].dataType.simpleString(), min_words - SHINGLE_WORDS + 1
    if least > 1 << _REACH_BITS:
        raise ValueError(f"passages have at most {(1 << _REACH_BITS) + SHINGLE_WORDS - 1} words")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, begin = shingles(batch.column(1))
            for number in range(HASHES):
                hashed = mix(hashes + np.uint64(number + 1))
                place, low, high = compact_windows(hashed, begin, least)
                text = np.searchsorted(begin, place, "right") - 1
                # one number for all of a window, as most windows are shuffled only to find that they are alone
                at = ((place - begin[text] << _REACH_BITS | place - low) << _REACH_BITS | high - place) << _NUMBER_BITS | number
                yield pa.RecordBatch.from_arrays([pa.array(hashed[place].view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(at)], ["key", "id", "at"])

    def unpacked(at: str) -> dict[str, Column]:
        def part(shift: int) -> Column:
            return F.shiftright(at, _NUMBER_BITS + shift).bitwiseAND(F.lit((1 << _REACH_BITS) - 1))

        place = F.shiftright(at, _NUMBER_BITS + 2 * _REACH_BITS)
        return {"place": place.cast("int"), "low": (place - part(_REACH_BITS)).cast("int"), "high": (place + part(0)).cast("int")}

    found = texts.transform(map_batches, windows, f"key bigint, id {id_type}, at bigint")
    same_key = Window.partitionBy("key")
    packed = stored(found.withColumn("first", F.min(F.struct("id", "at")).over(same_key)).withColumn("last_id", F.max("id").over(same_key))
                    .filter((F.col("last_id") != F.col("first.id")) & ((F.col("id") != F.col("first.id")) | (F.col("at") != F.col("first.at"))))
                    .select("key", "id", "at", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at")))
    later, repeats = packed.filter("id != first_id"), packed.filter("id = first_id")

    def shared(rows: DataFrame) -> DataFrame:
        number = F.col("at").bitwiseAND(F.lit((1 << _NUMBER_BITS) - 1)).cast("tinyint")
        first = F.struct(F.col("first_id").alias("id"), *[column.alias(name) for name, column in unpacked("first_at").items()])
        return rows.select("key", number.alias("number"), "id", *[column.alias(name) for name, column in unpacked("at").items()], first.alias("first"))

    shift = F.col("place") - F.col("first.place")
    close = (shared(later).select("id", F.col("first.id").alias("source_id"), "number", shift.alias("shift"), F.greatest("low", F.col("first.low") + shift).alias("low"),
                          F.least("high", F.col("first.high") + shift).alias("high"))
             .filter(F.col("high") - F.col("low") + 1 >= least))
    pairs = stored(_alignments(close, F.size(F.collect_set("number")).alias("numbers")).filter(F.col("numbers") >= ENOUGH_HASHES).drop("numbers"))
    passages = stored(_compare(pairs, texts, id_type, least))

    # windows whose minimum is in none of these passages are compared among each other
    inside = F.exists("passages", lambda p: unpacked("at")["place"].between(p["start"], p["start"] + p["length"] - SHINGLE_WORDS))
    # kept, as three readers would each shuffle all shared windows to find these few
    failed = shared(stored(later.join(passages.withColumnRenamed("source_id", "first_id"), ["id", "first_id"], "left")
                           .filter(~F.coalesce(inside, F.lit(False))).select(packed.columns)))
    sources = failed.groupBy("key", "number").agg(F.first("first").alias("first")).select("key", "number", "first.*")
    left = failed.select(sources.columns).unionByName(sources).unionByName(shared(repeats).select(sources.columns))
    more = stored(_matches(left, texts, id_type, least))
    if more.isEmpty():
        return passages.withColumnRenamed("id", id_col)
    again = more.select("id", "source_id").distinct()
    before = pairs.join(again, ["id", "source_id"], "left_semi").withColumn("shift", F.explode("shifts"))
    whole = stored(_alignments(more.unionByName(before.select(more.columns))))
    return passages.join(again, ["id", "source_id"], "left_anti").unionByName(_compare(whole, texts, id_type, least)).withColumnRenamed("id", id_col)


def _alignments(found: DataFrame, *more: Column) -> DataFrame:
    """One row for each pair of documents: all shifts between them, and the stretches of both to compare."""
    return found.groupBy("id", "source_id").agg(
        F.collect_set("shift").alias("shifts"), F.greatest(F.lit(0), F.min("low") - _SHIFT).alias("low"), (F.max("high") + _SHIFT).alias("high"),
        F.greatest(F.lit(0), F.min(F.col("low") - F.col("shift")) - _SHIFT).alias("source_low"),
        (F.max(F.col("high") - F.col("shift")) + _SHIFT).alias("source_high"), *more)


def similar(own: np.ndarray, source: np.ndarray, least: int) -> np.ndarray:
    """Which rows of ``own`` share a passage with the same row of ``source``; both hold shingles around a common one, 0 where there is none."""
    width = own.shape[1]
    needed = int(np.ceil(2 * least * SIMILARITY / (1 + SIMILARITY)))
    same = np.zeros(own.shape, bool)
    for shift in range(-_SHIFT, _SHIFT + 1):
        start, stop = max(0, shift), width + min(0, shift)
        same[:, start:stop] |= own[:, start:stop] == source[:, start - shift:stop - shift]
    same &= own != 0
    total = np.zeros((len(own), width + 1), np.int16)
    np.cumsum(same, axis=1, out=total[:, 1:])
    return (total[:, least:] - total[:, :-least] >= needed).any(axis=1)


def match_ends(group: np.ndarray, ids: np.ndarray, around: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that share a passage with an earlier row of their group, and that row.

    Rows are sorted by group and id.  A changed word leaves at least three of four short
    pieces of a passage as they were, spread from its start to its end.  So each row is
    compared with the earliest that has two such pieces far apart at the same places; rows
    that merely share a line shorter than a passage are not compared with each other.
    """
    size = min(6, least // 4)
    last = least - size
    pieces, empty = np.zeros((len(around), around.shape[1] - size + 1), np.uint64), np.zeros((len(around), around.shape[1] - size + 1), bool)
    for i in range(size):
        part = around[:, i:i + pieces.shape[1]]
        pieces += part.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64))
        empty |= part == 0
    left, own, source, tried = np.arange(len(group)), [], [], np.full(len(group), -1)
    groups = mix(group.astype(np.uint64) + np.uint64(1))
    for ends in ((0, last), (0, 2 * last // 3), (last // 3, last)):
        for start in range(least):
            one, other = start + ends[0], start + ends[1]
            rows = left[~(empty[left, one] | empty[left, other])]
            keys = groups[rows] + mix(pieces[rows, one]) + np.uint64(3) * mix(pieces[rows, other])
            order = np.argsort(keys, kind="stable")
            keys, rows = keys[order], rows[order]
            new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            first = rows[np.flatnonzero(new)][np.cumsum(new) - 1] if len(rows) else rows
            asked = np.flatnonzero((ids[rows] != ids[first]) & (tried[rows] != first))
            rows, first = rows[asked], first[asked]
            tried[rows] = first
            found = [similar(around[rows[i:i + 4096]], around[first[i:i + 4096]], least) for i in range(0, len(rows), 4096)]
            if found:
                matched = np.concatenate(found)
                own.append(rows[matched])
                source.append(first[matched])
                left = np.setdiff1d(left, rows[matched], assume_unique=True)
    return np.concatenate(own or [left[:0]]), np.concatenate(source or [left[:0]])


def _matches(windows: DataFrame, texts: DataFrame, id_type: str, least: int) -> DataFrame:
    """``(id, source_id, shift, low, high)`` for windows that share a passage with an earlier one of the same minimum."""
    width = 2 * least - 1

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, begin = shingles(batch.column(1))
            short = np.append((hashes % np.uint64(65535)).astype(np.uint16) + np.uint16(1), np.uint16(0))
            listed = batch.column(2)
            text = np.repeat(np.arange(len(batch)), np.diff(np.asarray(listed.offsets)))
            key, number, place, low, high = listed.flatten().flatten()
            for i in range(0, len(text), 1 << 14):
                rows = slice(i, i + (1 << 14))
                at = np.asarray(place)[rows, None] + np.arange(1 - least, least)
                reached = (at >= np.asarray(low)[rows, None]) & (at <= np.asarray(high)[rows, None])
                at = np.where(reached & (at < np.diff(begin)[text[rows], None]), at + begin[text[rows], None], len(hashes))
                around = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * width), len(at), [None, pa.py_buffer(short[at].tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([key[rows], number[rows], batch.column(0).take(pa.array(text[rows])), place[rows], around],
                                                 ["key", "number", "id", "place", "around"])

    listed = windows.groupBy("id").agg(F.collect_list(F.struct("key", "number", "place", "low", "high")).alias("windows"))
    grouped = likely_among(texts, "id", windows.select("id")).join(listed, "id").select("id", "text", "windows").transform(
        map_batches,
        surround, f"key bigint, number tinyint, id {id_type}, place int, around binary").groupBy("key", "number").agg(
        F.sort_array(F.collect_list(F.struct("id", "place", "around"))).alias("rows")).select("rows")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.repeat(np.arange(len(batch)), np.diff(np.asarray(batch.column(0).offsets)))
            ids, place, around = batch.column(0).flatten().flatten()
            codes = np.asarray(ids.dictionary_encode().indices)
            around = np.frombuffer(b"".join(around.to_pylist()), np.uint16).reshape(-1, width)
            own, source = match_ends(group, codes, around, least)
            place = np.asarray(place)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(own)), ids.take(pa.array(source)), pa.array(place[own] - place[source]),
                                              pa.array(place[own] - least + 1), pa.array(place[own] + least - 1)], ["id", "source_id", "shift", "low", "high"])

    return grouped.transform(map_batches, match, f"id {id_type}, source_id {id_type}, shift int, low int, high int")


def _compare(pairs: DataFrame, texts: DataFrame, id_type: str, least: int) -> DataFrame:
    """``(id, source_id, passages)`` for the aligned pairs of documents that share any."""
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("id").alias("of"), "id", "source_id", F.lit(True).alias("own"), "low", "high"),
        F.struct(F.col("source_id").alias("of"), "id", "source_id", F.lit(False).alias("own"), F.col("source_low").alias("low"), F.col("source_high").alias("high"))
    )).alias("s")).select("s.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, begin = shingles(batch.column(5))
            parts = [hashes[b + low:min(b + high + 1, e)].astype(np.uint32).tobytes()
                     for b, e, low, high in zip(begin[:-1], begin[1:], batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(parts, pa.binary())], ["id", "source_id", "own", "part"])

    parts = sides.join(likely_among(texts.withColumnRenamed("id", "of"), "of", sides.select("of")), "of").select("id", "source_id", "own", "low", "high", "text").transform(
        map_batches,
        cut, f"id {id_type}, source_id {id_type}, own boolean, part binary")
    both = parts.groupBy("id", "source_id").agg(F.max(F.when(F.col("own"), F.col("part"))).alias("part"),
                                                F.max(F.when(~F.col("own"), F.col("part"))).alias("source_part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, source, shifts, low, source_low in zip(*(column.to_pylist() for column in batch.columns[2:])):
                words = covered(np.frombuffer(own or b"", np.uint32), np.frombuffer(source or b"", np.uint32), np.array(shifts) - low + source_low, least)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], words, [0]])))
                rows.append([{"start": int(a) + low, "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2])])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))],
                                             ["id", "source_id", "passages"])

    return both.join(pairs, ["id", "source_id"]).select("id", "source_id", "part", "source_part", "shifts", "low", "source_low").transform(
        map_batches,
        compare, f"id {id_type}, source_id {id_type}, passages array<struct<start:int,length:int>>").filter(
        F.size("passages") > 0)


def cut_passages(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of repeated passages, in the same columns.

    A document of which no word is left is dropped.  Documents without such passages,
    and those with a null id or text, stay as they are.
    """
    spans = repeated.groupBy(F.col(id_col).alias("_cut_id")).agg(F.flatten(F.collect_list("passages")).alias("_spans"))
    joined = docs.join(spans, F.col(id_col) == F.col("_cut_id"), "left").drop("_cut_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        word = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if spans is None:
                    texts.append(text)
                    continue
                ends = [m.end() for m in word.finditer(text)]
                begins = [re.match(r"[\x20\x09-\x0D]*", text).end(), *ends[:-1]]
                gone = np.zeros(len(ends), bool)
                for span in spans:
                    gone[span["start"]:span["start"] + span["length"]] = True
                texts.append("".join(text[a:b] for a, b, drop in zip(begins, ends, gone) if not drop))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(texts, pa.string())], [*batch.schema.names[2:], "_text"])

    others = [name for name in docs.columns if name != text_col]
    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others)
    changed = joined.select(F.col(text_col).alias("_old"), "_spans", *others).withColumn("_touched", F.col("_spans").isNotNull()).transform(
        map_batches,
        cut, f"{schema}, _touched boolean, _text string")
    return changed.filter(~(F.col("_touched") & (F.col("_text") == ""))).withColumnRenamed("_text", text_col).select(docs.columns)
