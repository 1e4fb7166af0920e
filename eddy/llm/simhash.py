"""Near-duplicate documents by 64-bit similarity fingerprints.

Equal fingerprints are collapsed first.  To find those that differ in up to two
bits, a fingerprint is cut into segments of 23, 23 and 18 bits.  The binary
Golay code of length 23 has 4,096 codewords, and every 23-bit value lies within
three bits of exactly one.  Values that differ in one bit therefore have the
codeword nearest to the one within four bits of the other.  Two differing bits
leave some segment equal while the one after it (in a circle) differs in at
most one bit, so the equal segment with a nearby codeword of the next is a key
that the pair must share.  Pairs that share a key are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.batches import chunks, map_batches
from eddy.llm.components import checkpointed, connected_components

MAX_BITS = 2
#: Keys with more fingerprints than this are linked through their one-bit neighbours instead of in pairs.
PAIRED_FINGERPRINTS = 32
_GENERATOR = 0b110001110101
_SEGMENTS = ((0, 23), (23, 23), (46, 18))
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``(id_col, fingerprint)`` with the fingerprint as a signed 64-bit number.

    Texts are lower-cased (A-Z) and cut into words; every run of ``words`` words,
    joined by spaces, is hashed with XXH64 (seed 42), repeats included.  A bit is
    set if it is set in more than half of the hashes.  A shorter text is one run;
    a null text or one without words gives 0.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in chunks(batches, "text"):
            out = np.zeros(len(batch), np.uint64)
            for row, text in enumerate(batch.column(1)):
                found = text.as_buffer().to_pybytes().translate(_LOWER).split() if text.is_valid else []
                if found:
                    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
                    hashes = np.array([xxh64_intdigest(run, 42) for run in runs], "<u8")
                    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                    out[row] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.view(np.int64))], [id_col, "fingerprint"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).transform(
        map_batches,
        compute, f"`{id_col}` {id_type}, fingerprint bigint")


def _nearby() -> np.ndarray:
    """For each remainder by the generator: the up to six patterns of at most four bits that leave it, the lightest first."""
    bits = []
    for i in range(23):
        value = 1 << i
        for top in range(22, 10, -1):
            if value >> top & 1:
                value ^= _GENERATOR << (top - 11)
        bits.append(value)
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for chosen in combinations(range(23), weight):
            rest = pattern = 0
            for i in chosen:
                rest, pattern = rest ^ bits[i], pattern | 1 << i
            found[rest].append(pattern)
    return np.array([(x + x[:1] * 6)[:6] for x in found], np.int64)


def _remainder(values: np.ndarray) -> np.ndarray:
    for top in range(22, 10, -1):
        values = np.where(values >> top & 1, values ^ (_GENERATOR << (top - 11)), values)
    return values


def code_keys(distinct: DataFrame) -> DataFrame:
    """``(key, fingerprint, nearest)``: pairs within two bits share a key under which one of them is ``nearest``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearby = _nearby()
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            cut = [(values >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in _SEGMENTS]
            keys = []
            for i in range(3):
                near = cut[(i + 1) % 3]
                codewords = (near[:, None] ^ nearby[_remainder(near)]) >> 11
                keys.append(((i << 23 | cut[i])[:, None] << 12) | codewords)
            rows = np.repeat(np.arange(len(values)), 18)
            flat, nearest = np.concatenate(keys, axis=1).ravel(), np.tile([True] + [False] * 5, 3 * len(values))
            keep = nearest | (flat != np.repeat(flat[::6], 6))  # values near their codeword have only that one
            yield pa.RecordBatch.from_arrays([pa.array(flat[keep]), pa.array(values.view(np.int64)[rows[keep]]), pa.array(nearest[keep])],
                                             ["key", "fingerprint", "nearest"])

    return distinct.select("fingerprint").transform(map_batches, compute, "key bigint, fingerprint bigint, nearest boolean")


def near_links(distinct: DataFrame) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints, from which all pairs within two bits are connected.

    Keys that many fingerprints share are not expanded into pairs.  Two values
    within two bits of each other have a value within one bit of both, so each
    such fingerprint is linked to the smallest one that shares a neighbour.
    """
    keys = checkpointed(code_keys(distinct))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size"), F.max("nearest").alias("any")).filter("size > 1 AND any")
    shared = checkpointed(keys.join(sizes.select("key", "size"), "key"))
    small = shared.filter(F.col("size") <= PAIRED_FINGERPRINTS)
    pairs = (small.filter("nearest").select("key", F.col("fingerprint").alias("a"))
             .join(small.select("key", F.col("fingerprint").alias("b")), "key")
             .filter(F.col("a") != F.col("b")).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS).select("a", "b"))
    around = shared.filter(F.col("size") > PAIRED_FINGERPRINTS).select("fingerprint").distinct().withColumn(
        "neighbour", F.explode(F.concat(F.array("fingerprint"), F.transform(
            F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i))))))
    lowest = around.groupBy("neighbour").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("top")).filter("b < top")
    crowded = around.join(lowest, "neighbour").filter(F.col("fingerprint") != F.col("b")).select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(crowded)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: documents joined by chains of fingerprints that differ in two bits or fewer.

    ``component_id`` is the smallest id of the component.  Every row of the input
    gives a row; documents without words are alike.  Rows with a null id are
    fingerprinted too, but never name a component unless all its ids are null.
    """
    marked = checkpointed(fingerprints(docs, id_col, text_col, words))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    roots = connected_components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return marked.join(components.select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")
