"""The place of every id among those of its group, from compressed bitmaps, without sorting rows.

The ids of a group are marked in bitmaps of 32,768 bits, which tasks build for their own
rows and Spark merges.  A bitmap is kept in pieces of 512 bits, of which empty ones take
no room, with the number of ids before each piece.  An id's place is then the number of
ids in earlier bitmaps, plus those in earlier pieces, plus those before it in its piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS, _PIECE_BITS = 15, 9
_PIECES, _PIECE_BYTES = 1 << _BLOCK_BITS - _PIECE_BITS, 1 << _PIECE_BITS - 3
#: Numbers of blocks are summed up in steps of so many bits, so no task has more than ``2 ** bits`` of a group in order.
_STEPS = (12, 19, 18)


def _sums_before(counts: DataFrame, steps: tuple[int, ...]) -> DataFrame:
    """Add ``before``, the sum of ``ids`` over smaller blocks of the same group."""
    if not steps:
        ahead = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("before", F.coalesce(F.sum("ids").over(ahead), F.lit(0)))
    upper = counts.withColumn("upper", F.shiftright("block", steps[0]))
    ahead = Window.partitionBy("group", "upper").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = upper.groupBy("group", F.col("upper").alias("block")).agg(F.sum("ids").alias("ids"))
    carried = _sums_before(sums, steps[1:]).select("group", F.col("block").alias("upper"), F.col("before").alias("carried"))
    inside = upper.withColumn("before", F.coalesce(F.sum("ids").over(ahead), F.lit(0)))
    return inside.join(carried, ["group", "upper"]).withColumn("before", F.col("before") + F.col("carried")).drop("upper", "carried")


def rank_index(rows: DataFrame) -> DataFrame:
    """``(group, block, pieces, directory, ids, before)`` of the 64-bit ids in ``rows``, which has ``group`` and ``id``."""
    bit = F.col("id").bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
    maps = rows.groupBy("group", F.shiftright("id", _BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    cut = F.transform(F.sequence(F.lit(0), F.lit(_PIECES - 1)), lambda i: F.substring("bits", i * _PIECE_BYTES + 1, F.lit(_PIECE_BYTES)))
    pieces = maps.select("group", "block", F.bitmap_count("bits").alias("ids"), F.transform(cut, lambda piece: F.when(
        F.bitmap_count(piece) > 0, piece).otherwise(F.lit(b""))).alias("pieces"))
    directory = F.aggregate("pieces", F.array(F.lit(0).cast("bigint")), lambda sums, piece: F.concat(
        sums, F.array(F.element_at(sums, -1) + F.bitmap_count(piece))))
    return _sums_before(pieces.withColumn("directory", directory), _STEPS)


def with_ranks(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with ``rank``: how many different ids of the same group are smaller."""
    keyed = rows.withColumn("block", F.shiftright("id", _BLOCK_BITS))
    bit = F.col("id").bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).cast("int")
    piece, inside = F.shiftright(bit, _PIECE_BITS), bit.bitwiseAND(F.lit((1 << _PIECE_BITS) - 1))
    held = F.element_at("pieces", piece + 1)
    last = F.conv(F.hex(F.substring(held, F.shiftright(inside, 3) + 1, F.lit(1))), 16, 10).cast("int")
    below = F.element_at(F.lit([0, 1, 3, 7, 15, 31, 63, 127]), inside.bitwiseAND(F.lit(7)) + 1)
    rank = (F.col("before") + F.element_at("directory", piece + 1) + F.bitmap_count(F.substring(held, F.lit(1), F.shiftright(inside, 3)))
            + F.bit_count(last.bitwiseAND(below)))
    return keyed.join(index.select("group", "block", "pieces", "directory", "before"), ["group", "block"]).select(*rows.columns, rank.alias("rank"))
