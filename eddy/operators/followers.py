"""Scores of what may follow from what each user likes, without a row in the shuffle for every user and follower."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tastes scored together, on average.
BLOCK_TASTES = 100_000


def score_followers(tastes: DataFrame, shares: DataFrame, k: int, block_tastes: int = BLOCK_TASTES) -> DataFrame:
    """``(user_id, category_id, score)``: the ``k`` categories of highest score above 0 for each user, ties by name.

    A score sums ``taste * share`` over the rows of ``tastes (user_id, category_id, taste)`` and
    of ``shares (before, next, share)`` that have the same category.  Users are dealt into blocks,
    and a category's followers are sent once to each block that has it, however many users like it.
    ``tastes`` is read three times, so it should be a stored table.
    """
    blocks = tastes.count() // block_tastes + 1
    placed = tastes.select(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("block"), "user_id", "category_id", "taste")
    followers = shares.groupBy("before").agg(F.collect_list(F.struct("next", "share")).alias("followers"))
    sent = placed.select(F.col("block").alias("to_block"), F.col("category_id").alias("before")).distinct().join(followers, "before")

    def score(liked: pa.Table, followed: pa.Table) -> pa.Table:
        import pyarrow.compute as pc

        lists = followed["followers"].combine_chunks()
        each = pc.list_flatten(lists)
        pairs = liked.select(["user_id", "category_id", "taste"]).join(pa.table({
            "category_id": followed["before"].combine_chunks().take(pc.list_parent_indices(lists)),
            "next": pc.struct_field(each, "next"), "share": pc.struct_field(each, "share")}), "category_id", join_type="inner", use_threads=False)
        sums = pa.table({"user_id": pairs["user_id"], "category_id": pairs["next"], "score": pc.multiply(pairs["taste"], pairs["share"])}).group_by(
            ["user_id", "category_id"], use_threads=False).aggregate([("score", "sum")])
        ranked = sums.filter(pc.greater(sums["score_sum"], 0)).sort_by([("user_id", "ascending"), ("score_sum", "descending"), ("category_id", "ascending")])
        # users are numbered in order, so a user's first row is where its number would be inserted
        users = np.asarray(ranked["user_id"].combine_chunks().dictionary_encode().indices)
        best = ranked.filter(pa.array(np.arange(len(users)) - np.searchsorted(users, users) < k))
        return pa.table({"user_id": best["user_id"], "category_id": best["category_id"], "score": best["score_sum"]})

    return placed.groupBy("block").cogroup(sent.groupBy("to_block")).applyInArrow(score, "user_id string, category_id string, score double")
