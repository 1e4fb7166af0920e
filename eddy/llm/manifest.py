"""A manifest of a dataset as a hash tree, which proves single rows.

Every row has a digest.  Within a group (a language, say) rows are taken in the order of
their ids; eight neighbouring digests become the digest of their parent, until one is
left for the group.  The digest of all groups' digests is the root.  A row is proven by
the digests beside its path to the root.

``id_ranks`` gives each row its place in the group.  Pages of 4,096 places are then filled
slot by slot and reduced by four levels in one task, the pages' digests likewise, and so on.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import checkpointed
from eddy.llm.id_ranks import rank_index, with_ranks

FAN_OUT = 8
_PAGE_LEVELS, _PAGE_BITS = 4, 12
_NODE = "group string, place bigint, nodes bigint, digest string"
_STEP = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in lower-case hexadecimal digits; each value is preceded by its length, a null one is ``-``."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]), 256)


def _parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(rows: pa.Table) -> list[list[str]]:
    """The digests of a page's slots and of all levels above them up to its single top.

    If rows share a place, the smallest digest takes it.
    """
    nodes, digests = rows["nodes"][0].as_py(), rows["digest"].to_pylist()
    slots: list[str | None] = [None] * min(1 << _PAGE_BITS, nodes)
    for slot, digest in zip((rows["place"].to_numpy() & ((1 << _PAGE_BITS) - 1)).tolist(), digests):
        slots[slot] = digest if slots[slot] is None else min(slots[slot], digest)
    levels = [[digest for digest in slots if digest is not None]]
    # pages of a group that has several are all reduced by the same number of levels
    while len(levels) <= _PAGE_LEVELS if nodes > 1 << _PAGE_BITS else len(levels[-1]) > 1:
        levels.append([_parent(levels[-1][i:i + FAN_OUT]) for i in range(0, len(levels[-1]), FAN_OUT)])
    return levels


def _top(rows: pa.Table) -> pa.Table:
    nodes = rows["nodes"][0].as_py()
    return pa.table({"group": rows["group"].slice(0, 1), "place": [rows["place"][0].as_py() >> _PAGE_BITS],
                     "nodes": [-(-nodes >> _PAGE_BITS)], "digest": [_levels(rows)[-1][0]]})


def _join_groups(rows: pa.Table) -> pa.Table:
    """The step from every group's digest to the root."""
    order = sorted(range(len(rows)), key=lambda i: rows["group"][i].as_py().encode())
    rows = rows.take(order)
    digests = rows["digest"].to_pylist()
    steps = [[{"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])}] for i in range(len(digests))]
    return pa.table({"group": rows["group"], "place": pa.array([0] * len(digests), pa.int64()), "subroot": digests, "root": [_parent(digests)] * len(digests),
                     "steps": pa.array(steps, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})


def _page_steps(rows: pa.Table, above: pa.Table) -> tuple[list[list[tuple[str, str]]], list[tuple[str, str]]]:
    """For every level of a page what stands before and after each of its digests, and the steps from its top to the root."""
    inside = []
    for digests in _levels(rows)[:-1]:
        runs = [digests[i:i + FAN_OUT] for i in range(0, len(digests), FAN_OUT)]
        inside.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
    return inside, [(step["before"], step["after"]) for step in above["steps"][0].as_py()]


def _pass_down(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The steps to the root from every node of a page."""
    inside, further = _page_steps(rows, above)
    places, out = rows["place"].to_numpy(), []
    for slot in (places & ((1 << _PAGE_BITS) - 1)).tolist():
        steps = [level[slot // FAN_OUT ** height] for height, level in enumerate(inside)] + further
        out.append([{"before": before, "after": after} for before, after in steps])
    return pa.table({"group": rows["group"], "place": places, "subroot": pa.array([above["subroot"][0].as_py()] * len(out)),
                     "root": pa.array([above["root"][0].as_py()] * len(out)),
                     "steps": pa.array(out, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})


def _prove(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of every row of a page, and the root that follows from it for the row as received."""
    inside, further = _page_steps(rows, above)
    beside = "".join(before + after for before, after in further)
    proofs, folded = [], []
    for slot, digest in zip((rows["place"].to_numpy() & ((1 << _PAGE_BITS) - 1)).tolist(), rows["received"].to_pylist()):
        steps = [level[slot // FAN_OUT ** height] for height, level in enumerate(inside)]
        proofs.append("".join(before + after for before, after in steps) + beside)
        for before, after in steps + further:
            digest = sha256((before + digest + after).encode()).hexdigest()
        folded.append(digest)
    size = len(proofs)
    return pa.table({"id": rows["id"], "leaf": rows["digest"], "subroot": np.repeat(above["subroot"].to_numpy(), size), "root": np.repeat(above["root"].to_numpy(), size),
                     "proof": proofs, "folded_root": folded})


def prove_rows(docs: DataFrame, columns: list[str], received: dict[str, str] | None = None, id_col: str = "doc_id",
               group_col: str = "lang") -> DataFrame:
    """Build the tree over ``columns`` of all rows, and check the rows as received against it.

    ``received`` names, for columns that may have changed since, those that hold the values
    to check.  Returns ``(id_col, leaf, subroot, root, proof, folded_root, verified)`` for
    every row: the digests of the row, its group and the whole, those beside its path from
    the bottom up, the root that follows from the proof and the row as received, and whether
    that is the true root.

    Groups are ordered by name, the one without a name first.  Ids are whole numbers.  A row
    without an id has no place in the tree: it has a leaf and the root, and is not verified.
    Rows that share group and id share a place, taken by the smallest digest; equal ones are
    all proven by it, others fail.  All rows of one id meet in one task, and all groups'
    digests in another, so ids should rarely repeat and groups be few.  An empty table gives
    no rows.
    """
    leaf = row_digest(*[F.col(c) for c in columns])
    now = [F.col((received or {}).get(c, c)) for c in columns]
    unchanged = F.lit(True)
    for before, after in (received or {}).items():
        unchanged = unchanged & F.col(before).eqNullSafe(F.col(after))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    ids = docs.select(group.alias("group"), F.col(id_col).cast("bigint").alias("id")).filter("id IS NOT NULL")
    index = checkpointed(rank_index(ids))
    sizes = index.groupBy("group").agg(F.sum("ids").alias("nodes"))
    most = sizes.agg(F.max("nodes")).first()[0] or 0
    leaves = docs.select(group.alias("group"), F.col(id_col).cast("bigint").alias("id"), leaf.alias("digest"), F.when(
        unchanged, leaf).otherwise(row_digest(*now)).alias("received"))
    page = F.shiftright("place", _PAGE_BITS).alias("page")
    placed = with_ranks(leaves.filter("id IS NOT NULL"), index).join(sizes, "group").select(
        "group", F.col("rank").cast("bigint").alias("place"), "nodes", "digest", "received", "id")
    tiers = [placed]
    while most > 1 or len(tiers) == 1:
        tiers.append(tiers[-1].groupBy("group", page).applyInArrow(_top, _NODE))
        most = -(-most >> _PAGE_BITS)
    steps = f"group string, place bigint, subroot string, root string, steps {_STEP}"
    roots = tiers.pop().groupBy().applyInArrow(_join_groups, steps)
    above = roots
    for tier in reversed(tiers[1:]):
        above = tier.groupBy("group", page).cogroup(above.groupBy("group", "place")).applyInArrow(_pass_down, steps)
    proven = placed.groupBy("group", page).cogroup(above.groupBy("group", "place")).applyInArrow(
        _prove, "id bigint, leaf string, subroot string, root string, proof string, folded_root string")
    missing = leaves.filter("id IS NULL").join(roots.select("group", "subroot"), "group", "left").select(
        "id", F.col("digest").alias("leaf"), "subroot", roots.agg(F.max("root")).scalar().alias("root"), F.lit(None).cast("string").alias("proof"), F.lit(None).cast("string").alias("folded_root"))
    return proven.unionByName(missing).select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "leaf", "subroot", "root", "proof", "folded_root",
                                              F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
