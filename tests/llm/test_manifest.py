"""Hash tree and ranks against plain versions, on small made-up rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm.id_ranks import rank_index, with_ranks
from eddy.llm.manifest import prove_rows


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves: dict):
    """Subroots, root and siblings of every (group, id) by a plain walk through the tree."""
    subroots, beside = {}, {key: [] for key in leaves}
    for group in {g for g, _ in leaves}:
        nodes = [([key], leaves[key]) for key in sorted(k for k in leaves if k[0] == group)]
        while len(nodes) > 1:
            above = []
            for at in range(0, len(nodes), 8):
                run = nodes[at:at + 8]
                for i, (keys, _) in enumerate(run):
                    for key in keys:
                        beside[key] += [d for j, (_, d) in enumerate(run) if j != i]
                above.append((sum((keys for keys, _ in run), []), digest(*[d for _, d in run])))
            nodes = above
        subroots[group] = nodes[0][1]
    order = sorted(subroots, key=lambda g: ("" if g is None else "=" + g).encode())
    for group, doc in leaves:
        beside[group, doc] += [subroots[g] for g in order if g != group]
    return subroots, digest(*[subroots[g] for g in order]), {key: "".join(found) for key, found in beside.items()}


def test_ranks_of_scattered_ids(spark):
    random = np.random.default_rng(2)
    ids = np.unique(np.concatenate([random.integers(-2 ** 63, 2 ** 63 - 1, 60), np.arange(-40, 700), [2 ** 63 - 1, -2 ** 63]]))
    rows = spark.createDataFrame([("a" if i % 3 else "b", int(v)) for i, v in enumerate(ids)], "group string, id bigint")
    found = {(r["group"], r["id"]): r["rank"] for r in with_ranks(rows, rank_index(rows)).collect()}
    for group in "ab":
        ordered = sorted(i for g, i in found if g == group)
        assert [found[group, i] for i in ordered] == list(range(len(ordered)))
    assert len(found) == len(ids)


@pytest.mark.parametrize("large", [9, 4200])
def test_tree_equals_a_plain_walk(spark, large):
    rows = [(i * 7 - 50, "en", f"Text {i}") for i in range(large)] + [(i, "de", "ä" * i) for i in range(65)] + [(5, None, None), (3, "fr", "Bon")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, lang string, text string, place string").withColumn("came", F.lower("text"))
    subroots, root, beside = plain_tree({(lang, doc): leaf_of(doc, lang, text) for doc, lang, text in rows})
    texts = {leaf_of(*r): r for r in rows}
    found = prove_rows(docs, ["doc_id", "lang", "text"], {"text": "came"}).collect()
    assert len(found) == len(rows)
    for row in found:
        doc, lang, text = texts[row["leaf"]]
        assert (row["doc_id"], row["subroot"], row["root"], row["proof"]) == (doc, subroots[lang], root, beside[lang, doc])
        assert row["verified"] == (text is None or text == text.lower()) == (row["folded_root"] == root)


def test_rows_without_or_with_the_same_id(spark):
    docs = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, "en", "c"), (None, "xx", "d")], "doc_id bigint, lang string, text string")
    found = {(r["leaf"], r["verified"]): r for r in prove_rows(docs, ["text"]).collect()}
    first = min(leaf_of("a"), leaf_of("b"))
    assert {leaf: ok for leaf, ok in found} == {leaf_of("a"): first == leaf_of("a"), leaf_of("b"): first == leaf_of("b"), leaf_of("c"): False, leaf_of("d"): False}
    assert {r["root"] for r in found.values()} == {digest(first)} and found[leaf_of("d"), False]["subroot"] is None
    assert prove_rows(docs.filter("false"), ["text"]).collect() == []
