"""Repeated windows of bytes against brute force, on small made-up rows."""

import numpy as np
import pytest

from eddy.llm.repeated_windows import cut_repeated_windows


def brute_force(rows, length):
    """Texts left after removing every byte covered by a window that a document of smaller id has too."""
    first = {}
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, raw in texts:
        for i in range(len(raw) - length + 1):
            first[raw[i:i + length]] = min(doc, first.get(raw[i:i + length], doc))
    out = {}
    for doc, raw in texts:
        keep = np.ones(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if first[raw[i:i + length]] < doc:
                keep[i:i + length] = False
        edges = np.flatnonzero(np.diff(np.concatenate(([1], keep, [1])).astype(int)))
        out[doc] = bytes(np.frombuffer(raw, np.uint8)[keep]), [(int(a), int(b - a)) for a, b in edges.reshape(-1, 2)]
    return out


def made_up_rows(seed: int):
    """Invented texts that share passages, are near copies of each other, repeat one letter, or are short."""
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(list("abcdeé "), 5)) for _ in range(30)]
    rows = [(i * 3, "".join(random.choice(words, random.integers(0, 60)))) for i in range(40)]
    rows += [(i, rows[i][1][:70] + "x" + rows[i + 1][1]) for i in range(1, 30, 3)]
    return rows + [(200, "a" * 300), (201, "a" * 130 + "b"), (202, None), (203, ""), (204, rows[5][1]), (205, "short"), (206, "short")]


@pytest.mark.parametrize("length, chunk_bytes", [(50, 400), (50, 1 << 20), (17, 900), (90, 2000)])
def test_same_bytes_go_as_by_brute_force(spark, length, chunk_bytes):
    rows = made_up_rows(length)
    docs = spark.createDataFrame([(doc, text, "clash") for doc, text in rows], "doc_id bigint, text string, chunk string")
    found = cut_repeated_windows(docs, length, chunk_bytes=chunk_bytes).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in found} == brute_force(rows, length)


def test_rows_of_equal_id_keep_their_text_and_rows_without_one_come_last(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "other " + text)], "doc_id bigint, text string")
    found = sorted((r["doc_id"] or 9, bytes(r["kept"])) for r in cut_repeated_windows(docs, 10).collect())
    assert found == [(1, text.encode()), (1, text.encode()), (9, b""), (9, b"other ")]


def test_empty_table(spark):
    assert cut_repeated_windows(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
