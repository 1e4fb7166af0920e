"""Operators on documents against brute force, on small made-up rows."""

import numpy as np
import pytest

from eddy.llm import chat, mixing, passages, simhash, top_k, url_filter

#: Invented words; a passage of 60 of them is repeated below.
WORDS = [f"w{i}" for i in range(400)]


def test_shared_passages_are_found_and_cut(spark):
    rows = [(1, " ".join(WORDS[:200]), 1), (2, " ".join(["a b c"] + WORDS[100:160] + ["d e"]), 2), (3, " ".join(WORDS[200:300]), 3),
            (4, "", 4), (5, None, 5), (6, " ".join(WORDS[:200]), 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id int")
    found = passages.repeated_passages(docs)
    assert sorted((r[0], r[1], [tuple(p) for p in r[2]]) for r in found.collect()) == [(2, 1, [(3, 60)]), (6, 1, [(0, 200)])]
    left = {r["doc_id"]: r["text"] for r in passages.cut_passages(docs, found).collect()}
    assert left == {1: rows[0][1], 2: "a b c d e", 3: rows[2][1], 4: "", 5: None}


def test_later_documents_share_a_passage_that_the_earliest_similar_one_lacks(spark):
    passage = WORDS[:50]
    changed = ["x" if i in (7, 28) else word for i, word in enumerate(passage)]
    docs = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(["a"] + passage)), (3, " ".join(["b", "c"] + passage))], "doc_id bigint, text string")
    assert [(r[0], r[1], [tuple(p) for p in r[2]]) for r in passages.repeated_passages(docs).collect()] == [(3, 2, [(2, 50)])]


def test_windows_without_a_passage_are_found_once(spark, monkeypatch):
    seen, matches = [], passages._matches
    monkeypatch.setattr(passages, "_matches", lambda windows, *rest: seen.append(windows) or matches(windows, *rest))
    docs = spark.createDataFrame([(1, " ".join(WORDS[:200])), (2, " ".join(WORDS[100:300]))], "doc_id bigint, text string")
    passages.repeated_passages(docs)
    # each reader of these windows would repeat a join in their plan, with a shuffle of all shared windows
    assert "Join" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()


def test_passage_with_inserted_word_is_covered_from_one_half():
    source = np.arange(1, 47)
    own = np.concatenate([source[:21], np.arange(100, 105), source[25:]])
    for diagonal in (0, 1):
        assert passages.covered(own, source, np.array([diagonal]), 46).sum() == 51


def test_every_occurrence_of_a_minimum_has_a_window():
    hashes = np.arange(100, 200, dtype=np.uint64) << np.uint64(30)
    hashes[[10, 40]] = 1 << 30
    place, low, high = passages.compact_windows(hashes, np.array([0, 100]), 46)
    assert [tuple(map(int, x)) for x in zip(place, low, high)][:2] == [(10, 0, 55), (40, 11, 85)]


def test_passage_is_found_behind_an_earlier_copy_of_one_of_its_lines(spark):
    docs = spark.createDataFrame([(1, " ".join(WORDS[8:28] + ["a", "b"] + WORDS[:50])), (2, " ".join(WORDS[:50]))], "doc_id bigint, text string")
    assert [(r[0], r[1], [tuple(p) for p in r[2]]) for r in passages.repeated_passages(docs).collect()] == [(2, 1, [(0, 50)])]


def test_close_fingerprints_are_linked(spark):
    random = np.random.default_rng(5)
    values = random.integers(-2**63, 2**63, 300)
    for count in (1, 2, 3):
        flips = np.array([sum(1 << int(b) for b in random.choice(63, count, replace=False)) for _ in range(300)])
        values = np.append(values, values[:300] ^ flips)
    table = spark.createDataFrame([(int(v),) for v in set(values.tolist())], "fingerprint bigint")
    found = {tuple(sorted(r)) for r in simhash.near_links(table).collect()}
    ordered = np.unique(values)
    expected = {(int(a), int(b)) for i, a in enumerate(ordered) for b in ordered[i + 1:][np.bitwise_count((ordered[i + 1:] ^ a).view(np.uint64)) <= 2]}
    assert found == expected


@pytest.mark.parametrize("url, expected", [
    ("http://A.example.net/en/x?q", ("a.example.net", "/en/x", "example.net/en/", "allow")), ("https://x.net/", ("x.net", "/", "net/", "block")),
    ("http://casino.example.org/", ("casino.example.org", "/", None, "block")), ("http://casinos.example.org/", ("casinos.example.org", "/", None, "allow")),
    (None, ("", "", None, "allow")), ("no scheme", ("", "", None, "allow"))])
def test_url_verdicts(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id bigint, url string, host string")
    row = url_filter.judge_urls(pages, {"net/": "block", "example.net/en/": "allow"}).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected


def test_conversations_read_back_from_windows(spark):
    rows = [(1, 0, "system", "be \\ brief </s>")] + [(1, i, "user" if i % 2 else "assistant", f"[INST] turn {i} " * i) for i in range(1, 12)] + [(2, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_windows(turns, budget=200, history=40)
    assert windows.filter("conv_id = 1").count() > 2
    read = {r["conv_id"]: r for r in chat.read_turns(windows).collect()}
    assert read[1]["turns"] == "".join(f"{role}\n{text}\n" for conv, _, role, text in rows if conv == 1)
    assert read[1]["targets"] == "".join(text for _, _, role, text in rows if role == "assistant")
    assert read[2]["turns"] == "\n\n"


def test_top_k_equals_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(60, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(60, None), (61, [float("nan")] * 5)], "vec_id bigint, embedding array<double>")
    whole = np.floor(vectors * 64)
    for row in top_k.top_k(table, table.filter("vec_id < 5"), k=7).collect():
        scores = whole @ whole[row["query_id"]]
        others = sorted((-s, i) for i, s in enumerate(scores) if i != row["query_id"])
        assert (-row["score"], row["vec_id"]) == others[row["rank"] - 1]


def test_rates_meet_targets_of_scarce_domains_too(spark):
    soft = spark.createDataFrame([(1, 100, [1.0, 0.0]), (2, 100, [0.0, 1.0]), (3, 200, [0.5, 0.5])], "doc_id bigint, tokens bigint, posterior array<double>")
    rates = {r["doc_id"]: r["rate"] for r in mixing.fit_rates(soft, np.array([300.0, 100.0])).collect()}
    assert abs(100 * rates[1] + 100 * rates[3] - 300) < 1 and abs(100 * rates[2] + 100 * rates[3] - 100) < 1
    scarce = spark.createDataFrame([(1, 9900, [1.0, 0.0]), (2, 100, [0.0, 1.0])], soft.schema)
    rates = {r["doc_id"]: r["rate"] for r in mixing.fit_rates(scarce, np.array([9000.0, 1000.0])).collect()}
    assert abs(9900 * rates[1] - 9000) < 1 and abs(100 * rates[2] - 1000) < 1
