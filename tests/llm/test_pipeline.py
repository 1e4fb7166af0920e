"""Stages of the corpus pipeline on small made-up rows."""

import base64
import hashlib

import corpus_pipeline
from eddy.llm import queries

#: Invented words without repeats, which pass the fixed quality rules.
TEXT = " ".join(f"word{i}" for i in range(100, 220))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "made up", None if text is None else len(text)) for i, text in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_rows_without_or_with_the_same_id_pass_all_stages_once(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, [(None, TEXT), (7, TEXT.replace("word150", "lake")), (7, TEXT.replace("word160", "field")), (7, TEXT)])
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 4
    copies = documents(spark, [(7, TEXT), (7, TEXT), (None, TEXT), (8, "another text of a few words")])
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_first_copies(spark, copies, str(tmp_path)).collect()) == [7, 8]


def test_last_stage_returns_the_token_ids(spark, tmp_path, monkeypatch):
    (tmp_path / queries.BYTE_VOCABULARY).write_text("".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    row = corpus_pipeline.encode_texts(spark, documents(spark, [(1, "ab c")]), str(tmp_path)).first()
    assert bytes(row["token_ids"]) == b"".join(byte.to_bytes(4, "little") for byte in b"ab c")
    assert row["ids_sha256"] == hashlib.sha256(row["token_ids"]).hexdigest()


def test_passages_that_earlier_rows_have_are_cut(spark, tmp_path):
    own = " ".join(f"own{i}" for i in range(80))
    left = corpus_pipeline.cut_repeats(spark, documents(spark, [(1, TEXT), (2, own + " " + TEXT), (3, None), (4, "")]).coalesce(1), str(tmp_path))
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in left.collect()} == {
        1: (TEXT, len(TEXT)), 2: (own + " ", len(own) + 1), 3: (None, None), 4: ("", 0)}


def test_mixing_keeps_clean_documents_and_columns_of_any_name(spark, tmp_path):
    rows = [(i, ("nasty words " if i % 4 == 0 else "pleasant lines ") * 20 + str(i)) for i in range(200)]
    spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i, _ in rows[:120]], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, rows).selectExpr("*", "'a' AS copies", "'b' AS document", "'c' AS col", "'d' AS tokens")
    mixed = corpus_pipeline.mix_domains(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    found = mixed.toPandas()
    assert set(found.doc_id[found.doc_id % 4 > 0]) == {i for i in range(200) if i % 4}
    assert (found.doc_id % 4 == 0).mean() < 0.05
    assert set(found.copies) == {"a"} and set(found["col"]) == {"c"}


def test_whole_run_keeps_one_of_equal_documents(spark, tmp_path):
    """The table has a column named like the pipeline's own key, with equal values."""
    distinct = [" ".join(f"{letter}{i}" for i in range(150)) for letter in "abc"]
    rows = [(1, distinct[0]), (2, distinct[0]), (3, distinct[1]), (4, distinct[2]), (5, "too short"), (6, None), (None, "")]
    documents(spark, rows).selectExpr("*", f"0 AS {corpus_pipeline.ROW}").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in (1, 2, 3, 4)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = {r["doc_id"]: r["decoded_sha256"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in rows if i in (1, 3, 4)}
