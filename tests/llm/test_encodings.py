"""Exact comparisons with the public tokenizer libraries, and round trips."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest

from eddy.llm import byte_bpe, queries, token_files
from eddy.llm.batches import joined_runs

#: Invented texts with odd characters, repeats and none at all.
TEXTS = [None, "", " ", "Hello, hello  world\n\n\tyes", "naïve café 東京 12345 ''s're", "x" * 3000, "ab" * 400 + " end", "\x00 \x1f é  z", "the the the"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id bigint, text string, token_ids string")


def test_byte_encoding_equals_the_library_and_decodes(documents):
    import tiktoken

    ranks = byte_bpe.read_ranks(queries.vocabulary_file(queries.BYTE_VOCABULARY))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_plans_do_not_spell_out_the_vocabulary(documents, capsys):
    ranks = byte_bpe.read_ranks(queries.vocabulary_file(queries.BYTE_VOCABULARY))
    byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).explain(True)
    assert 1000 < len(capsys.readouterr().out) < 100_000


def test_coded_blocks_return_the_same_ids():
    random = np.random.default_rng(3)
    for ids in (np.zeros(0, np.int64), np.array([7]), np.zeros(9000, np.int64), random.integers(0, token_files.MAX_ID - 2, 20000),
                np.tile(random.integers(0, 50000, 70), 300)):
        assert (token_files.decode_blocks(token_files.encode_blocks(ids), len(ids)) == ids).all()


def test_stored_tokens_equal_the_library(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    documents.write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(queries.vocabulary_file(queries.WORD_VOCABULARY))
    start = 0
    for row in queries.stored_tokens(spark, str(tmp_path)).orderBy("doc_id").collect():
        ids = [*library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, queries.END_ID]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert os.environ["TOKENIZER_DIR"]


def test_words_give_the_ids_of_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    # invented texts: marks that join with the letter or sign before them, signs in runs, a special token's name, letters that change length
    texts = ["don't. Don'T, we're; it's...", "J\u030c. J\u030c a=\u0338b e\u0301! \u0130. \u00c9t\u00e9,\u00dfa", "a<|endoftext|>b end<|x.", None, "",
             "x_y a-b-c 1.5 \u00b2. \u2167a, \tq\u00a0r.\r\ns", "###a***b$$$ ''s. \u6771\u4eac\u3002ok", "  the  the\n\nthe. "]
    library = Tokenizer.from_file(queries.vocabulary_file(queries.WORD_VOCABULARY))
    want = [[*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    encode, asked = queries._word_encoder(library.to_str())(), []
    words = token_files._Words(lambda some: asked.extend(some) or encode(some), 1)
    for _ in range(2):  # the second time from the words met before
        ids, counts = words.ids_of(pa.array(texts, pa.string()))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert len(asked) == len(set(asked))


def test_long_texts_are_encoded_in_small_segments(spark, tmp_path):
    def make_encoder():
        return lambda words: (np.ones(len(words), np.int32), np.arange(2, len(words) + 2, dtype=np.int32))

    texts = spark.range(0, 10, 1, 1).selectExpr("id AS doc_id", "rtrim(repeat('word ', 200000)) AS text")
    token_files.write_tokens(texts, str(tmp_path / "tokens"), make_encoder, 1)
    # memory that a task needs grows with the largest segment
    assert spark.read.parquet(str(tmp_path / "tokens")).agg({"n_ids": "max"}).first()[0] <= 1_000_000
    rows = token_files.read_tokens(spark, str(tmp_path / "tokens")).selectExpr("doc_id", "start", "octet_length(ids) / 4 AS n").orderBy("doc_id").collect()
    assert [tuple(row) for row in rows] == [(i, i * 200_001, 200_001) for i in range(10)]


def test_no_documents_give_no_rows(spark, documents):
    ranks = byte_bpe.read_ranks(queries.vocabulary_file(queries.BYTE_VOCABULARY))
    assert byte_bpe.encode(documents.limit(0), ranks).count() == 0


def test_joining_runs_takes_little_more_memory_than_the_result():
    values, starts, lengths = np.arange(1000, dtype=np.int32), np.arange(0, 1000, 10), np.full(100, 10)
    order = np.random.default_rng(1).integers(0, 100, 2_000_000, np.int32)
    tracemalloc.start()
    joined = joined_runs(values, starts, lengths, order)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (joined == values.reshape(100, 10)[order].ravel()).all() and joined.dtype == np.int32
    assert peak < 4 * joined.nbytes
    assert len(joined_runs(values, starts, lengths, order[:0])) == 0
