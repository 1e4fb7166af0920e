"""Each operator with production settings over a folder of corpus tables.

Functions take ``(spark, root)``, where ``root`` holds the Parquet tables, and add
digests to results so that whole texts and id sequences can be compared cheaply.
Vocabulary files are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain, compress

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import byte_bpe, chat, language_model, manifest, mixing, passages, quality, repeated_windows, simhash, token_files, top_k, url_filter, whitening
from eddy.llm.batches import joined_runs
from eddy.session import new_work_dir
from eddy.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
_LETTERS = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+").fullmatch
TARGET_SHARES = {"clean": 0.95, "poor": 0.05, "toxic": 0.0}


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a passage of 50 words or more of an earlier one, with the places of the passages."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and digest what is read back from them, one row for each."""
    read = chat.read_turns(chat.format_windows(conversations))
    return read.select("conv_id", F.col("n_turns").cast("bigint").alias("n_turns"), F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("targets").cast("bigint").alias("loss_chars"), F.sha2("targets", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("bigint").alias("formatted_chars"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_texts(documents: DataFrame) -> DataFrame:
    """Encode whole texts by the multilingual byte vocabulary, decode the ids, and add digests of both."""
    ranks = byte_bpe.read_ranks(vocabulary_file(BYTE_VOCABULARY))
    return byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Number of token ids of every document, with digests of the ids and of the text read back from them."""
    return encoded_texts(read_table(spark, root, "documents")).drop("token_ids")


def _word_encoder(vocabulary: str) -> Callable[[], token_files.Encoder]:
    def make() -> token_files.Encoder:
        from tokenizers import Tokenizer

        # a task has one core, and each further thread would keep memory of its own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary)
        ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        ends_word[[number for token, number in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

        def encode_each(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [text.ids for text in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.fromiter(map(len, found), np.int32, len(found)), np.fromiter(chain.from_iterable(found), np.int32)

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            # a word of letters has one token that ends a word, its last, so many can be encoded as one text
            plain = np.fromiter((_LETTERS(word) is not None for word in words), bool, len(words))
            letters = list(compress(words, plain))
            _, together = encode_each([" ".join(letters[i:i + 256]) for i in range(0, len(letters), 256)])
            lengths, others = encode_each(list(compress(words, ~plain)))
            lengths = np.concatenate([np.diff(np.flatnonzero(ends_word[together]), prepend=-1).astype(np.int32), lengths])
            place = np.empty(len(words), np.int64)
            place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(words))
            return lengths[place], joined_runs(np.concatenate([together, others]), np.cumsum(lengths) - lengths, lengths, place)

        return encode

    return make


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as compressed token files and report each document as read back from them."""
    with open(vocabulary_file(WORD_VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"), path, _word_encoder(vocabulary), END_ID)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document is kept."""
    return quality.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def held_out(doc_id: Column) -> Column:
    """A tenth of all documents, chosen by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned from those that are not held out."""
    documents = read_table(spark, root, "documents")
    return language_model.score(documents, documents.filter(~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))).select(
        "*", held_out(F.col("doc_id")).alias("held_out"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return top_k.top_k(vectors, vectors.filter("vec_id % 20 = 0"))


def label_domains(labels: DataFrame) -> DataFrame:
    """Domains of labelled documents: toxic ones, and clean and poor ones among the rest."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
                         .when(F.col("quality") == 0, "poor").alias("domain"))


def mixed_rates(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return mixing.mix(documents, label_domains(labels), TARGET_SHARES)


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate and number of copies of every document that bring the corpus to the target shares of tokens."""
    return mixed_rates(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the runs of 50 bytes that earlier documents have too, as numbers and a digest."""
    cut = repeated_windows.cut_repeated_windows(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 16 whitened components of every usable vector, with entries in steps of one 64th."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", whitening.whole_vector(F.col("embedding"), 64.0, 1_000_000).alias("vector"))
    return whitening.whiten(vectors)


def proven_documents(documents: DataFrame, received_text: str) -> DataFrame:
    """Digests that prove every document, and whether it still has them with the text in column ``received_text``."""
    proven = manifest.prove_rows(documents, ["doc_id", "source", "lang", "n_chars", "text"], {"text": received_text})
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
