"""Prepare a corpus for training: from raw documents to token ids.

Each stage is written to a table before the next one reads it, so a lost executor
or a failed stage never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import mixing, passages, quality, queries, simhash
from eddy.llm.components import stored
from eddy.session import new_work_dir
from eddy.sources.tables import read_table


#: Names each row, as document ids may be null or repeat.
ROW = "pipeline_row"
#: The quality rules leave next to no poor documents to repeat, so none are asked for.
TARGET_SHARES = {"clean": 1.0, "poor": 0.0, "toxic": 0.0}


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key for every row, written so that all readers see the same one."""
    if ROW in docs.columns:
        return docs
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def by_row(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """What ``facts`` says of document ids, for each row of ``docs`` with such an id."""
    return facts.join(docs.select("doc_id", ROW), "doc_id").drop("doc_id")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs = keyed(docs)
    judged = quality.judge(docs, by_row(docs, read_table(spark, sf_dir, "labels")), ROW)
    return docs.join(judged.filter("kept").select(ROW), ROW, "left_semi")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id; a null id counts as the largest."""
    docs = keyed(docs)
    groups = simhash.near_duplicates(docs, ROW).select(ROW, "component_id").join(docs.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    return docs.join(groups.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW)).select(ROW), ROW, "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document further up in the table has too."""
    docs = keyed(docs)
    cut = passages.cut_passages(docs, passages.repeated_passages(docs, ROW), ROW)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that domains reach their target shares of tokens."""
    docs = keyed(docs)
    domains = by_row(docs, queries.label_domains(read_table(spark, sf_dir, "labels")))
    copies = mixing.mix(docs, domains, TARGET_SHARES, ROW).filter("copies > 0").select(ROW, F.array_repeat(F.lit(0), F.col("copies")).alias("copies"))
    # a struct keeps the documents' own columns apart, whatever their names
    documents = docs.select(ROW, F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != ROW]).alias("document"))
    return documents.join(copies, ROW).select("document", F.explode("copies")).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    return queries.encoded_texts(docs)


STAGES = [("quality rules", keep_good), ("near-duplicates", keep_first_copies), ("repeated passages", cut_repeats),
          ("domain mixing", mix_domains), ("byte-pair encoding", encode_texts)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents").drop(ROW)
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
