"""Document rates that bring a corpus to target shares of tokens per domain.

Documents belong to domains softly: a classifier, fitted on labelled documents,
gives each a probability for every domain.  The expected tokens of a domain are
the sum over documents of rate, tokens and probability.  Starting from one copy of
every document, projected gradient steps move the rates, never below zero, until
these sums match the targets in the least-squares sense.  A scarce domain repeats as
often as its target demands, so targets should suit the documents there are.
Steps carry on a growing part of the movement before them, which takes far fewer
passes over the corpus than plain ones to come as close.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.batches import chunks, hash_words, map_batches
from eddy.llm.components import checkpointed

FEATURES = 1 << 18
#: The classifier is fitted on at most so many labelled documents, chosen by a hash of their ids.
MAX_LABELLED = 8192
MAX_STEPS = 20
TOLERANCE = 1e-4
#: Texts examined at once; their words take many times as much memory.
_TEXT_BYTES = 1 << 20


def _features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and its distinct hashed words with the places where each text's begin."""
    words = hash_words(texts)
    counts = np.diff(words.begin)
    rows = np.repeat(np.arange(len(texts)), counts)
    pairs = np.unique(rows * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64))
    return counts, pairs % FEATURES, np.searchsorted(pairs, np.arange(len(texts) + 1) * FEATURES)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_classifier(docs: DataFrame, domains: DataFrame, names: list[str], id_col: str = "doc_id", text_col: str = "text",
                   domain_col: str = "domain", epochs: int = 8) -> np.ndarray:
    """Weights of a logistic regression on which words a text has; the last row holds each domain's own weight.

    ``domains`` gives a domain to some documents; rows with other names or nulls are ignored.
    """
    chosen = (domains.select(F.col(id_col), F.col(domain_col).alias("domain")).filter(F.col("domain").isin(names))
              .dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", _TEXT_BYTES):
            _, features, begin = _features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(features, pa.int32()))],
                                             ["domain", "features"])

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col).orderBy(F.xxhash64(id_col)) \
        .select("domain", "text").transform(map_batches, extract, "domain string, features array<int>").toArrow()
    weights, squares = np.zeros((FEATURES + 1, len(names))), np.full((FEATURES + 1, len(names)), 1e-8)
    examples = [(names.index(d), np.append(np.asarray(f.values), FEATURES)) for d, f in zip(rows["domain"].to_pylist(), rows["features"])]
    for _ in range(epochs):
        for target, features in examples:
            gradient = _softmax(weights[features].sum(axis=0))
            gradient[target] -= 1
            squares[features] += gradient ** 2
            weights[features] -= 0.1 * gradient / np.sqrt(squares[features])
    return weights


def posteriors(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, tokens, posterior)``: number of words and probability of each domain; a null text counts as empty."""
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in chunks(batches, "text", _TEXT_BYTES):
            counts, features, begin = _features(batch.column(1))
            sums = np.vstack([np.zeros(table.shape[1]), np.cumsum(table[features], axis=0, dtype=np.float64)])
            found = _softmax(sums[begin[1:]] - sums[begin[:-1]] + table[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.ListArray.from_arrays(
                pa.array(np.arange(len(found) + 1) * table.shape[1], pa.int32()), pa.array(found.ravel()))], [id_col, "tokens", "posterior"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).transform(
        map_batches,
        predict, f"`{id_col}` {id_type}, tokens bigint, posterior array<double>")


def _rates(posterior: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """The rates after these steps: each moves a document by its expected share of the domains' changes."""
    rates = moved = np.ones(len(posterior))
    weight = 1.0
    for step in steps:
        before, moved = moved, np.maximum(rates - posterior @ step, 0)
        last, weight = weight, (1 + (1 + 4 * weight ** 2) ** 0.5) / 2
        rates = np.maximum(moved + (last - 1) / weight * (moved - before), 0)
    return rates


def fit_rates(soft: DataFrame, targets: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """Add ``rate`` to a table of posteriors, for target tokens by domain.

    Only one number per domain leaves the executors in a step.  Rates are not
    stored between steps but replayed from the steps, of which there are at most
    ``MAX_STEPS``.  Errors are measured relative to the domains' present tokens,
    which makes a step length of one safe.
    """
    width = len(targets)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width)
            for batch in batches:
                posterior = np.asarray(batch.column(1).flatten()).reshape(-1, width)
                total += (_rates(posterior, steps) * np.asarray(batch.column(0))) @ posterior
            yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(total)], ["domain", "tokens"])

        rows = soft.select("tokens", "posterior").transform(map_batches, add, "domain bigint, tokens double").groupBy("domain").agg(F.sum("tokens")).collect()
        return np.array([tokens for _, tokens in sorted(map(tuple, rows))] or [0.0] * width)

    steps: list[np.ndarray] = []
    present = totals(steps)
    scale = np.maximum(present, 1.0)
    now = present
    while len(steps) < MAX_STEPS and np.abs(now - targets).max() > TOLERANCE * max(1.0, targets.sum()):
        steps.append((now - targets) / scale)
        now = totals(steps)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = np.asarray(batch.column(2).flatten()).reshape(-1, width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(posterior, steps))], [*batch.schema.names, "rate"])

    id_type = soft.schema[id_col].dataType.simpleString()
    return soft.select(id_col, "tokens", "posterior").transform(map_batches, apply, f"`{id_col}` {id_type}, tokens bigint, posterior array<double>, rate double")


def mix(docs: DataFrame, domains: DataFrame, shares: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text",
        domain_col: str = "domain") -> DataFrame:
    """``(id_col, tokens, posterior, rate, copies)`` for every document.

    ``shares`` names the domains and each one's share of all tokens, which stay as
    many as they are.  ``copies`` rounds the rate up or down by a hash of the id, so
    that copies match rates on average.  Without labelled documents every domain is
    equally likely and all rates move alike.
    """
    names = list(shares)
    weights = fit_classifier(docs, domains, names, id_col, text_col, domain_col)
    soft = checkpointed(posteriors(docs, weights, id_col, text_col))
    total = soft.agg(F.sum("tokens")).first()[0] or 0
    rated = fit_rates(soft, np.array([shares[name] for name in names]) / sum(shares.values()) * total, id_col)
    chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
