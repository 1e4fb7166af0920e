"""Scoring texts with a hashed maximum-entropy language model.

A word is predicted in two steps: its class, then the word within the class.  The
words seen most often in training form classes of equal size by frequency; all
others share one class, in which chances follow training counts.  Both steps are
softmax models over features of the two words before: each by itself, and the pair,
hashed into tables of fixed size.  Every partition runs gradient steps over all its
training texts from the same start, and the resulting weights are averaged.

Beside the model's score every text has that of plain word frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.batches import chunks, hash_words, mix
from eddy.llm.components import checkpointed

END = np.uint64(0x5851F42D4C957F2D)
CLASSES, CLASS_WORDS = 32, 32
FEATURES, WORD_FEATURES = 4096, 512
#: Counts of so many words go to every task; counts of the others are joined.
SHARED_WORDS = 1 << 18
SMOOTHING = 0.1
_BATCH = 4096
_RATE = 0.15


class Sequence(NamedTuple):
    """Tokens of several texts in order, each text's last token being an end, with the two tokens before each."""

    tokens: np.ndarray
    text: np.ndarray
    features: tuple[np.ndarray, ...]


def read_sequence(texts: pa.StringArray) -> Sequence:
    words = hash_words(texts)
    tokens = np.insert(words.hashes, words.begin[1:], END)
    lengths = np.diff(words.begin) + 1
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last, before = np.full(len(tokens), END), np.full(len(tokens), END)
    last[1:], before[2:] = tokens[:-1], tokens[:-2]
    last[place == 0], before[place < 2] = END, END
    hashes = mix(last), mix(before ^ np.uint64(1)), mix(last * np.uint64(3) ^ before)
    return Sequence(tokens, np.repeat(np.arange(len(texts)), lengths), tuple((h % np.uint64(FEATURES)).astype(np.uint16) for h in hashes))


class Vocabulary(NamedTuple):
    """The most frequent training tokens, sorted by hash: their counts, and ranks by frequency."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token, or -1."""
        if not len(self.hashes):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at, -1)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


class Model:
    """Weights of both steps; ``words`` has one row per feature for the words of all classes."""

    def __init__(self, classes: np.ndarray, words: np.ndarray):
        self.classes, self.words = classes, words

    @staticmethod
    def start(counts: np.ndarray, total: int) -> Model:
        """Weights that give every word its training frequency, from the counts of the most frequent words."""
        head = np.zeros(CLASSES * CLASS_WORDS)
        head[:len(counts)] = counts[:len(head)]
        classes = np.append(head.reshape(CLASSES, -1).sum(axis=1), max(0, total - head.sum()))
        shares = (np.log((values + SMOOTHING) / (values.sum() + 1)) for values in (classes, head))
        by_class, by_word = (np.tile(share / 2, (size, 1)).astype(np.float32) for share, size in zip(shares, (FEATURES, WORD_FEATURES)))
        return Model(by_class * np.float32(2 / 3), by_word)

    def scores(self, features: tuple[np.ndarray, ...], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log chances of all classes; the rows that are words of a class, and log chances of the words of that class."""
        by_class = _log_softmax(self.classes[features[0]] + self.classes[features[1]] + self.classes[features[2]])
        rows = np.flatnonzero(ranks < CLASSES * CLASS_WORDS)
        words = self.words.reshape(WORD_FEATURES, CLASSES, CLASS_WORDS)
        group = ranks[rows] // CLASS_WORDS
        return by_class, rows, _log_softmax(words[features[0][rows] % WORD_FEATURES, group] + words[features[1][rows] % WORD_FEATURES, group])

    def log_chances(self, features: tuple[np.ndarray, ...], ranks: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's chance; of its class only for words outside the vocabulary's head."""
        by_class, rows, by_word = self.scores(features, ranks)
        out = by_class[np.arange(len(ranks)), np.minimum(ranks // CLASS_WORDS, CLASSES)].astype(np.float64)
        out[rows] += by_word[np.arange(len(rows)), ranks[rows] % CLASS_WORDS]
        return out

    def learn(self, features: tuple[np.ndarray, ...], ranks: np.ndarray, squares: tuple[np.ndarray, np.ndarray]) -> None:
        """One gradient step over a batch of tokens."""
        by_class, rows, by_word = self.scores(features, ranks)
        error = np.exp(by_class)
        error[np.arange(len(ranks)), np.minimum(ranks // CLASS_WORDS, CLASSES)] -= 1
        for feature in features:
            _descend(self.classes, squares[0], feature, error)
        error = np.exp(by_word)
        error[np.arange(len(rows)), ranks[rows] % CLASS_WORDS] -= 1
        group = ranks[rows] // CLASS_WORDS
        for feature in features[:2]:
            _descend(self.words.reshape(-1, CLASS_WORDS), squares[1], ((feature[rows] % WORD_FEATURES) * np.int64(CLASSES) + group).astype(np.uint16), error)


def _descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, error: np.ndarray) -> None:
    if not len(rows):
        return
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    gradient, rows = np.add.reduceat(error[order], first, axis=0), ordered[first]
    squares[rows] += gradient ** 2
    weights[rows] -= _RATE * gradient / np.sqrt(squares[rows])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(token, count)`` over all texts; tokens are 64-bit hashes of lower-cased words, and one end for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            tokens, counts = np.unique(hash_words(batch.column(0)).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(tokens, END).view(np.int64)), pa.array(np.append(counts, len(batch)))], ["token", "count"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "token bigint, count bigint").groupBy("token").agg(
        F.sum("count").alias("count"))


def train(docs: DataFrame, vocabulary: Vocabulary, total: int, text_col: str = "text") -> Model:
    """The model after one pass over all training texts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    head = np.zeros(min(CLASSES * CLASS_WORDS, len(vocabulary.ranks)))
    in_head = vocabulary.ranks < len(head)
    head[vocabulary.ranks[in_head]] = vocabulary.counts[in_head]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known, model, seen = shared.value, Model.start(head, total), 0
        squares = tuple(np.full((weights.size // width, width), 1.0, np.float32) for weights, width in ((model.classes, CLASSES + 1), (model.words, CLASS_WORDS)))
        for batch in chunks(batches, "text"):
            sequence = read_sequence(batch.column(0))
            place = known.find(sequence.tokens)
            ranks = np.where(place < 0, SHARED_WORDS, known.ranks[place]) if len(known.ranks) else np.full(len(place), SHARED_WORDS)
            for i in range(0, len(ranks), _BATCH):
                model.learn(tuple(f[i:i + _BATCH] for f in sequence.features), ranks[i:i + _BATCH], squares)
            seen += len(ranks)
        if seen:
            flat = np.concatenate([model.classes.ravel(), model.words.ravel()])
            parts = [(part * np.float32(seen)).tobytes() for part in np.array_split(flat, 16)]
            yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([TaskContext.get().partitionId() % 64] * 16, pa.int32()),
                                              pa.array([float(seen)] * 16), pa.array(parts, pa.binary())], ["slice", "part", "tokens", "weights"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total_weights = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in rows.weights)
        return pd.DataFrame({"slice": rows.slice[:1], "part": rows.part[:1], "tokens": [rows.tokens.sum()], "weights": [total_weights.astype(np.float32).tobytes()]})

    schema = "slice int, part int, tokens double, weights binary"
    fitted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(fit, schema)
    merged = fitted.groupBy("slice", "part").applyInPandas(add, schema).groupBy("slice").applyInPandas(add, schema).orderBy("slice").collect()
    start = Model.start(head, total)
    if not merged:
        return start
    flat = np.concatenate([np.frombuffer(row["weights"], np.float32) / np.float32(row["tokens"]) for row in merged])
    return Model(flat[:start.classes.size].reshape(start.classes.shape), flat[start.classes.size:].reshape(start.words.shape))


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Scores are base-10 logarithms of a text's chance, ends included.  ``base_score``
    takes each word's training count plus 0.1, relative to all tokens and one word
    more than the distinct ones.  A null text is empty and has only an end.
    """
    counts = checkpointed(count_words(training, text_col))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("count"), "token").limit(SHARED_WORDS).toArrow()
    hashes, known_counts = np.asarray(top["token"]).view(np.uint64), np.asarray(top["count"])
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], known_counts[order], order)
    model = train(training, vocabulary, total, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model.classes, model.words))
    head = CLASSES * CLASS_WORDS
    log_all = np.log10(total + SMOOTHING * (distinct + 1))
    log_rest = np.log10(total - int(known_counts[:head].sum()) + SMOOTHING * (distinct - min(distinct, head) + 1))
    id_type = docs.schema[id_col].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, classes, words = shared.value
        fitted = Model(classes, words)
        for batch in chunks(batches, "text"):
            tokens, text, features = read_sequence(batch.column(1))
            place, size = known.find(tokens), len(batch)
            seen = place >= 0
            ranks = np.where(seen, known.ranks[place], SHARED_WORDS) if len(known.ranks) else np.full(len(place), SHARED_WORDS)
            logs = np.concatenate([fitted.log_chances(tuple(f[i:i + _BATCH] for f in features), ranks[i:i + _BATCH]) for i in range(0, len(ranks), _BATCH)])
            logs = logs / np.log(10)
            frequency = np.zeros(len(tokens))
            frequency[seen] = np.log10(known.counts[place[seen]] + SMOOTHING)
            logs += np.where(ranks < head, 0, frequency - log_rest)
            rare = np.flatnonzero(~seen)
            ends = np.searchsorted(text[rare], np.arange(size + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.bincount(text, minlength=size)), pa.array(np.bincount(text[seen], minlength=size)),
                pa.array(np.bincount(text, frequency - log_all, size)), pa.array(np.bincount(text, logs, size)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[rare].view(np.int64)))],
                [id_col, "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = checkpointed(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(
        apply, f"`{id_col}` {id_type}, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()))
    rest = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left").groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        id_col, "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
