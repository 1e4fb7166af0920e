"""Quality rules whose cutoffs are certified on labelled documents.

Fixed rules reject texts that are too short or mostly repeat themselves.  Further
rules compare shares, such as that of symbols, with cutoffs.  Cutoffs may be used
for a stratum of documents (a language, say) only if an exact binomial test on
labelled documents there shows that all of them together reject at most a set share
of good ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.batches import chunks, map_batches
from eddy.llm.components import checkpointed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Largest share of good documents that all rules together may reject in a stratum, and the chance that any certificate is wrong.
FALSE_REJECTION = 0.02
ERROR = 0.05
#: Cutoffs to choose from, from lenient to strict.
CUTOFFS = tuple(round(1 - 0.05 * i, 2) for i in range(1, 19)) + (0.08, 0.06, 0.04, 0.03, 0.02)
_FEW_STRATA = 10_000
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named by ``_COUNTS``; a null text counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0,) * len(_COUNTS)
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    joined = b"".join(words)
    chars = np.frombuffer(joined, np.uint8)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        inside = np.zeros(len(words), bool)
        again = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
        for i in range(3):
            inside[again + i] = True
        repeated = int(inside.sum())
    return (len(words), int(((chars & 0xC0) != 0x80).sum()), symbols, len(lines) - len(set(lines)), repeated,
            len(lines), int(((chars >= 65) & (chars <= 90)).sum()), joined.count(b"!") + joined.count(b"?"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str | None = "lang") -> DataFrame:
    """One row per document with its stratum and the counts that the rules use.

    Words are runs of characters other than ASCII white space; ``n_repeat_words``
    counts words inside runs of three that occur twice or more, the first included.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = np.array([count_text(text.as_py()) for text in batch.column(2)], np.int64).reshape(-1, len(_COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, rows.T)], [id_col, "stratum", *_COUNTS])

    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit("")) if stratum_col else F.lit("")
    return docs.select(F.col(id_col), stratum.alias("stratum"), F.col(text_col).cast("string").alias("text")).transform(
        map_batches,
        count, f"`{id_col}` {id_type}, stratum string, " + ", ".join(f"{name} bigint" for name in _COUNTS))


def shares() -> dict[str, Column]:
    """The shares that have certified cutoffs, by name; higher is worse."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {"symbols": share("n_symbols", "word_chars"), "duplicate_lines": share("n_dup_lines", "n_lines"),
            "repeats": share("n_repeat_words", "n_words"), "capitals": share("n_upper", "word_chars"), "marks": share("n_marks", "word_chars")}


def certified(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether so few rejections among good documents would have a chance of at most ``error`` if ``limit`` were exceeded."""
    if rejected >= limit * good:
        return False
    # binomial terms from the largest down; those left out are too small to change the sum
    k = np.arange(rejected, max(-1, rejected - 100 - int(40 * math.sqrt(limit * good))), -1)
    top = (math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
           + rejected * math.log(limit) + (good - rejected) * math.log1p(-limit))
    ratios = k[:-1] * (1 - limit) / ((good - k[:-1] + 1) * limit)
    return math.exp(top) * (1 + float(np.cumprod(ratios).sum())) <= error


def propose(holdout: DataFrame, limit: float = FALSE_REJECTION) -> DataFrame:
    """``(stratum, rule, cutoff, place)``: the most useful cutoff of each rule, and the rules' order by use.

    The cutoff taken is the one with the most bad documents rejected beyond the good
    ones, the more lenient of equals, among those that reject at most ``limit`` of the
    good ones.  A rule that would reject no more bad than good ones is left out.
    """
    levels = F.array(*[F.struct(F.lit(name).alias("rule"), sum((share > c).cast("int") for c in CUTOFFS).alias("passed"))
                       for name, share in shares().items()])
    counts = holdout.select("stratum", "good", F.explode(levels).alias("r")).groupBy("stratum", F.col("r.rule").alias("rule"), F.col("r.passed").alias("passed")) \
        .agg(F.sum(F.col("good").cast("int")).alias("good"), F.sum((~F.col("good")).cast("int")).alias("bad"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        best, gain = None, 0
        for i, cutoff in enumerate(CUTOFFS):
            over = rows[rows.passed >= len(CUTOFFS) - i]
            if over.good.sum() <= limit * rows.good.sum() and over.bad.sum() - over.good.sum() > gain:
                best, gain = cutoff, over.bad.sum() - over.good.sum()
        return pd.DataFrame({"stratum": [rows.stratum.iloc[0]], "rule": [rows.rule.iloc[0]], "cutoff": [best], "gain": [gain]})

    chosen = counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double, gain bigint").filter("gain > 0")
    return chosen.select("stratum", "rule", "cutoff", F.row_number().over(Window.partitionBy("stratum").orderBy(F.desc("gain"), "rule")).alias("place"))


def failed_rules(cutoffs: str) -> Column:
    """Names of the rules whose share is above the cutoff in the map column ``cutoffs``; a rule without one never fails."""
    return F.coalesce(F.array_compact(F.array(*[F.when(share > F.try_element_at(cutoffs, F.lit(name)), F.lit(name)) for name, share in shares().items()])),
                      F.array().cast("array<string>"))


def calibrate(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
              limit: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """``(stratum, cutoffs)``: the cutoffs that may be used, as a map from rules.

    Labelled documents that pass the fixed rules are the holdout: a document is good
    if all its labels that are not null are 1.  One half, chosen by a hash of the id,
    proposes cutoffs and an order of rules.  The other half tests the verdict of the
    first rule, of the first two together, and so on up to the first failure.  As each
    of these verdicts includes the one before, and their order does not depend on the
    second half, only the number of strata needs correction.  All rules together
    then reject at most ``limit`` of the good documents of every stratum, but for a
    chance of ``error``.
    """
    labelled = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col)).agg(F.min(F.col(label_col) == 1).alias("good"))
    holdout = checkpointed(measured.filter(~base_failed()).join(labelled, id_col).withColumn("tests", F.pmod(F.xxhash64(id_col), F.lit(2)) == 1))
    proposed = checkpointed(propose(holdout.filter("NOT tests"), limit))
    strata = max(1, proposed.select("stratum").distinct().count())
    maps = proposed.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"),
                                           F.map_from_entries(F.collect_list(F.struct("rule", "place"))).alias("places"))
    if strata <= _FEW_STRATA:  # a few cutoffs each; documents of a large stratum then stay spread over tasks
        maps = F.broadcast(maps)
    # a good document counts against the first verdict that rejects it and all after that
    first = F.array_min(F.transform(failed_rules("cutoffs"), lambda rule: F.element_at("places", rule)))
    counts = holdout.filter("tests AND good").join(maps, "stratum").groupBy("stratum", first.alias("place")).count()

    rules = len(shares())

    def prefix(rows: pd.DataFrame) -> pd.DataFrame:
        rejected, good, passed = rows.dropna().set_index("place")["count"], int(rows["count"].sum()), 0
        while passed < rules and certified(int(rejected[rejected.index <= passed + 1].sum()), good, limit, error / strata):
            passed += 1
        return pd.DataFrame({"stratum": [rows.stratum.iloc[0]], "last": [passed]})

    allowed = counts.groupBy("stratum").applyInPandas(prefix, "stratum string, last int")
    return proposed.join(allowed, "stratum").filter("place <= last").groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str | None = "lang",
          label_col: str = "quality") -> DataFrame:
    """``(id_col, n_words, ..., base_failed, kept, failed_rules)`` for every document.

    A document is kept if it passes the fixed rules and exceeds none of its stratum's
    certified cutoffs.  A stratum without enough labels has the fixed rules only.
    A null text counts as empty and is rejected; a null stratum counts as the empty
    string.  Repeated rows are judged alike, each with a row of its own.
    """
    measured = checkpointed(measure(docs, id_col, text_col, stratum_col))
    judged = measured.join(calibrate(measured, labels, id_col, label_col), "stratum", "left").withColumn(
        "base_failed", base_failed()).withColumn("failed_rules", failed_rules("cutoffs"))
    return judged.select(id_col, *_COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")
