"""Quality rules against plain versions of them, and the promise that cutoffs keep to."""

import math
import re
from fractions import Fraction

import numpy as np

from eddy.llm import quality

DOCS = "doc_id bigint, text string, lang string, stratum string"
#: Invented texts with odd white space, repeats, symbols and none at all.
TEXTS = [None, "", " \n\t ", "a b c a b c d", "a\x0bb\x0cc\rd", "née 東京 *# $5 <b>\n\nx\nx \nx", "no break one word", "z " * 400, "A! b? C!\nA! b? C!\nend", " 漢# #*$%&|<>é \n<"]


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    lines, earlier = 0, set()
    for line in text.split("\n"):
        lines += bool(re.search("[^\x20\x09-\x0d]", line)) and line in earlier
        earlier.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_counts_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, text, None, "clash") for i, text in enumerate(TEXTS)], DOCS)
    rows = quality.judge(docs, spark.createDataFrame([], "doc_id bigint, quality int")).collect()
    assert {row[0]: tuple(row[1:6]) for row in rows} == {i: plain_counts(text) for i, text in enumerate(TEXTS)}
    assert all(row["base_failed"] == (row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]) == (not row["kept"]) for row in rows)


def test_certificates_equal_the_exact_binomial_sum():
    limit = Fraction(1, 50)
    for good in (0, 1, 150, 151, 400, 900):
        for rejected in range(0, min(good, 20) + 1):
            chance = sum(math.comb(good, i) * limit ** i * (1 - limit) ** (good - i) for i in range(rejected + 1))
            assert quality.certified(rejected, good, 0.02, 0.05) == (good > 0 and chance <= Fraction(1, 20))


def test_all_rules_together_reject_few_good_documents(spark):
    """Each rule alone would reject 1.5 % of the good documents, other ones each time."""
    random = np.random.default_rng(5)
    marks = {"symbols": "#" * 200, "capitals": "Q" * 200, "marks": "!" * 200}
    rows, labels = [], []
    for number in range(6000):
        good = number % 3 > 0
        chances = [0.015] * 3 if good else [0.3] * 3
        words = [f"w{i}" for i in random.permutation(60)]
        rows.append((number, " ".join(words + [mark for mark, chance in zip(marks.values(), chances) if random.random() < chance]), "en", None))
        labels += [(number, int(good)), (number, None)]
    judged = quality.judge(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int")).toPandas()
    good = judged.doc_id % 3 > 0
    assert 0 < (~judged.kept[good]).mean() <= 0.02
    assert (~judged.kept[~good]).mean() > 0.2


def test_one_bad_label_makes_a_document_bad(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, plain + " " + "#" * 99 * (i % 3 == 0), "en", None) for i in range(1500)], DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(1500)] + [(i, 0) for i in range(0, 1500, 3)], "doc_id bigint, quality int")
    assert quality.judge(docs, labels).filter("kept").count() == 1000
