from pyspark.sql import functions as F

from eddy.operators.tokenize import explode_whitespace, explode_words
from eddy.operators.windows import windowed_counts


def _timed(spark, rows):
    df = spark.createDataFrame(rows, "ms bigint, line string")
    return df.withColumn("ts", F.timestamp_millis("ms"))


def _collect(df):
    return sorted((r["window_start_ms"], r["window_end_ms"], r[2], r["cnt"]) for r in df.collect())


def test_tumbling_word_windows(spark):
    words = explode_words(_timed(spark, [(4999, "A a"), (5000, "a")]), "line", keep=["ts"])
    assert _collect(windowed_counts(words, F.col("ts"), 5000, ["word"])) == [(0, 5000, "a", 2), (5000, 10000, "a", 1)]


def test_sliding_token_windows(spark):
    tokens = explode_whitespace(_timed(spark, [(1000, "a b"), (2500, "a")]), "line", keep=["ts"])
    got = _collect(windowed_counts(tokens, F.col("ts"), 2000, ["word"], slide_ms=1000))
    assert got == [(0, 2000, "a", 1), (0, 2000, "b", 1), (1000, 3000, "a", 2), (1000, 3000, "b", 1), (2000, 4000, "a", 1)]


def test_page_view_windows_are_labelled_by_end(spark):
    df = spark.createDataFrame([(0, "u"), (9999, "u"), (10000, "u")], "ms bigint, user_id string")
    counts = windowed_counts(df.withColumn("ts", F.timestamp_millis("ms")), F.col("ts"), 10000, ["user_id"])
    assert sorted((r["window_end_ms"], r["user_id"], r["cnt"]) for r in counts.collect()) == [(10000, "u", 2), (20000, "u", 1)]
