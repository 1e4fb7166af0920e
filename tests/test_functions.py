from pyspark.sql import functions as F

from eddy.functions.parse import decimal_double, is_json_null_literal, strict_int, strict_long
from eddy.functions.text import WHITESPACE, java_split, word_tokens


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_comma_split_drops_only_trailing_empty_tokens(spark):
    cases = {"a,b,,": ["a", "b"], ",a,,b": ["", "a", "", "b"], "": [""], ",,": [], "a,\n": ["a", "\n"]}
    for line, tokens in cases.items():
        assert _one(spark, lambda c: java_split(c, ","), line) == tokens, line


def test_whitespace_split_cuts_at_each_character(spark):
    assert _one(spark, lambda c: java_split(c, WHITESPACE), "a  b\tc \r") == ["a", "", "b", "c"]
    assert _one(spark, lambda c: java_split(c, WHITESPACE), " \t ") == []
    assert _one(spark, lambda c: java_split(c, WHITESPACE), None) is None


def test_words_are_lowercase_ascii_runs(spark):
    assert _one(spark, word_tokens, "Who's there? café ID_9 猫") == ["who", "s", "there", "caf", "id_9"]
    assert _one(spark, word_tokens, "...") == []


def test_strict_integers_reject_blanks_and_decimals(spark):
    good = {"12": 12, "+5": 5, "-0": 0, "007": 7, "9223372036854775807": 9223372036854775807}
    bad = [" 12", "12 ", "1e3", "3.", "", "9223372036854775808", "1_000", "٣"]
    for text, value in good.items():
        assert _one(spark, strict_long, text) == value
    for text in bad:
        assert _one(spark, strict_long, text) is None, text
    assert _one(spark, strict_int, "2147483648") is None
    assert _one(spark, strict_int, "-2147483648") == -2147483648


def test_decimals_accept_plain_forms_with_blanks(spark):
    good = {"3": 3.0, "3.5": 3.5, ".5": 0.5, "1e3": 1000.0, " 2.5 ": 2.5, "-4.": -4.0}
    bad = ["DNP", "n/a", "", "NaN", "Infinity", "1.2.3", "0x10"]
    for text, value in good.items():
        assert _one(spark, decimal_double, text) == value
    for text in bad:
        assert _one(spark, decimal_double, text) is None, text


def test_json_null_literal(spark):
    assert _one(spark, is_json_null_literal, " null\n") is True
    assert _one(spark, is_json_null_literal, "nullx") is False
