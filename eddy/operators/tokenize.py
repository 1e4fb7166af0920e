"""Exploding lines into words or tokens, and counting them.

The explode runs inside the scan's stage; the count is a hash aggregate with a
map-side partial step, so a very frequent word is pre-summed in every task
before the shuffle and never gathers its occurrences in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import WHITESPACE, java_split, word_tokens


def explode_words(df: DataFrame, text_col: str, out: str = "word", keep: list[str] | None = None) -> DataFrame:
    """One row per lower-cased ASCII word of ``text_col``; lines without words give nothing."""
    return df.select(*(keep or []), F.explode(word_tokens(F.col(text_col))).alias(out))


def explode_split(df: DataFrame, text_col: str, separator: str, out: str = "word",
                  keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``text_col`` split Java-style at ``separator`` (a one-character regex)."""
    return df.select(*(keep or []), F.explode(java_split(F.col(text_col), separator)).alias(out))


def explode_spaces(df: DataFrame, text_col: str, out: str = "word", keep: list[str] | None = None) -> DataFrame:
    """Tokens separated by single spaces; case and punctuation kept."""
    return explode_split(df, text_col, " ", out, keep)


def explode_whitespace(df: DataFrame, text_col: str, out: str = "word", keep: list[str] | None = None) -> DataFrame:
    """Tokens separated by single whitespace characters; runs give empty tokens."""
    return explode_split(df, text_col, WHITESPACE, out, keep)


def explode_commas(df: DataFrame, text_col: str, out: str = "word", keep: list[str] | None = None) -> DataFrame:
    """Tokens separated by single commas; blanks kept."""
    return explode_split(df, text_col, ",", out, keep)


def count_by(df: DataFrame, keys: list[str], out: str = "cnt") -> DataFrame:
    """Rows per distinct key as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
