"""Text splitting with the semantics of a one-argument Java ``String.split``.

Spark's ``split`` keeps trailing empty strings.  Line protocols written against
Java drop them: ``"a,b,,"`` gives ``[a, b]``, an empty line gives ``[""]`` and
a line made only of separators gives no token at all.  Leading and inner empty
tokens are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's \s matches: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_CHARS = " \t\n\x0b\f\r"

# A word: a maximal run of ASCII letters, digits and underscore (Java's \w without Unicode classes).
WORD_PATTERN = "[a-z0-9_]+"


def _separator_chars(separator: str) -> str:
    """The literal characters matched by a one-character separator regex (a character or the whitespace class)."""
    if separator == WHITESPACE:
        return WHITESPACE_CHARS
    if len(separator) == 1:
        return separator
    if len(separator) == 2 and separator[0] == "\\":
        return separator[1]
    raise ValueError(f"unsupported separator {separator!r}")


def java_split(col: Column, separator: str) -> Column:
    """Split ``col`` at every match of the one-character regex ``separator``.

    Trailing empty tokens are dropped, leading and inner ones kept; an empty
    string yields one empty token and a string of separators yields none.
    A null input yields null.  Trailing separators are removed with a plain
    character trim, not a regex, because the optimizer may evaluate this
    expression more than once per row when filters are pushed through it.
    """
    stripped = F.rtrim(col, F.lit(_separator_chars(separator)))
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator, -1)))


def word_tokens(col: Column) -> Column:
    """Lower-case ``col`` and return its words: runs of ASCII letters, digits and ``_``.

    Every other character separates words, so accented and CJK letters split
    words or vanish and an apostrophe splits ``who's`` into ``who`` and ``s``.
    """
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)
