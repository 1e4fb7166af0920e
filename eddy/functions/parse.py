"""Strict parsing of numbers and JSON shapes.

Spark's casts are lenient where line protocols are not: a cast to ``bigint``
trims blanks and a cast to ``double`` accepts ``NaN``.  These helpers first
check the text against the accepted grammar and only then cast, returning
null for anything else, so a validity column can be computed without raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer: optional sign, ASCII digits only, nothing around it.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Decimal number such as 3, 3.5, .5, 3. or 1e3, with optional blanks (code points up to U+0020) around it.
DECIMAL_TEXT = r"\A[\x00-\x20]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*\z"

# JSON whitespace is space, tab, newline and carriage return.
JSON_NULL_TEXT = r"\A[ \t\n\r]*null[ \t\n\r]*\z"
JSON_OBJECT_TEXT = r"(?s)\A[ \t\n\r]*\{.*\}[ \t\n\r]*\z"


def strict_long(col: Column) -> Column:
    """``col`` as a 64-bit integer when it is exactly a base-10 integer that fits, else null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def strict_int(col: Column) -> Column:
    """``col`` as a 32-bit integer when it is exactly a base-10 integer that fits, else null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("int"))


def decimal_double(col: Column) -> Column:
    """``col`` as a double when it is a plain decimal number (blanks around allowed), else null."""
    core = F.regexp_replace(col, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.when(col.rlike(DECIMAL_TEXT), core.try_cast("double"))


def is_json_null_literal(col: Column) -> Column:
    """True when ``col`` is the JSON literal ``null`` with optional whitespace around it."""
    return col.rlike(JSON_NULL_TEXT)


def looks_like_json_object(col: Column) -> Column:
    """True when ``col`` starts with ``{`` and ends with ``}`` apart from JSON whitespace."""
    return col.rlike(JSON_OBJECT_TEXT)
