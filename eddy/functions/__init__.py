"""Column expressions shared by the operators.  All run inside the JVM."""

from eddy.functions.parse import (decimal_double, is_json_null_literal, looks_like_json_object,
                                  strict_int, strict_long)
from eddy.functions.text import WHITESPACE, java_split, word_tokens
from eddy.functions.timecols import epoch_ms, hour_start_ms, window_start_ms

__all__ = [
    "WHITESPACE", "decimal_double", "epoch_ms", "hour_start_ms", "is_json_null_literal",
    "java_split", "looks_like_json_object", "strict_int", "strict_long", "window_start_ms",
    "word_tokens",
]
