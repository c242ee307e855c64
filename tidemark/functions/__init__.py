"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tidemark.functions.keys import surrogate_key, timestamp_text
from tidemark.functions.money import pct_change, round_half_up, to_money
from tidemark.functions.text import (
    CSV_NULL_TOKENS,
    default_if_empty,
    normalize_code,
    null_if_token,
    trim_spaces,
)
from tidemark.functions.time import END_OF_TIME, close_open_end, valid_at

__all__ = [
    "CSV_NULL_TOKENS",
    "END_OF_TIME",
    "close_open_end",
    "default_if_empty",
    "normalize_code",
    "null_if_token",
    "pct_change",
    "round_half_up",
    "surrogate_key",
    "timestamp_text",
    "to_money",
    "trim_spaces",
    "valid_at",
]
