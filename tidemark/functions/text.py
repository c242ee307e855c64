"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a CSV extract uses for a missing value. These are the
# default missing-value markers of the pandas CSV reader that produced the
# extracts; the empty field is missing as well.
CSV_NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.trim(_col(c))


def default_if_empty(c: Column | str, default: str) -> Column:
    """NULL or exactly '' becomes ``default``; the result is then trimmed, so
    an all-space value becomes ''."""
    c = _col(c)
    return F.trim(F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c))


def normalize_code(c: Column | str) -> Column:
    """Trim and upper-case a code such as a currency; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def null_if_token(c: Column | str, tokens=CSV_NULL_TOKENS) -> Column:
    """The exact field text, or NULL for the empty field and missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(*tokens) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)
