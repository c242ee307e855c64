"""Validity-interval expressions for versioned tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end used for a version that is still open.
END_OF_TIME = "9999-12-31 00:00:00"


def close_open_end(valid_to: Column | str) -> Column:
    """Treat a NULL end as 9999-12-31 00:00:00."""
    valid_to = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    return F.coalesce(valid_to, F.lit(END_OF_TIME).cast("timestamp_ntz"))


def valid_at(ts: Column, valid_from: Column | str = "valid_from", valid_to: Column | str = "valid_to") -> Column:
    """True when the half-open interval [valid_from, valid_to) holds ``ts``;
    a NULL valid_to has no end."""
    valid_from = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    valid_to = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    return (valid_from <= ts) & (valid_to.isNull() | (ts < valid_to))
