"""Deterministic version keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def timestamp_text(c: Column | str) -> Column:
    """A zone-less timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, TIMESTAMP_TEXT_FORMAT)


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("<null>"))


def surrogate_key(key: Column | str, ts: Column | str) -> Column:
    """Lower-case hex MD5 of '<key>-<ts>', ts written with microseconds.

    A NULL part is written as '<null>' so that the key never collapses to the
    hash of a shorter text.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(_as_text(key), F.lit("-"), F.coalesce(timestamp_text(ts), F.lit("<null>"))))
