"""The loaded raw extracts of the catalog.

A batch is one ``(extract_date, loaded_at)``: a load attempt of one day's
extract. When a date was loaded more than once, only its latest attempt is
complete; earlier ones were aborted part-way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.csv_extract import RAW_COLUMNS

RAW_TABLE_COLUMNS = RAW_COLUMNS + ("extract_date", "loaded_at")


def latest_attempts(raw: DataFrame) -> DataFrame:
    """One row per extract date: ``extract_date, loaded_at`` of its latest attempt.

    A partial aggregate on two columns: small (one row per date), so it can be
    broadcast to the scan.
    """
    return raw.groupBy("extract_date").agg(F.max("loaded_at").alias("loaded_at"))


def scan_latest_batches(raw: DataFrame) -> DataFrame:
    """Rows of the latest load attempt of each extract date, as stored.

    A semi-join against the per-date latest ``loaded_at``; the date table has one
    row per extract date, so it is broadcast and the raw table is never
    shuffled.
    """
    latest = F.broadcast(latest_attempts(raw))
    return raw.join(latest, ["extract_date", "loaded_at"], "left_semi").select(*RAW_TABLE_COLUMNS)


def batch_dates(raw: DataFrame) -> list:
    """The extract dates present, ascending, with each latest ``loaded_at``.

    This is the run schedule of a replay: one entry per day, so it is small and
    is brought to the driver.
    """
    rows = latest_attempts(raw).orderBy("extract_date").collect()
    return [(r.extract_date, r.loaded_at) for r in rows]
