"""The quality gate on the dimension: eight checks, one verdict.

All row counts come from one aggregation over the dimension, the duplicate
check from one grouped count; only the eight-row report reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.assertions import single_current


class GateFailure(RuntimeError):
    """Raised when the quality gate has errors; ``errors`` is their number."""

    def __init__(self, message: str, errors: int):
        super().__init__(message)
        self.errors = errors


def quality_gate(dim: DataFrame, key: str = "product_id", warn_below: int = 100,
                 required: tuple[str, ...] = ("product_id", "title", "price", "valid_from")) -> DataFrame:
    """``check_name, observed, observed_at, status`` for the eight checks.

    row_count (error at 0, warning below ``warn_below``), current_count (error
    at 0), history_count (always pass), positive_price (rows with price NULL or
    not above 0), required_fields (rows with any required column NULL),
    duplicate_current (keys with several current rows), closed_has_end
    (non-current rows without valid_to), freshness (latest valid_from; always
    pass).
    """
    any_missing = F.lit(False)
    for c in required:
        any_missing = any_missing | F.col(c).isNull()
    counts = dim.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("is_current")).alias("current_count"),
        F.count_if(~F.col("is_current")).alias("history_count"),
        F.count_if(F.coalesce(F.col("price") <= 0, F.lit(True))).alias("positive_price"),
        F.count_if(any_missing).alias("required_fields"),
        F.count_if(~F.col("is_current") & F.col("valid_to").isNull()).alias("closed_has_end"),
        F.max("valid_from").alias("freshness"),
    )
    dup = single_current(dim, key).agg(F.count(F.lit(1)).alias("duplicate_current"))
    both = counts.crossJoin(dup)  # one row each

    def row(name: str, observed, at, status):
        return F.struct(F.lit(name).alias("check_name"), observed.cast("bigint").alias("observed"),
                        at.cast("timestamp_ntz").alias("observed_at"), status.alias("status"))

    def error_if_positive(c: str):
        return F.when(F.col(c) > 0, F.lit("error")).otherwise(F.lit("pass"))

    none = F.lit(None)
    checks = F.array(
        row("row_count", F.col("row_count"), none,
            F.when(F.col("row_count") == 0, F.lit("error"))
             .when(F.col("row_count") < warn_below, F.lit("warning")).otherwise(F.lit("pass"))),
        row("current_count", F.col("current_count"), none,
            F.when(F.col("current_count") == 0, F.lit("error")).otherwise(F.lit("pass"))),
        row("history_count", F.col("history_count"), none, F.lit("pass")),
        row("positive_price", F.col("positive_price"), none, error_if_positive("positive_price")),
        row("required_fields", F.col("required_fields"), none, error_if_positive("required_fields")),
        row("duplicate_current", F.col("duplicate_current"), none, error_if_positive("duplicate_current")),
        row("closed_has_end", F.col("closed_has_end"), none, error_if_positive("closed_has_end")),
        row("freshness", none, F.col("freshness"), F.lit("pass")),
    )
    return both.select(F.inline(checks))


def enforce(report: DataFrame) -> list:
    """Collect the eight-row report; raise :class:`GateFailure` once, stating
    the number of errors, when any check is an error. Warnings never fail."""
    rows = report.collect()
    errors = [r.check_name for r in rows if r.status == "error"]
    if errors:
        warnings = sum(1 for r in rows if r.status == "warning")
        raise GateFailure(f"quality gate failed with {len(errors)} errors ({', '.join(errors)}) "
                          f"and {warnings} warnings", len(errors))
    return rows
