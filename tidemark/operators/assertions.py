"""Data-quality assertions.

Each assertion returns its violations, so an empty result is a pass. NULL
passes ``unique``, ``accepted_values`` and ``range``; pair those with
``not_null`` where NULL is not allowed. :func:`run_assertions` evaluates a rule
table into one failure count per rule, scanning each table once for all its
row-level rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import close_open_end


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def not_null_columns(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """One row per row and NULL column among ``cols``: ``keep`` plus
    ``column_name``. One pass over ``df``."""
    flags = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(flags).alias("column_name"))


def unique(df: DataFrame, col: str | list[str], by: list[str] | None = None) -> DataFrame:
    """Non-NULL values seen more than once (within each ``by`` group), with
    ``n_rows``. A partial aggregate: only one row per value is shuffled."""
    cols = [col] if isinstance(col, str) else list(col)
    keys = list(by or []) + cols
    present = df
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                   .filter(F.col("n_rows") > 1))


def accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact text), with ``n_rows``."""
    c = F.col(col)
    return (df.filter(c.isNotNull() & ~c.cast("string").isin(*values))
              .groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def out_of_range(col: str, min_value=None, max_value=None, min_inclusive: bool = True,
                 max_inclusive: bool = True) -> Column:
    """True for a non-NULL value outside the bounds; a NULL bound is no bound."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if min_inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if max_inclusive else (c >= F.lit(max_value)))
    return c.isNotNull() & bad


def in_range(df: DataFrame, col: str, min_value=None, max_value=None, min_inclusive: bool = True,
             max_inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` is out of range (violations)."""
    return df.filter(out_of_range(col, min_value, max_value, min_inclusive, max_inclusive))


def single_current(dim: DataFrame, key: str = "product_id") -> DataFrame:
    """Keys with more than one current row: ``key, current_count``. Keys with
    no current row are not reported."""
    return (dim.filter(F.col("is_current")).groupBy(key)
               .agg(F.count(F.lit(1)).cast("bigint").alias("current_count"))
               .filter(F.col("current_count") > 1))


def no_overlap(dim: DataFrame, key: str = "product_id") -> DataFrame:
    """Every ordered pair of versions a, b of one key with
    ``a.valid_from < b.valid_from < a.valid_to`` (an open end read as
    9999-12-31). Touching intervals and equal starts are not overlaps.

    An equi-join on the key with the interval test as its condition; the work
    per key is bounded by the square of its number of versions, which is at
    most the number of runs.
    """
    v = dim.select(F.col(key), F.col("valid_from"), close_open_end("valid_to").alias("valid_to"))
    a = v.alias("a")
    b = v.alias("b")
    cond = (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.valid_from") < F.col("b.valid_from")) & (
        F.col("b.valid_from") < F.col("a.valid_to"))
    return a.join(b, cond).select(
        F.col(f"a.{key}").alias(key),
        F.col("a.valid_from").alias("range1_start"),
        F.col("a.valid_to").alias("range1_end"),
        F.col("b.valid_from").alias("range2_start"),
        F.col("b.valid_to").alias("range2_end"),
    )


def _rule_status(failures: Column, severity: Column) -> Column:
    return (F.when(failures == 0, F.lit("pass"))
             .when(severity == F.lit("error"), F.lit("fail"))
             .otherwise(F.lit("warn")))


def run_assertions(spark: SparkSession, tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Evaluate a rule table against named tables.

    ``rules`` has ``rule_id, table_name, column_name, rule, accepted, min_value,
    max_value, min_inclusive, severity``. It is a small configuration table, so
    it is read on the driver to build the plan. Row rules (``not_null``,
    ``accepted_values``, ``range``) of one table are answered by a single
    aggregation; ``unique``, ``single_current`` and ``no_overlap`` each add one
    grouped count. Returns ``rule_id, table_name, column_name, rule, failures,
    status``.
    """
    spec = rules.collect()
    counts: list[DataFrame] = []
    for table_name in sorted({r.table_name for r in spec}):
        df = tables[table_name]
        row_aggs = []
        for r in (r for r in spec if r.table_name == table_name):
            c = F.col(r.column_name)
            if r.rule == "not_null":
                row_aggs.append(F.count_if(c.isNull()).alias(str(r.rule_id)))
            elif r.rule == "accepted_values":
                bad = F.when(c.isNotNull() & ~c.cast("string").isin(*(r.accepted or [])), c)
                row_aggs.append(F.count_distinct(bad).alias(str(r.rule_id)))
            elif r.rule == "range":
                inclusive = True if r.min_inclusive is None else bool(r.min_inclusive)
                row_aggs.append(F.count_if(out_of_range(r.column_name, r.min_value, r.max_value,
                                                        inclusive)).alias(str(r.rule_id)))
            elif r.rule == "unique":
                n = unique(df, r.column_name).agg(F.count(F.lit(1)).alias("failures"))
                counts.append(n.select(F.lit(r.rule_id).cast("bigint").alias("rule_id"), "failures"))
            elif r.rule == "single_current":
                n = single_current(df, r.column_name).agg(F.count(F.lit(1)).alias("failures"))
                counts.append(n.select(F.lit(r.rule_id).cast("bigint").alias("rule_id"), "failures"))
            elif r.rule == "no_overlap":
                n = no_overlap(df, r.column_name).agg(F.count(F.lit(1)).alias("failures"))
                counts.append(n.select(F.lit(r.rule_id).cast("bigint").alias("rule_id"), "failures"))
            else:
                raise ValueError(f"unknown rule {r.rule!r} (rule {r.rule_id})")
        if row_aggs:
            one = df.agg(*row_aggs)
            ids = [a for a in one.columns]
            stacked = one.select(F.explode(F.array(*[
                F.struct(F.lit(int(i)).cast("bigint").alias("rule_id"), F.col(f"`{i}`").cast("bigint").alias("failures"))
                for i in ids])).alias("r")).select("r.*")
            counts.append(stacked)
    failures = counts[0]
    for c in counts[1:]:
        failures = failures.unionByName(c)
    failures = failures.withColumn("failures", F.col("failures").cast("bigint"))
    meta = spark.createDataFrame(
        [(int(r.rule_id), r.table_name, r.column_name, r.rule, r.severity) for r in spec],
        "rule_id bigint, table_name string, column_name string, rule string, severity string")
    return (F.broadcast(meta).join(failures, "rule_id")
             .select("rule_id", "table_name", "column_name", "rule", "failures",
                     _rule_status(F.col("failures"), F.col("severity")).alias("status")))


class AssertionFailure(RuntimeError):
    """Raised when error-severity rules fail; ``errors`` is their number."""

    def __init__(self, message: str, errors: int):
        super().__init__(message)
        self.errors = errors


def enforce(report: DataFrame) -> DataFrame:
    """Raise when any rule of an :func:`run_assertions` report has status
    'fail'; otherwise return the report."""
    failed = report.filter(F.col("status") == "fail").select("rule_id").collect()
    if failed:
        ids = ", ".join(str(r.rule_id) for r in sorted(failed, key=lambda r: r.rule_id))
        raise AssertionFailure(f"{len(failed)} error-severity rules failed: {ids}", len(failed))
    return report
