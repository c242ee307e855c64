"""Profiling raw extracts. Profiles only report; they never fail a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, columns: list[str], key: str, by: str = "extract_date") -> DataFrame:
    """Per ``by`` value and column: ``row_count``, ``null_count`` (a NaN double
    counts as NULL) and ``duplicate_ids`` (rows minus distinct ``key`` values,
    NULL counted as one value).

    One aggregation per ``by`` group, with partial aggregation before the
    shuffle; the result is unpivoted to one row per column.
    """
    types = dict(df.dtypes)

    def missing(c: str):
        col = F.col(c)
        if types[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    aggs = [F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("__distinct"),
            F.max(F.col(key).isNull().cast("int")).alias("__has_null")]
    aggs += [F.count_if(missing(c)).alias(f"__null_{i}") for i, c in enumerate(columns)]
    per = df.groupBy(by).agg(*aggs)
    dup = F.col("row_count") - F.col("__distinct") - F.col("__has_null")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count"))
                      for i, c in enumerate(columns)])
    return per.select(
        by, F.explode(cells).alias("cell"), F.col("row_count").cast("bigint").alias("row_count"),
        dup.cast("bigint").alias("duplicate_ids"),
    ).select(by, "cell.column_name", "row_count", F.col("cell.null_count").cast("bigint").alias("null_count"),
             "duplicate_ids")
