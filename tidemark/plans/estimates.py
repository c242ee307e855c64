"""Catalog jobs answered with sketches or heavy-hitter counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import approx
from tidemark.plans.context import Catalog


def distinct_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per category over all staging rows (HyperLogLog++)."""
    return approx.distinct_estimate(Catalog(spark, folder).staged(), ["category"], "product_id", rsd=0.01)


def daily_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products of each date's latest raw extract, with exact row counts."""
    latest = Catalog(spark, folder).latest()
    return latest.groupBy("extract_date").agg(
        F.approx_count_distinct("product_id", 0.005).cast("double").alias("products_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile price per category in the latest extract."""
    cat = Catalog(spark, folder)
    return approx.quantiles(cat.staged(cat.last_date), ["category"], "price", {"p50": 0.5, "p90": 0.9})


def top_categories(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Categories holding at least ``min_share`` of all staging rows."""
    return approx.heavy_hitters(Catalog(spark, folder).staged(), "category", min_share)
