"""Cleaning raw extracts into staging rows, and guarding batches.

Staging keeps one cleaned row per valid raw row; it does not deduplicate. The
*guarded batch* of a date is what the history operators consume: rows equal in
all columns count once, and a product with two or more different rows that day
is left out, since no single row can be trusted for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import to_money
from tidemark.functions.text import default_if_empty, normalize_code, trim_spaces

STAGING_COLUMNS = (
    "extract_date", "product_id", "uniq_id", "sku", "gtin13", "title", "brand",
    "category", "description", "url", "price", "currency", "availability",
    "created_at", "updated_at", "loaded_at",
)
UNBRANDED = "Unbranded"


def _price_ok(price: Column) -> Column:
    # Spark orders NaN above every number, so NaN must be excluded explicitly.
    return price.isNotNull() & ~F.isnan(price) & (price > F.lit(0))


def filter_valid(raw: DataFrame) -> DataFrame:
    """Drop rows with NULL product_id or title, or a price that is NULL, NaN or
    not above 0. The test reads the raw double, before rounding to cents."""
    return raw.filter(
        F.col("product_id").isNotNull() & F.col("title").isNotNull() & _price_ok(F.col("price"))
    )


def derive_category(brand: Column | str) -> Column:
    """'Unbranded' for a NULL or '' brand, otherwise the space-trimmed brand."""
    return default_if_empty(brand, UNBRANDED)


def clean_products(raw: DataFrame) -> DataFrame:
    """Staging rows: one filter, then one projection, no shuffle.

    title, description, url and availability lose outer spaces (spaces only);
    brand and category become 'Unbranded' when NULL or '' and are trimmed
    afterwards; price is rounded half up to DECIMAL(10,2); currency is trimmed
    and upper-cased. Other columns are unchanged.
    """
    valid = filter_valid(raw)
    return valid.select(
        "extract_date",
        "product_id",
        "uniq_id",
        "sku",
        "gtin13",
        trim_spaces("title").alias("title"),
        default_if_empty("brand", UNBRANDED).alias("brand"),
        derive_category("brand").alias("category"),
        trim_spaces("description").alias("description"),
        trim_spaces("url").alias("url"),
        to_money("price").alias("price"),
        normalize_code("currency").alias("currency"),
        trim_spaces("availability").alias("availability"),
        "created_at",
        "updated_at",
        "loaded_at",
    )


def drop_reasons(raw: DataFrame) -> DataFrame:
    """The raw rows that :func:`clean_products` drops, each with the first
    reason that holds: missing_id, missing_title, missing_price (NULL or NaN),
    nonpositive_price."""
    price = F.col("price")
    reason = (
        F.when(F.col("product_id").isNull(), "missing_id")
        .when(F.col("title").isNull(), "missing_title")
        .when(price.isNull() | F.isnan(price), "missing_price")
        .when(~(price > F.lit(0)), "nonpositive_price")
    )
    return (raw.select("extract_date", "index", "product_id", reason.alias("reason"))
               .filter(F.col("reason").isNotNull()))


def guarded_batch(staged: DataFrame, key: str = "product_id", by: str = "extract_date") -> DataFrame:
    """One row per ``(by, key)`` whose rows are all equal; conflicting keys are
    left out.

    A single aggregation: the least and greatest whole row of each key are
    equal exactly when all its rows are equal (NULLs compare equal inside the
    row), and then either is the row. Map-side partial aggregation collapses
    exact repeats before the shuffle.
    """
    rest = [c for c in staged.columns if c not in (by, key)]
    row = F.struct(*rest)
    grouped = staged.groupBy(by, key).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return grouped.filter(F.col("lo").eqNullSafe(F.col("hi"))).select(by, key, "lo.*").select(*staged.columns)


def several_rows(staged: DataFrame, key: str = "product_id", by: str = "extract_date") -> DataFrame:
    """The ``(by, key)`` that have more than one row."""
    return staged.groupBy(by, key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(by, key)


def marked_batch(staged: DataFrame, several: DataFrame | None = None, key: str = "product_id",
                 by: str = "extract_date") -> DataFrame:
    """The different rows of each day with ``repeated``, true where their key has
    several: those where it is false are the :func:`guarded_batch`, the others are
    set aside. One shuffle on ``(by, key)`` serves both steps.

    Given ``several``, the stored result of :func:`several_rows`, only the rows of
    its keys are compared; where these are few, the others are not shuffled.
    """
    if several is not None:
        rest = staged.join(several, [by, key], "left_anti").withColumn("repeated", F.lit(False))
        return marked_batch(staged.join(several, [by, key], "left_semi"), None, key, by).unionByName(rest)
    rows = staged.repartition(by, key).distinct()
    return rows.withColumn("repeated", F.count(F.lit(1)).over(Window.partitionBy(by, key)) > 1)


def repeated_keys(staged: DataFrame, key: str = "product_id", by: str = "extract_date") -> DataFrame:
    """Per ``(by, key)`` with more than one row: ``n_rows``, ``n_distinct``
    (distinct whole rows) and ``conflicting`` (``n_distinct > 1``).

    The rows are hash-partitioned on ``(by, key)`` once; both aggregations then
    run in that partitioning without another shuffle.
    """
    rest = [c for c in staged.columns if c not in (by, key)]
    per_row = (staged.repartition(by, key)
                     .groupBy(by, key, F.struct(*rest).alias("row")).agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy(by, key)
                   .agg(F.sum("n").cast("bigint").alias("n_rows"),
                        F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
                   .filter(F.col("n_rows") > 1)
                   .withColumn("conflicting", F.col("n_distinct") > 1))
