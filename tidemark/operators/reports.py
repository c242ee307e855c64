"""Reports over the histories, the staging rows and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import pct_change
from tidemark.operators.scd2 import HistorySpec, differs

def price_history(dim: DataFrame, key: str = "product_id") -> DataFrame:
    """Each version's price with the previous version's price and the percent
    change (rounded half up to one decimal; NULL for the first version or a
    previous price of 0)."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev = F.lag("price").over(w)
    return dim.select(key, "valid_from", "valid_to", "price", prev.alias("prev_price")).withColumn(
        "pct_change", pct_change(F.col("price"), F.col("prev_price")))


def daily_price_index(dim: DataFrame, first_date, last_date, by: str = "category") -> DataFrame:
    """Per calendar date d in [first_date, last_date] and ``by`` value: the
    versions valid at the end of d (d 23:59:59.999999), counted, with min, max
    and mean price.

    A version is valid at the end of every day from the date of its
    ``valid_from`` to the day before the date of its ``valid_to``; each version
    is expanded to those days (clipped to the report range) and aggregated with
    partial aggregation, so nothing is joined against a date table.
    """
    first = F.lit(first_date).cast("date")
    last = F.lit(last_date).cast("date")
    start = F.greatest(F.to_date("valid_from"), first)
    stop = F.least(F.coalesce(F.date_sub(F.to_date("valid_to"), 1), last), last)
    days = dim.select(by, "price", start.alias("__start"), stop.alias("__stop")).filter(
        F.col("__start") <= F.col("__stop"))
    expanded = days.select(by, "price", F.explode(F.sequence("__start", "__stop")).alias("as_of_date"))
    return expanded.groupBy("as_of_date", by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def version_counts(dim: DataFrame, key: str = "product_id") -> DataFrame:
    """How many keys have each number of versions."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).cast("bigint").alias("products"))


def top_movers(dim: DataFrame, n: int = 20, key: str = "product_id") -> DataFrame:
    """The ``n`` keys whose current price moved most, in percent, from their
    first version (keys with two or more versions and a current one; a first
    price of 0 is left out). Ties by key. A distributed top-k."""
    per_key = dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by("price", "valid_from").alias("first_price"),
        F.max_by("price", F.when(F.col("is_current"), F.col("valid_from"))).alias("current_price"),
        F.max(F.col("is_current").cast("int")).alias("__has_current"),
    )
    eligible = per_key.filter((F.col("__n") >= 2) & (F.col("__has_current") == 1) & (F.col("first_price") != 0))
    moved = eligible.withColumn(
        "pct_change",
        ((F.col("current_price") - F.col("first_price")) / F.col("first_price") * F.lit(100)).cast("double"))
    order = [F.abs("pct_change").desc(), F.col(key).asc()]
    top = moved.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key,
                      "first_price", "current_price", "pct_change")


def history_disagreements(dim: DataFrame, snap: DataFrame, spec: HistorySpec = HistorySpec(null_safe=True)) -> DataFrame:
    """Keys open in exactly one of the dimension and the snapshot, or open in
    both with a different tracked value (NULL equal to NULL)."""
    key = spec.key
    d = dim.filter(F.col("is_current")).select(key, *[F.col(c).alias(f"d_{c}") for c in spec.tracked])
    s = snap.filter(F.col("valid_to").isNull()).select(key, *[F.col(c).alias(f"s_{c}") for c in spec.tracked])
    both = d.withColumn("__d", F.lit(True)).join(s.withColumn("__s", F.lit(True)), key, "full_outer")
    in_d = F.coalesce(F.col("__d"), F.lit(False))
    in_s = F.coalesce(F.col("__s"), F.lit(False))
    changed = F.lit(False)
    for c in spec.tracked:
        changed = changed | differs(F.col(f"d_{c}"), F.col(f"s_{c}"), True)
    return both.filter((in_d != in_s) | changed).select(
        key, in_d.alias("in_dimension"), in_s.alias("in_snapshot"),
        F.col("d_price").alias("dim_price"), F.col("s_price").alias("snapshot_price"))


def spelling_variants(raw: DataFrame, col: str = "brand") -> DataFrame:
    """Values written in several spellings that differ only by case or outer
    spaces: ``brand_key`` (trimmed, lower-cased), the distinct raw spellings
    sorted by code point, and the rows with that key. Partial aggregation keeps
    the set of spellings per task, so a hot value is never gathered whole."""
    key = F.lower(F.trim(F.col(col)))
    rows = raw.select(F.col(col).alias("__raw"), key.alias("brand_key")).filter(
        F.col("brand_key").isNotNull() & (F.col("brand_key") != ""))
    grouped = rows.groupBy("brand_key").agg(
        F.array_sort(F.collect_set("__raw")).alias("spellings"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return grouped.filter(F.size("spellings") >= 2)


def lifecycle(staged: DataFrame, dim: DataFrame, snap: DataFrame, key: str = "product_id") -> DataFrame:
    """Per key of staging: first and last extract date, days present, versions
    in the dimension (0 if none) and whether the snapshot holds it open."""
    seen = staged.groupBy(key).agg(
        F.min("extract_date").alias("first_seen"), F.max("extract_date").alias("last_seen"),
        F.count_distinct("extract_date").cast("bigint").alias("days_present"))
    versions = dim.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    open_keys = snap.filter(F.col("valid_to").isNull()).select(key).distinct().withColumn("__open", F.lit(True))
    return (seen.join(versions, key, "left").join(open_keys, key, "left")
                .select(key, "first_seen", "last_seen", "days_present",
                        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
                        F.coalesce("__open", F.lit(False)).alias("open_in_snapshot")))


def unmatched_lines(joined: DataFrame, dim: DataFrame, key: str = "product_id") -> DataFrame:
    """Fact rows of an as-of join with no matched version, with the reason:
    missing_id, unknown_product or no_version_at_time."""
    known = dim.select(key).distinct().withColumn("__known", F.lit(True))
    orphans = joined.filter(F.col("surrogate_key").isNull()).join(known, key, "left")
    reason = (F.when(F.col(key).isNull(), F.lit("missing_id"))
               .when(F.col("__known").isNull(), F.lit("unknown_product"))
               .otherwise(F.lit("no_version_at_time")))
    return orphans.select("line_id", key, "ordered_at", reason.alias("reason"))


def paid_below(joined: DataFrame) -> DataFrame:
    """Matched lines paid below the catalog price, with the discount in percent
    (exact decimal arithmetic, rounded half up to one decimal; NULL for a
    catalog price of 0)."""
    unit = F.col("unit_price").cast("decimal(20,10)")  # leaves the quotient all its digits
    cat = F.col("catalog_price")
    below = joined.filter(F.col("surrogate_key").isNotNull() & (F.col("unit_price") < cat))
    discount = F.when(cat != 0, F.round((cat - unit) / cat * F.lit(100), 1)).cast("double")
    return below.select("line_id", "product_id", "unit_price", "catalog_price", discount.alias("discount_pct"))


def revenue_at_catalog_price(joined: DataFrame) -> DataFrame:
    """Per order date and category: lines, units, paid revenue and revenue at
    the catalog price (matched lines only; NULL when none matched)."""
    qty = F.col("quantity")
    return joined.groupBy(F.to_date("ordered_at").alias("order_date"), "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(qty).cast("bigint").alias("units"),
        F.sum(qty * F.col("unit_price")).cast("double").alias("paid"),
        F.sum(qty * F.col("catalog_price")).cast("double").alias("at_catalog"),
    )
