"""Catalog jobs: assertions, the quality gate, profiles, backups and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import assertions, gate
from tidemark.operators.profile import profile
from tidemark.plans import catalog_sql as sql
from tidemark.plans.context import Catalog
from tidemark.sources.csv_extract import RAW_COLUMNS
from tidemark.sources.tables import copy_tables, new_folder, read_copy_set

ACCEPTED_CURRENCIES = ["USD", "EUR", "GBP", "CAD"]


def raw_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows violating the not-null rules on product_id and price."""
    latest = Catalog(spark, folder).latest()
    return assertions.not_null_columns(latest, ["product_id", "price"], ["extract_date", "index", "product_id"])


def staging_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids seen more than once in a day's staging rows."""
    return assertions.unique(Catalog(spark, folder).staged(), "product_id", by=["extract_date"])


def dimension_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Currency codes in the dimension outside the accepted set."""
    return assertions.accepted_values(Catalog(spark, folder).dimension(), "currency", ACCEPTED_CURRENCIES)


def dimension_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension versions whose price is not strictly above zero."""
    dim = Catalog(spark, folder).dimension()
    bad = assertions.in_range(dim, "price", 0, None, min_inclusive=False)
    return bad.select("surrogate_key", "product_id", "price")


def dimension_single_current(spark: SparkSession, folder: str) -> DataFrame:
    """Products with more than one current version."""
    return assertions.single_current(Catalog(spark, folder).dimension())


def dimension_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of versions of one product whose validity intervals overlap."""
    return assertions.no_overlap(Catalog(spark, folder).dimension())


def assertion_tables(cat: Catalog, date=None, dimension: DataFrame | None = None) -> dict[str, DataFrame]:
    date = date or cat.last_date
    return {
        "raw": cat.latest(date),
        "staging": cat.staged(date),
        "dimension": dimension if dimension is not None else cat.written_dimension,
    }


def assertion_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared quality rule evaluated against the latest date's raw and
    staging rows and the dimension: failures and status per rule."""
    cat = Catalog(spark, folder)
    return assertions.run_assertions(spark, assertion_tables(cat), cat.quality_rules)


def dimension_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The eight quality checks on the dimension (report only; see
    :func:`tidemark.operators.gate.enforce` for the failing verdict)."""
    return gate.quality_gate(Catalog(spark, folder).written_dimension)


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date and raw column: rows, NULLs and repeated product ids."""
    return profile(Catalog(spark, folder).latest(), list(RAW_COLUMNS), "product_id")


def history_tables(cat: Catalog, date=None) -> dict[str, DataFrame]:
    date = date or cat.last_date
    return {
        "raw": cat.latest(date),
        "staging": cat.staged(date),
        "dimension": cat.written_dimension if date == cat.last_date else cat.dimension(until=date),
        "snapshot": cat.snapshot(until=date),
    }


def backup_name(date) -> str:
    return date.strftime("%Y%m%d")


def validated_backup(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Copy raw, staging, dimension and snapshot to a backup named for the
    latest date, only when the quality gate on the dimension has no error.
    Returns ``backup_name, table_name, n_rows``; no rows when the gate fails."""
    cat = Catalog(spark, folder)
    tables = history_tables(cat)
    dest = dest or new_folder(spark, "backups")
    name = backup_name(cat.last_date)
    report = gate.quality_gate(tables["dimension"]).collect()
    if any(r.status == "error" for r in report):
        return spark.createDataFrame([], "backup_name string, table_name string, n_rows bigint")
    counts = copy_tables(spark, tables, dest, name)
    return counts.select(F.lit(name).alias("backup_name"), "table_name", "n_rows")


def dev_copy(spark: SparkSession, folder: str, dest: str | None = None, name: str = "dev") -> DataFrame:
    """An independent development copy of all catalog tables."""
    cat = Catalog(spark, folder)
    names = ["catalog_rows", "extract_files", "price_events", "basket_lines", "quality_rules"]
    return copy_tables(spark, {n: cat.table(n) for n in names}, dest or new_folder(spark, "dev-copies"), name)


def restore(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Back up the latest date's tables (without the gate), restore them from
    the backup to a destination, and prove the restore by row counts."""
    cat = Catalog(spark, folder)
    root = dest or new_folder(spark, "restore")
    name = backup_name(cat.last_date)
    copy_tables(spark, history_tables(cat), f"{root}/backups", name)
    backup = read_copy_set(spark, f"{root}/backups", name)
    return copy_tables(spark, backup, f"{root}/restored", name)


# ---------------------------------------------------------------- reference SQL
# What each job above returns, stated in DuckDB SQL over the stored tables.

RAW_NOT_NULL_SQL = "WITH " + sql.LATEST_BATCHES_SQL + """
SELECT extract_date, index, product_id, 'product_id' AS column_name FROM latest WHERE product_id IS NULL
UNION ALL
SELECT extract_date, index, product_id, 'price' FROM latest WHERE price IS NULL"""

STAGING_UNIQUE_SQL = "WITH " + sql.STAGING_SQL + """
SELECT extract_date, product_id, count(*) AS n_rows FROM staged
WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

DIMENSION_CURRENCIES_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """
SELECT currency, count(*) AS n_rows FROM dimension
WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'CAD') GROUP BY currency"""

DIMENSION_PRICE_RANGE_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """
SELECT surrogate_key, product_id, price FROM dimension WHERE price IS NOT NULL AND NOT price > 0"""

DIMENSION_SINGLE_CURRENT_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """
SELECT product_id, count(*) AS current_count FROM dimension WHERE is_current
GROUP BY product_id HAVING count(*) > 1"""

_OVERLAPS = """,
ranged AS (SELECT product_id, valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to
           FROM dimension),
overlap_pairs AS (
  SELECT a.product_id, a.valid_from AS range1_start, a.valid_to AS range1_end,
         b.valid_from AS range2_start, b.valid_to AS range2_end
  FROM ranged a JOIN ranged b
    ON a.product_id = b.product_id AND a.valid_from < b.valid_from AND b.valid_from < a.valid_to
)"""

DIMENSION_OVERLAPS_SQL = "WITH RECURSIVE " + sql.dimension_sql() + _OVERLAPS + " SELECT * FROM overlap_pairs"

DIMENSION_GATE_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """,
c AS (
  SELECT count(*) AS row_count, count(*) FILTER (WHERE is_current) AS current_count,
         count(*) FILTER (WHERE NOT is_current) AS history_count,
         count(*) FILTER (WHERE price IS NULL OR price <= 0) AS positive_price,
         count(*) FILTER (WHERE product_id IS NULL OR title IS NULL OR price IS NULL OR valid_from IS NULL)
           AS required_fields,
         (SELECT count(*) FROM (SELECT product_id FROM dimension WHERE is_current
                                GROUP BY product_id HAVING count(*) > 1)) AS duplicate_current,
         count(*) FILTER (WHERE NOT is_current AND valid_to IS NULL) AS closed_has_end,
         max(valid_from) AS freshness
  FROM dimension
)
SELECT 'row_count' AS check_name, row_count AS observed, NULL::TIMESTAMP AS observed_at,
       CASE WHEN row_count = 0 THEN 'error' WHEN row_count < 100 THEN 'warning' ELSE 'pass' END AS status FROM c
UNION ALL SELECT 'current_count', current_count, NULL, CASE WHEN current_count = 0 THEN 'error' ELSE 'pass' END FROM c
UNION ALL SELECT 'history_count', history_count, NULL, 'pass' FROM c
UNION ALL SELECT 'positive_price', positive_price, NULL, CASE WHEN positive_price > 0 THEN 'error' ELSE 'pass' END FROM c
UNION ALL SELECT 'required_fields', required_fields, NULL, CASE WHEN required_fields > 0 THEN 'error' ELSE 'pass' END FROM c
UNION ALL SELECT 'duplicate_current', duplicate_current, NULL, CASE WHEN duplicate_current > 0 THEN 'error' ELSE 'pass' END FROM c
UNION ALL SELECT 'closed_has_end', closed_has_end, NULL, CASE WHEN closed_has_end > 0 THEN 'error' ELSE 'pass' END FROM c
UNION ALL SELECT 'freshness', NULL, freshness, 'pass' FROM c"""

_PROFILE_COLUMNS = ("index", "url", "title", "images", "description", "product_id", "sku", "gtin13", "brand",
                    "price", "currency", "availability", "uniq_id", "scraped_at", "created_at", "updated_at")


def _null_test(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in ("sku", "gtin13", "price") else f"{c} IS NULL"


EXTRACT_PROFILE_SQL = "WITH " + sql.LATEST_BATCHES_SQL + """,
per AS (
  SELECT extract_date, count(*) AS row_count,
         count(*) - count(DISTINCT product_id) - max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS duplicate_ids,
""" + ",\n".join(f"         count(*) FILTER (WHERE {_null_test(c)}) AS n_{c}" for c in _PROFILE_COLUMNS) + """
  FROM latest GROUP BY extract_date
)
""" + "\nUNION ALL\n".join(
    f"SELECT extract_date, '{c}' AS column_name, row_count, n_{c} AS null_count, duplicate_ids FROM per"
    for c in _PROFILE_COLUMNS)
