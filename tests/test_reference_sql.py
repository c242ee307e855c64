"""Every job with a reference SQL statement returns exactly its rows, on the
regular tables and on the small copy full of NULLs, repeats and odd keys."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidemark.plans import history as h
from tidemark.plans import promotions, sales
from tidemark.plans import quality as q

PAIRS = {
    "latest_batches": (h.latest_batches, h.LATEST_BATCHES_SQL),
    "staging": (h.staging, h.STAGING_SQL),
    "quarantine": (h.quarantine, h.QUARANTINE_SQL),
    "repeated_products": (h.repeated_products, h.REPEATED_PRODUCTS_SQL),
    "load_attempts": (h.load_attempts, h.LOAD_ATTEMPTS_SQL),
    "initial_dimension": (h.initial_dimension, h.INITIAL_DIMENSION_SQL),
    "dimension": (h.dimension, h.DIMENSION_SQL),
    "dimension_by_daily_runs": (h.dimension_by_daily_runs, h.DIMENSION_SQL),
    "history_null_safe": (h.history_null_safe, h.NULL_SAFE_DIMENSION_SQL),
    "missed_null_changes": (h.missed_null_changes, h.MISSED_NULL_CHANGES_SQL),
    "current_catalog": (h.current_catalog, h.CURRENT_CATALOG_SQL),
    "latest_classification": (h.latest_classification, h.CLASSIFICATION_SQL),
    "latest_changeset": (h.latest_changeset, h.CHANGESET_SQL),
    "upsert_latest": (h.upsert_latest, h.UPSERT_LATEST_SQL),
    "guard_refusals": (h.guard_refusals, h.GUARD_REFUSALS_SQL),
    "change_summary": (h.change_summary, h.CHANGE_SUMMARY_SQL),
    "snapshot_history": (h.snapshot_history, h.SNAPSHOT_SQL),
    "snapshot_by_daily_runs": (h.snapshot_by_daily_runs, h.SNAPSHOT_SQL),
    "snapshot_deletes": (h.snapshot_deletes, h.SNAPSHOT_DELETES_SQL),
    "returning": (h.returning, h.RETURNING_SQL),
    "as_of_catalog": (h.as_of_catalog, h.AS_OF_CATALOG_SQL),
    "orders_with_versions": (h.orders_with_versions, h.ORDERS_WITH_VERSIONS_SQL),
    "orphan_lines": (h.orphan_lines, h.ORPHAN_LINES_SQL),
    "below_catalog_lines": (h.below_catalog_lines, h.BELOW_CATALOG_LINES_SQL),
    "revenue_by_day_category": (h.revenue_by_day_category, h.REVENUE_BY_DAY_CATEGORY_SQL),
    "price_history": (h.price_history, h.PRICE_HISTORY_SQL),
    "category_index": (h.category_index, h.CATEGORY_INDEX_SQL),
    "version_distribution": (h.version_distribution, h.VERSION_DISTRIBUTION_SQL),
    "price_movers": (h.price_movers, h.PRICE_MOVERS_SQL),
    "histories_diff": (h.histories_diff, h.HISTORIES_DIFF_SQL),
    "brand_spellings": (h.brand_spellings, h.BRAND_SPELLINGS_SQL),
    "product_lifecycle": (h.product_lifecycle, h.PRODUCT_LIFECYCLE_SQL),
    "relisted_groups": (h.relisted_groups, h.RELISTED_GROUPS_SQL),
    "consecutive_price_changes": (h.consecutive_price_changes, h.CONSECUTIVE_PRICE_CHANGES_SQL),
    "silent_edits": (h.silent_edits, h.SILENT_EDITS_SQL),
    "sampled_products": (h.sampled_products, h.SAMPLED_PRODUCTS_SQL),
    "bulk_edit": (h.bulk_edit, h.BULK_EDIT_SQL),
    "raw_not_null": (q.raw_not_null, q.RAW_NOT_NULL_SQL),
    "staging_unique": (q.staging_unique, q.STAGING_UNIQUE_SQL),
    "dimension_currencies": (q.dimension_currencies, q.DIMENSION_CURRENCIES_SQL),
    "dimension_price_range": (q.dimension_price_range, q.DIMENSION_PRICE_RANGE_SQL),
    "dimension_single_current": (q.dimension_single_current, q.DIMENSION_SINGLE_CURRENT_SQL),
    "dimension_overlaps": (q.dimension_overlaps, q.DIMENSION_OVERLAPS_SQL),
    "dimension_gate": (q.dimension_gate, q.DIMENSION_GATE_SQL),
    "extract_profile": (q.extract_profile, q.EXTRACT_PROFILE_SQL),
    "sales_around_changes": (sales.sales_around_changes, sales.SALES_AROUND_CHANGES_SQL),
    "promotion_prior_prices": (promotions.promotion_prior_prices, promotions.PROMOTION_PRIOR_PRICES_SQL),
    "prices_since_log": (promotions.prices_since_log, promotions.PRICES_SINCE_LOG_SQL),
    "daily_stock_time": (sales.daily_stock_time, sales.DAILY_STOCK_TIME_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, folder):
    job, statement = PAIRS[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), statement)
