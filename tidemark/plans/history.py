"""Catalog jobs: staging, the two histories and what is read from them.

Each function takes a session and the folder holding the catalog tables and
returns a DataFrame. "The latest date" is the last loaded extract date and "the
previous date" the one before it in the run schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import asof, changes, cleaning, linkage, reports, scd2, snapshot
from tidemark.operators.scd2 import DIMENSION_COLUMNS
from tidemark.plans import catalog_sql as sql
from tidemark.plans.context import Catalog
from tidemark.plans.daily import replay_dimension, replay_snapshot
from tidemark.sources.tables import new_folder


def latest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the complete (latest) load attempt of every extract date."""
    return Catalog(spark, folder).latest()


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, standardized staging rows of every latest batch."""
    return Catalog(spark, folder).staged()


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that cleaning drops, with the first reason that applies."""
    return cleaning.drop_reasons(Catalog(spark, folder).latest())


def repeated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products repeated within a day's staging rows, and whether they conflict."""
    return cleaning.repeated_keys(Catalog(spark, folder).staged()).select(
        "extract_date", "product_id", "n_rows", "n_distinct", "conflicting")


def load_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Every load attempt per extract date, flagging the superseded ones.

    One aggregation to one row per attempt; the comparison with the date's
    latest attempt runs on that small result.
    """
    raw = Catalog(spark, folder).raw
    per = raw.groupBy("extract_date", "loaded_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("product_id").cast("bigint").alias("distinct_products"))
    latest = per.groupBy("extract_date").agg(F.max("loaded_at").alias("__latest"))
    return per.join(latest, "extract_date").select(
        "extract_date", "loaded_at", "n_rows", "distinct_products",
        (F.col("loaded_at") < F.col("__latest")).alias("superseded"))


def initial_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The first run of the dimension: one current version per product of the
    first extract date, valid from its created_at."""
    cat = Catalog(spark, folder)
    return scd2.initial_load(cat.guarded(date=cat.first_date))


def dimension_by_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension kept by the daily job: every extract date applied in
    order, each run written as a new complete table, restartable per date."""
    cat = Catalog(spark, folder)
    return replay_dimension(cat, new_folder(spark, "dimension-runs")).select(*DIMENSION_COLUMNS)


def snapshot_by_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot kept by the daily job, each run written as a new table."""
    cat = Catalog(spark, folder)
    return replay_snapshot(cat, new_folder(spark, "snapshot-runs")).select(*snapshot.SNAPSHOT_COLUMNS)


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension after the latest date, rebuilt in one pass (equal to the
    daily runs' result)."""
    return Catalog(spark, folder).dimension()


def history_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history rebuilt from all extracts at once, counting a tracked
    value going to or from NULL as a change."""
    return Catalog(spark, folder).dimension(null_safe=True)


def missed_null_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Versions the default history misses because a tracked value went to or
    from NULL: null-safe versions whose key the default history lacks."""
    cat = Catalog(spark, folder)
    default = cat.dimension().select("surrogate_key")
    return cat.dimension(null_safe=True).join(default, "surrogate_key", "left_anti").select(*DIMENSION_COLUMNS)


def current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of every product."""
    return scd2.current_rows(Catalog(spark, folder).dimension())


def latest_classification(spark: SparkSession, folder: str) -> DataFrame:
    """The latest date's products labelled INSERT, UPDATE or NO_CHANGE against
    the dimension as it stood after the previous date."""
    cat = Catalog(spark, folder)
    current = scd2.current_rows(cat.dimension(until=cat.previous_date))
    labelled = scd2.classify_changes(cat.guarded(date=cat.last_date), current)
    return labelled.select("product_id", "change_type", "current_surrogate_key", "current_valid_from", "updated_at")


def latest_changeset(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension rows the latest date's run adds or rewrites."""
    cat = Catalog(spark, folder)
    current = scd2.current_rows(cat.dimension(until=cat.previous_date))
    return scd2.changeset(scd2.classify_changes(cat.guarded(date=cat.last_date), current))


def upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The previous date's guarded products upserted with the latest date's."""
    cat = Catalog(spark, folder)
    return scd2.upsert(cat.guarded(date=cat.previous_date), cat.guarded(date=cat.last_date), "product_id")


def guard_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Changes the dimension runs refused: NULL updated_at, or an update whose
    updated_at does not pass the current valid_from."""
    cat = Catalog(spark, folder)
    t = scd2.trace(cat.dimension_fold())
    refused = t.filter(F.col("guard_reason").isin("null_updated_at", "not_after_current")
                       & (F.col("extract_date") > F.lit(cat.first_date)))
    return refused.select("extract_date", "product_id", "change_type", "updated_at", "current_valid_from",
                          F.col("guard_reason").alias("reason"))


def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date after the first: how the dimension run treated each
    product (inserted, updated, unchanged, guarded, repeated, absent).

    Every count is a grouped aggregate; ``absent`` compares the products in
    the dimension before a date (by the date of their first version) with the
    products present in that date's staging rows.
    """
    cat = Catalog(spark, folder)
    first = F.lit(cat.first_date)
    full = scd2.trace(cat.dimension_fold())
    t = full.filter(F.col("extract_date") > first)
    decided = t.groupBy("extract_date").agg(
        F.count_if(F.col("accepted") & (F.col("change_type") == scd2.INSERT)).alias("inserts"),
        F.count_if(F.col("accepted") & (F.col("change_type") == scd2.UPDATE)).alias("updates"),
        F.count_if(F.col("change_type") == scd2.NO_CHANGE).alias("unchanged"),
        F.count_if(F.col("guard_reason").isNotNull()).alias("guarded"))
    repeated = (cleaning.repeated_keys(cat.staged()).filter(F.col("conflicting"))
                .groupBy("extract_date").agg(F.count(F.lit(1)).alias("duplicate_keys")))
    # absent(d) = products whose first version is dated before d, minus those
    # of them present in d's staging rows. The first term is a running sum over
    # one row per date; the second an equi-join on the product key.
    firsts = full.filter(F.col("accepted")).groupBy("product_id").agg(F.min("extract_date").alias("first_date"))
    dates = cat.runs_frame().select("extract_date")
    opened = firsts.groupBy("first_date").agg(F.count(F.lit(1)).alias("__n"))
    running = (dates.join(opened, dates["extract_date"] == opened["first_date"], "left")
               .select("extract_date", F.sum(F.coalesce("__n", F.lit(0))).over(
                   Window.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, -1)).alias("__before")))
    present = cat.staged().select("extract_date", "product_id").distinct()
    still_there = (present.join(firsts, "product_id").filter(F.col("first_date") < F.col("extract_date"))
                   .groupBy("extract_date").agg(F.count(F.lit(1)).alias("__present")))
    absent = running.join(still_there, "extract_date", "left").select(
        "extract_date", (F.coalesce("__before", F.lit(0)) - F.coalesce("__present", F.lit(0))).alias("absent"))
    out = (dates.filter(F.col("extract_date") > first).join(decided, "extract_date", "left")
                .join(repeated, "extract_date", "left").join(absent, "extract_date", "left"))
    cols = ["inserts", "updates", "unchanged", "guarded", "duplicate_keys", "absent"]
    return out.select("extract_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot after the latest date, rebuilt in one pass."""
    return Catalog(spark, folder).snapshot()


def snapshot_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Open snapshot versions (after the previous date) of products missing
    from the latest date's batch, closed at that run's time."""
    cat = Catalog(spark, folder)
    snap = cat.snapshot(until=cat.previous_date)
    batch = snapshot.snapshot_batch(cat.guarded(date=cat.last_date))
    return snapshot.close_absent(snap.filter(F.col("valid_to").isNull()), batch, cat.run_ts(cat.last_date))


def returning(spark: SparkSession, folder: str) -> DataFrame:
    """Products that left the catalog and came back: when they left (the run
    that closed them) and when their next version opened."""
    cat = Catalog(spark, folder)
    return snapshot.returns(snapshot.snapshot_batch(cat.guarded()), cat.runs_frame())


def as_of_catalog(spark: SparkSession, folder: str, ts: str = "2025-03-10 00:00:00") -> DataFrame:
    """The catalog as it stood at ``ts``."""
    return asof.as_of(Catalog(spark, folder).dimension(), ts)


def orders_with_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the catalog version valid when it was ordered."""
    cat = Catalog(spark, folder)
    lines = cat.basket_lines.select("line_id", "order_id", "product_id", "ordered_at", "quantity", "unit_price")
    cols = {"surrogate_key": "surrogate_key", "price": "catalog_price", "title": "title", "category": "category"}
    return asof.as_of_join(lines, cat.dimension(), "product_id", "ordered_at", cols)


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with no catalog version at order time, with the reason."""
    cat = Catalog(spark, folder)
    return reports.unmatched_lines(orders_with_versions(spark, folder), cat.dimension())


def below_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines paid below the catalog price valid at order time."""
    return reports.paid_below(orders_with_versions(spark, folder))


def revenue_by_day_category(spark: SparkSession, folder: str) -> DataFrame:
    """Paid revenue against revenue at the catalog price, per day and category."""
    return reports.revenue_at_catalog_price(orders_with_versions(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's price over its versions with the change from the previous."""
    return reports.price_history(Catalog(spark, folder).dimension())


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price statistics per category, from the catalog at each day's end."""
    cat = Catalog(spark, folder)
    return reports.daily_price_index(cat.dimension(), cat.first_date, cat.last_date)


def version_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many products have each number of versions."""
    return reports.version_counts(Catalog(spark, folder).dimension())


def price_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products whose current price moved most from their first version."""
    return reports.top_movers(Catalog(spark, folder).dimension())


def histories_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Products where the dimension's current state and the snapshot's disagree."""
    cat = Catalog(spark, folder)
    return reports.history_disagreements(cat.dimension(), cat.snapshot())


def brand_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Brands written in several spellings differing by case or outer spaces."""
    return reports.spelling_variants(Catalog(spark, folder).latest())


def product_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's life in the catalog."""
    cat = Catalog(spark, folder)
    return reports.lifecycle(cat.staged(), cat.dimension(), cat.snapshot())


def consecutive_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new price of every product whose price moved between
    consecutive extracts."""
    cat = Catalog(spark, folder)
    return changes.price_changes(cat.guarded(), changes.previous_run_dates(spark, cat.dates))


def silent_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes between consecutive extracts without an advancing updated_at."""
    cat = Catalog(spark, folder)
    return changes.silent_price_edits(cat.guarded(), changes.previous_run_dates(spark, cat.dates))


def sampled_products(spark: SparkSession, folder: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` products of the latest date's batch."""
    cat = Catalog(spark, folder)
    picked = changes.sample_keys(cat.guarded(date=cat.last_date), "product_id", n, seed)
    return picked.select("product_id", "sample_rank", "title", "price")


def bulk_edit(spark: SparkSession, folder: str, n: int = 20, seed: int = 42,
              updated_at: str = "2025-03-21 00:00:00") -> DataFrame:
    """The latest date's batch with the sampled products' prices raised and
    titles edited."""
    cat = Catalog(spark, folder)
    batch = cat.guarded(date=cat.last_date)
    picked = changes.sample_keys(batch, "product_id", n, seed)
    return changes.bulk_update(batch, picked, "product_id", updated_at, seed)


def relisted_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids that are the same article relisted: connected through a
    shared GTIN or unique id across all staging rows, in groups of two or more."""
    cat = Catalog(spark, folder)
    return linkage.linked_groups(cat.staged(), "product_id", ["gtin13", "uniq_id"],
                                 new_folder(spark, "relisted-groups"))


# ---------------------------------------------------------------- reference SQL
# What each job above returns, stated in DuckDB SQL over the stored tables.

LATEST_BATCHES_SQL = "WITH " + sql.LATEST_BATCHES_SQL + """
SELECT index, url, title, images, description, product_id, sku, gtin13, brand, price, currency,
       availability, uniq_id, scraped_at, created_at, updated_at, extract_date, loaded_at FROM latest"""

STAGING_SQL = "WITH " + sql.STAGING_SQL + " SELECT * FROM staged"

QUARANTINE_SQL = "WITH " + sql.LATEST_BATCHES_SQL + """
SELECT extract_date, index, product_id,
       CASE WHEN product_id IS NULL THEN 'missing_id' WHEN title IS NULL THEN 'missing_title'
            WHEN price IS NULL OR isnan(price) THEN 'missing_price' ELSE 'nonpositive_price' END AS reason
FROM latest
WHERE product_id IS NULL OR title IS NULL OR price IS NULL OR isnan(price) OR NOT price > 0"""

REPEATED_PRODUCTS_SQL = "WITH " + sql.STAGING_SQL + """,
counts AS (SELECT extract_date, product_id, count(*) AS n_rows FROM staged GROUP BY ALL HAVING count(*) > 1),
kinds AS (SELECT extract_date, product_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM staged) GROUP BY ALL)
SELECT extract_date, product_id, n_rows, n_distinct, n_distinct > 1 AS conflicting
FROM counts JOIN kinds USING (extract_date, product_id)"""

LOAD_ATTEMPTS_SQL = """
SELECT extract_date, loaded_at, count(*) AS n_rows, count(DISTINCT product_id) AS distinct_products,
       loaded_at < max(loaded_at) OVER (PARTITION BY extract_date) AS superseded
FROM catalog_rows GROUP BY extract_date, loaded_at"""

INITIAL_DIMENSION_SQL = "WITH " + sql.GUARDED_SQL + """
SELECT md5(CAST(product_id AS VARCHAR) || '-' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')) AS surrogate_key,
       product_id, title, category, brand, price, description, url, availability, currency, created_at,
       updated_at, created_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current, uniq_id
FROM guarded
WHERE extract_date = (SELECT min(extract_date) FROM catalog_rows) AND created_at IS NOT NULL"""

DIMENSION_SQL = "WITH RECURSIVE " + sql.dimension_sql() + " SELECT * FROM dimension"

NULL_SAFE_DIMENSION_SQL = "WITH RECURSIVE " + sql.dimension_sql(null_safe=True) + " SELECT * FROM dimension"

MISSED_NULL_CHANGES_SQL = f"""
SELECT * FROM ({NULL_SAFE_DIMENSION_SQL}) n
WHERE surrogate_key NOT IN (SELECT surrogate_key FROM ({DIMENSION_SQL}))"""

CURRENT_CATALOG_SQL = "WITH RECURSIVE " + sql.dimension_sql() + " SELECT * FROM dimension WHERE is_current"

_PREVIOUS_CURRENT = ("WITH RECURSIVE " + sql.dimension_sql(until=sql.PREVIOUS_DATE) +
                     ", cur AS (SELECT * FROM dimension WHERE is_current), "
                     f"batch AS (SELECT * FROM guarded WHERE extract_date = {sql.LAST_DATE}), "
                     """labelled AS (
  SELECT b.*, c.surrogate_key AS current_surrogate_key, c.valid_from AS current_valid_from,
         c.title AS c_title, c.price AS c_price, c.description AS c_description, c.category AS c_category,
         c.created_at AS c_created_at, c.brand AS c_brand, c.url AS c_url, c.availability AS c_availability,
         c.currency AS c_currency, c.updated_at AS c_updated_at, c.uniq_id AS c_uniq_id,
         CASE WHEN c.product_id IS NULL THEN 'INSERT'
              WHEN (b.title <> c.title) IS TRUE OR (b.price <> c.price) IS TRUE
                   OR (b.description <> c.description) IS TRUE OR (b.category <> c.category) IS TRUE THEN 'UPDATE'
              ELSE 'NO_CHANGE' END AS change_type
  FROM batch b LEFT JOIN cur c ON b.product_id = c.product_id
)""")

CLASSIFICATION_SQL = _PREVIOUS_CURRENT + """
SELECT product_id, change_type, current_surrogate_key, current_valid_from, updated_at FROM labelled"""

CHANGESET_SQL = _PREVIOUS_CURRENT + """,
ok AS (
  SELECT * FROM labelled
  WHERE change_type IN ('INSERT', 'UPDATE') AND updated_at IS NOT NULL
    AND NOT (change_type = 'UPDATE' AND updated_at <= current_valid_from)
)
SELECT current_surrogate_key AS surrogate_key, product_id, c_title AS title, c_category AS category,
       c_brand AS brand, c_price AS price, c_description AS description, c_url AS url,
       c_availability AS availability, c_currency AS currency, c_created_at AS created_at,
       c_updated_at AS updated_at, current_valid_from AS valid_from, updated_at AS valid_to,
       false AS is_current, c_uniq_id AS uniq_id
FROM ok WHERE change_type = 'UPDATE'
UNION ALL
SELECT md5(CAST(product_id AS VARCHAR) || '-' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')),
       product_id, title, category, brand, price, description, url, availability, currency, created_at,
       updated_at, updated_at, NULL::TIMESTAMP, true, uniq_id
FROM ok"""

UPSERT_LATEST_SQL = "WITH " + sql.GUARDED_SQL + f""",
upd AS (SELECT * FROM guarded WHERE extract_date = {sql.LAST_DATE}),
tgt AS (SELECT * FROM guarded WHERE extract_date = {sql.PREVIOUS_DATE})
SELECT * FROM tgt WHERE product_id NOT IN (SELECT product_id FROM upd)
UNION ALL SELECT * FROM upd"""

GUARD_REFUSALS_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """
SELECT extract_date, product_id, change_type, updated_at, current_valid_from, guard_reason AS reason
FROM dim_trace
WHERE guard_reason IN ('null_updated_at', 'not_after_current')
  AND extract_date > (SELECT min(extract_date) FROM catalog_rows)"""

CHANGE_SUMMARY_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """,
firsts AS (SELECT product_id, min(extract_date) AS first_date FROM dim_trace WHERE accepted GROUP BY product_id),
present AS (SELECT DISTINCT extract_date, product_id FROM staged),
conflicts AS (SELECT extract_date, product_id FROM distinct_staged GROUP BY ALL HAVING count(*) > 1)
SELECT d.extract_date,
  (SELECT count(*) FROM dim_trace t WHERE t.extract_date = d.extract_date AND accepted AND change_type = 'INSERT') AS inserts,
  (SELECT count(*) FROM dim_trace t WHERE t.extract_date = d.extract_date AND accepted AND change_type = 'UPDATE') AS updates,
  (SELECT count(*) FROM dim_trace t WHERE t.extract_date = d.extract_date AND change_type = 'NO_CHANGE') AS unchanged,
  (SELECT count(*) FROM dim_trace t WHERE t.extract_date = d.extract_date AND guard_reason IS NOT NULL) AS guarded,
  (SELECT count(*) FROM conflicts c WHERE c.extract_date = d.extract_date) AS duplicate_keys,
  (SELECT count(*) FROM firsts f WHERE f.first_date < d.extract_date
     AND NOT EXISTS (SELECT 1 FROM present p WHERE p.extract_date = d.extract_date AND p.product_id = f.product_id)) AS absent
FROM run_dates d WHERE d.extract_date > (SELECT min(extract_date) FROM catalog_rows)"""

SNAPSHOT_SQL = "WITH RECURSIVE " + sql.snapshot_sql() + " SELECT * FROM snapshot"

SNAPSHOT_DELETES_SQL = "WITH RECURSIVE " + sql.snapshot_sql(until=sql.PREVIOUS_DATE) + f"""
SELECT product_id, title, brand, category, price, currency, description, url, availability, updated_at,
       uniq_id, scd_id, valid_from, (SELECT run_ts FROM run_dates WHERE extract_date = {sql.LAST_DATE}) AS valid_to
FROM snapshot
WHERE valid_to IS NULL
  AND product_id NOT IN (SELECT product_id FROM guarded
                         WHERE extract_date = {sql.LAST_DATE} AND updated_at IS NOT NULL)"""

RETURNING_SQL = "WITH RECURSIVE " + sql.snapshot_sql() + """
SELECT c.product_id, c.closed_at AS left_at,
       (SELECT min_by(n.vf, n.idx) FROM snap_fold n
        WHERE n.product_id = c.product_id AND n.idx > c.idx AND n.opens) AS returned_at
FROM snap_fold c JOIN snap_grid g USING (product_id, idx)
WHERE NOT g.present AND c.closed_at IS NOT NULL
  AND EXISTS (SELECT 1 FROM snap_fold n WHERE n.product_id = c.product_id AND n.idx > c.idx AND n.opens)"""

AS_OF_CATALOG_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """
SELECT * FROM dimension
WHERE valid_from <= TIMESTAMP '2025-03-10 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-03-10 00:00:00' < valid_to)"""

_ORDERS_WITH_VERSIONS = "WITH RECURSIVE " + sql.dimension_sql() + """,
joined AS (
  SELECT b.line_id, b.order_id, b.product_id, b.ordered_at, b.quantity, b.unit_price,
         d.surrogate_key, d.price AS catalog_price, d.title, d.category
  FROM basket_lines b LEFT JOIN dimension d
    ON b.product_id = d.product_id AND d.valid_from <= b.ordered_at
   AND (d.valid_to IS NULL OR b.ordered_at < d.valid_to)
)"""

ORDERS_WITH_VERSIONS_SQL = _ORDERS_WITH_VERSIONS + " SELECT * FROM joined"

ORPHAN_LINES_SQL = _ORDERS_WITH_VERSIONS + """
SELECT line_id, product_id, ordered_at,
       CASE WHEN product_id IS NULL THEN 'missing_id'
            WHEN product_id NOT IN (SELECT product_id FROM dimension) THEN 'unknown_product'
            ELSE 'no_version_at_time' END AS reason
FROM joined WHERE surrogate_key IS NULL"""

_DISCOUNT = sql.pct_half_up_sql("CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,10))", "catalog_price", 10)

BELOW_CATALOG_LINES_SQL = _ORDERS_WITH_VERSIONS + f"""
SELECT line_id, product_id, unit_price, catalog_price, -({_DISCOUNT}) AS discount_pct
FROM joined WHERE surrogate_key IS NOT NULL AND unit_price < catalog_price"""

REVENUE_BY_DAY_CATEGORY_SQL = _ORDERS_WITH_VERSIONS + """
SELECT CAST(ordered_at AS DATE) AS order_date, category, count(*) AS lines, sum(quantity) AS units,
       sum(quantity * unit_price) AS paid, CAST(sum(quantity * catalog_price) AS DOUBLE) AS at_catalog
FROM joined GROUP BY ALL"""

PRICE_HISTORY_SQL = "WITH RECURSIVE " + sql.dimension_sql() + f"""
SELECT product_id, valid_from, valid_to, price, prev_price, {sql.pct_half_up_sql("price", "prev_price")} AS pct_change
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS prev_price FROM dimension)"""

CATEGORY_INDEX_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """
SELECT d.extract_date AS as_of_date, v.category, count(*) AS n_products, min(v.price) AS min_price,
       max(v.price) AS max_price, avg(CAST(v.price AS DOUBLE)) AS avg_price
FROM (SELECT CAST(range AS DATE) AS extract_date FROM range(
        CAST((SELECT min(extract_date) FROM catalog_rows) AS TIMESTAMP),
        CAST((SELECT max(extract_date) FROM catalog_rows) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) d
JOIN dimension v
  ON v.valid_from <= CAST(d.extract_date AS TIMESTAMP) + INTERVAL '23:59:59.999999'
 AND (v.valid_to IS NULL OR CAST(d.extract_date AS TIMESTAMP) + INTERVAL '23:59:59.999999' < v.valid_to)
GROUP BY ALL"""

VERSION_DISTRIBUTION_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """
SELECT versions, count(*) AS products
FROM (SELECT product_id, count(*) AS versions FROM dimension GROUP BY product_id) GROUP BY versions"""

PRICE_MOVERS_SQL = "WITH RECURSIVE " + sql.dimension_sql() + """,
per AS (
  SELECT product_id, count(*) AS n, arg_min(price, valid_from) AS first_price,
         max(price) FILTER (WHERE is_current) AS current_price, bool_or(is_current) AS has_current
  FROM dimension GROUP BY product_id
),
moved AS (
  SELECT product_id, first_price, current_price,
         CAST(current_price - first_price AS DOUBLE) / CAST(first_price AS DOUBLE) * 100 AS pct_change
  FROM per WHERE n >= 2 AND has_current AND first_price <> 0
)
SELECT CAST(row_number() OVER (ORDER BY abs(pct_change) DESC, product_id) AS INTEGER) AS rank,
       product_id, first_price, current_price, pct_change
FROM moved ORDER BY abs(pct_change) DESC, product_id LIMIT 20"""

HISTORIES_DIFF_SQL = ("WITH RECURSIVE " + sql.dimension_sql() + sql.snapshot_ctes() + """
SELECT coalesce(d.product_id, s.product_id) AS product_id, d.product_id IS NOT NULL AS in_dimension,
       s.product_id IS NOT NULL AS in_snapshot, d.price AS dim_price, s.price AS snapshot_price
FROM (SELECT * FROM dimension WHERE is_current) d
FULL OUTER JOIN (SELECT * FROM snapshot WHERE valid_to IS NULL) s ON d.product_id = s.product_id
WHERE d.product_id IS NULL OR s.product_id IS NULL
   OR d.title IS DISTINCT FROM s.title OR d.price IS DISTINCT FROM s.price
   OR d.description IS DISTINCT FROM s.description OR d.category IS DISTINCT FROM s.category""")

BRAND_SPELLINGS_SQL = "WITH " + sql.LATEST_BATCHES_SQL + """
SELECT lower(trim(brand, ' ')) AS brand_key, list_sort(list(DISTINCT brand)) AS spellings, count(*) AS n_rows
FROM latest WHERE brand IS NOT NULL AND trim(brand, ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT brand) >= 2"""

PRODUCT_LIFECYCLE_SQL = ("WITH RECURSIVE " + sql.dimension_sql() + sql.snapshot_ctes() + """
SELECT s.product_id, min(extract_date) AS first_seen, max(extract_date) AS last_seen,
       count(DISTINCT extract_date) AS days_present,
       (SELECT count(*) FROM dimension d WHERE d.product_id = s.product_id) AS versions,
       EXISTS (SELECT 1 FROM snapshot n WHERE n.product_id = s.product_id AND n.valid_to IS NULL) AS open_in_snapshot
FROM staged s GROUP BY s.product_id""")

_CONSECUTIVE = "WITH " + sql.GUARDED_SQL + """,
pairs AS (
  SELECT n.extract_date, n.product_id, o.price AS old_price, n.price AS new_price,
         o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
  FROM guarded n
  JOIN run_dates dn ON dn.extract_date = n.extract_date
  JOIN run_dates dp ON dp.idx = dn.idx - 1
  JOIN guarded o ON o.extract_date = dp.extract_date AND o.product_id = n.product_id
)"""

CONSECUTIVE_PRICE_CHANGES_SQL = _CONSECUTIVE + f"""
SELECT extract_date, product_id, old_price, new_price, {sql.pct_half_up_sql("new_price", "old_price")} AS pct_change
FROM pairs WHERE old_price <> new_price"""

SILENT_EDITS_SQL = _CONSECUTIVE + """
SELECT extract_date, product_id, old_price, new_price, new_updated_at AS updated_at
FROM pairs WHERE old_price <> new_price AND new_updated_at IS NOT NULL AND old_updated_at = new_updated_at"""

SAMPLED_PRODUCTS_SQL = "WITH " + sql.GUARDED_SQL + f"""
SELECT product_id,
       CAST(row_number() OVER (ORDER BY md5('42-' || CAST(product_id AS VARCHAR)), product_id) AS INTEGER) AS sample_rank,
       title, price
FROM guarded WHERE extract_date = {sql.LAST_DATE}
ORDER BY md5('42-' || CAST(product_id AS VARCHAR)), product_id LIMIT 20"""

BULK_EDIT_SQL = "WITH " + sql.GUARDED_SQL + f""",
batch AS (SELECT * FROM guarded WHERE extract_date = {sql.LAST_DATE}),
picked AS (
  SELECT product_id, md5('42-' || CAST(product_id AS VARCHAR)) AS h FROM batch
  ORDER BY h, product_id LIMIT 20
),
edits AS (
  SELECT product_id, h,
         CAST(round(b.price * 100) AS HUGEINT) * (11 * 4294967296 + 2 * CAST(('0x' || substr(h, 1, 8)) AS HUGEINT)) AS num
  FROM picked JOIN batch b USING (product_id)
)
SELECT b.extract_date, b.product_id, b.uniq_id, b.sku, b.gtin13,
       CASE WHEN e.h IS NOT NULL AND substr(e.h, 9, 1) IN ('0','1','2','3','4','5','6','7')
            THEN 'Updated - ' || b.title ELSE b.title END AS title,
       b.brand, b.category, b.description, b.url,
       CASE WHEN e.h IS NULL THEN b.price
            ELSE CAST(CAST((e.num * 2 + 42949672960) // 85899345920 AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) END AS price,
       b.currency, b.availability, b.created_at,
       CASE WHEN e.h IS NULL THEN b.updated_at ELSE TIMESTAMP '2025-03-21 00:00:00' END AS updated_at, b.loaded_at
FROM batch b LEFT JOIN edits e USING (product_id)"""

RELISTED_GROUPS_SQL = "WITH RECURSIVE " + sql.STAGING_SQL + """,
edges AS (
  SELECT DISTINCT product_id AS k, 'g:' || CAST(gtin13 AS VARCHAR) AS c FROM staged WHERE gtin13 IS NOT NULL
  UNION SELECT DISTINCT product_id, 'u:' || uniq_id FROM staged WHERE uniq_id IS NOT NULL
),
pairs AS (SELECT DISTINCT a.k AS a, b.k AS b FROM edges a JOIN edges b USING (c)),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS product_id, min(b) AS group_id, count(DISTINCT b) AS group_size
FROM reach GROUP BY a HAVING count(DISTINCT b) >= 2"""
