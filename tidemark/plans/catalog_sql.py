"""Reference SQL (DuckDB dialect) for the catalog's derived tables.

These state what the catalog jobs compute in plain SQL over the stored tables
(registered as views under their names), so tests can compare every job with
an independent formulation. The two histories are written as recursive
queries that step through each product's rows one at a time, exactly as daily
runs would; the Spark jobs compute the same tables with a fold and with window
functions. The fragments below are common table expressions; each job's own
statement sits beside it in its module.
"""

LATEST_BATCHES_SQL = """
latest AS (
  SELECT r.* FROM catalog_rows r
  JOIN (SELECT extract_date, max(loaded_at) AS loaded_at FROM catalog_rows GROUP BY extract_date) m
    ON r.extract_date = m.extract_date AND r.loaded_at = m.loaded_at
),
run_dates AS (
  SELECT extract_date, max(loaded_at) AS run_ts,
         row_number() OVER (ORDER BY extract_date) AS idx
  FROM catalog_rows GROUP BY extract_date
)"""

STAGING_SQL = LATEST_BATCHES_SQL + """,
staged AS (
  SELECT extract_date, product_id, uniq_id, sku, gtin13,
         trim(title, ' ') AS title,
         trim(CASE WHEN brand IS NULL OR brand = '' THEN 'Unbranded' ELSE brand END, ' ') AS brand,
         trim(CASE WHEN brand IS NULL OR brand = '' THEN 'Unbranded' ELSE brand END, ' ') AS category,
         trim(description, ' ') AS description,
         trim(url, ' ') AS url,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
         upper(trim(currency, ' ')) AS currency,
         trim(availability, ' ') AS availability,
         created_at, updated_at, loaded_at
  FROM latest
  WHERE product_id IS NOT NULL AND title IS NOT NULL AND price IS NOT NULL
    AND NOT isnan(price) AND price > 0
)"""

GUARDED_SQL = STAGING_SQL + """,
distinct_staged AS (SELECT DISTINCT * FROM staged),
guarded AS (
  SELECT * FROM distinct_staged
  QUALIFY count(*) OVER (PARTITION BY extract_date, product_id) = 1
)"""


def _dimension_fold(null_safe: bool, until: str) -> str:
    def changed(c: str) -> str:
        return f"(g.{c} IS DISTINCT FROM p.s_{c})" if null_safe else f"(g.{c} <> p.s_{c}) IS TRUE"

    differs = " OR ".join(changed(c) for c in ("title", "price", "description", "category"))
    # Aliases carry an x_ prefix: inside the recursive step an unqualified
    # name would otherwise resolve to the previous row's column of that name.
    step = f"""
      SELECT g.product_id, g.rn,
        CASE WHEN NOT p.has THEN 'INSERT' WHEN {differs} THEN 'UPDATE' ELSE 'NO_CHANGE' END AS x_change_type,
        g.extract_date = g.first_date AS x_initial,
        CASE WHEN x_initial THEN CASE WHEN g.created_at IS NULL THEN 'null_created_at' END
             WHEN x_change_type = 'NO_CHANGE' THEN NULL
             WHEN g.updated_at IS NULL THEN 'null_updated_at'
             WHEN x_change_type = 'UPDATE' AND g.updated_at <= p.s_from THEN 'not_after_current'
        END AS x_guard_reason,
        p.s_from AS x_current_valid_from,
        x_change_type <> 'NO_CHANGE' AND x_guard_reason IS NULL AS x_accepted,
        CASE WHEN x_initial THEN g.created_at ELSE g.updated_at END AS x_vf,
        p.has OR x_accepted AS x_has,
        CASE WHEN x_accepted THEN g.title ELSE p.s_title END AS x_s_title,
        CASE WHEN x_accepted THEN g.price ELSE p.s_price END AS x_s_price,
        CASE WHEN x_accepted THEN g.description ELSE p.s_description END AS x_s_description,
        CASE WHEN x_accepted THEN g.category ELSE p.s_category END AS x_s_category,
        CASE WHEN x_accepted THEN x_vf ELSE p.s_from END AS x_s_from"""
    cols = ("product_id, rn, change_type, initial, guard_reason, current_valid_from, accepted, vf, has, "
            "s_title, s_price, s_description, s_category, s_from")
    return f""",
dim_rows AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY extract_date) AS rn,
         (SELECT min(extract_date) FROM run_dates) AS first_date
  FROM guarded WHERE extract_date <= {until}
),
dim_fold({cols}) AS (
  SELECT * FROM (
    {step}
    FROM dim_rows g,
         (SELECT false AS has, NULL::VARCHAR AS s_title, NULL::DECIMAL(10,2) AS s_price,
                 NULL::VARCHAR AS s_description, NULL::VARCHAR AS s_category, NULL::TIMESTAMP AS s_from) p
    WHERE g.rn = 1
  )
  UNION ALL
  SELECT * FROM (
    {step}
    FROM dim_rows g JOIN dim_fold p ON g.product_id = p.product_id AND g.rn = p.rn + 1
  )
),
dim_trace AS (
  SELECT r.*, f.change_type, f.guard_reason, f.current_valid_from, f.accepted, f.vf
  FROM dim_rows r JOIN dim_fold f USING (product_id, rn)
),
dimension AS (
  SELECT md5(CAST(product_id AS VARCHAR) || '-' || strftime(vf, '%Y-%m-%d %H:%M:%S.%f')) AS surrogate_key,
         product_id, title, category, brand, price, description, url, availability, currency,
         created_at, updated_at, vf AS valid_from,
         lead(vf) OVER (PARTITION BY product_id ORDER BY rn) AS valid_to,
         lead(vf) OVER (PARTITION BY product_id ORDER BY rn) IS NULL AS is_current,
         uniq_id
  FROM dim_trace WHERE accepted
)"""


LAST_DATE = "(SELECT max(extract_date) FROM catalog_rows)"
PREVIOUS_DATE = f"(SELECT max(extract_date) FROM catalog_rows WHERE extract_date < {LAST_DATE})"


def dimension_sql(null_safe: bool = False, until: str = LAST_DATE) -> str:
    """CTEs ending in ``dimension`` (and ``dim_trace``): the dimension after the
    run of ``until`` (a SQL date expression)."""
    return GUARDED_SQL + _dimension_fold(null_safe, until)


def snapshot_sql(until: str = LAST_DATE) -> str:
    """CTEs ending in ``snapshot``: the snapshot after the run of ``until``.

    One recursive step per product and run date from the product's first run,
    present or absent, carrying whether a version is open, its updated_at and
    the last valid_to.
    """
    return GUARDED_SQL + snapshot_ctes(until)


def snapshot_ctes(until: str = LAST_DATE) -> str:
    """The snapshot CTEs alone, to follow :func:`dimension_sql` in one query."""
    return f""",
snap_rows AS (
  SELECT * FROM guarded WHERE updated_at IS NOT NULL AND extract_date <= {until}
),
snap_grid AS (
  SELECT k.product_id, d.idx, d.run_ts, s.title, s.brand, s.category, s.price, s.currency, s.description,
         s.url, s.availability, s.updated_at, s.uniq_id, s.product_id IS NOT NULL AS present
  FROM (SELECT product_id, min(d.idx) AS first_idx FROM snap_rows JOIN run_dates d USING (extract_date)
        GROUP BY product_id) k
  JOIN run_dates d ON d.idx >= k.first_idx AND d.extract_date <= {until}
  LEFT JOIN snap_rows s ON s.product_id = k.product_id AND s.extract_date = d.extract_date
),
snap_fold(product_id, idx, opens, vf, closed_at, is_open, o_updated, last_to) AS (
  SELECT g.product_id, g.idx, true, g.updated_at, NULL::TIMESTAMP, true, g.updated_at, NULL::TIMESTAMP
  FROM snap_grid g JOIN (SELECT product_id, min(idx) AS idx FROM snap_grid GROUP BY product_id) f
    USING (product_id, idx)
  UNION ALL
  SELECT * FROM (
    SELECT g.product_id, g.idx,
      g.present AND (NOT p.is_open OR g.updated_at > p.o_updated) AS x_opens,
      CASE WHEN NOT g.present THEN NULL
           WHEN NOT p.is_open THEN CASE WHEN p.last_to IS NULL THEN g.updated_at
                                        ELSE greatest(g.updated_at, p.last_to) END
           WHEN g.updated_at > p.o_updated THEN g.updated_at END AS x_vf,
      CASE WHEN NOT g.present AND p.is_open THEN g.run_ts
           WHEN g.present AND p.is_open AND g.updated_at > p.o_updated THEN g.updated_at END AS x_closed_at,
      g.present AS x_is_open,
      CASE WHEN x_opens THEN g.updated_at ELSE p.o_updated END AS x_o_updated,
      coalesce(x_closed_at, p.last_to) AS x_last_to
    FROM snap_grid g JOIN snap_fold p ON g.product_id = p.product_id AND g.idx = p.idx + 1
  )
),
snap_closes AS (
  SELECT f.*, first_value(closed_at IGNORE NULLS) OVER (
           PARTITION BY product_id ORDER BY idx ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS vt
  FROM snap_fold f
),
snapshot AS (
  SELECT g.product_id, g.title, g.brand, g.category, g.price, g.currency, g.description, g.url,
         g.availability, g.updated_at, g.uniq_id,
         md5(CAST(g.product_id AS VARCHAR) || '-' || strftime(c.vf, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         c.vf AS valid_from, c.vt AS valid_to
  FROM snap_closes c JOIN snap_grid g USING (product_id, idx)
  WHERE c.opens
)"""


def pct_half_up_sql(new: str, old: str, scale: int = 2) -> str:
    """(new - old) / old * 100 rounded half up to one decimal, as DOUBLE, NULL
    when old is 0; computed on integers (values of ``scale`` decimals) so no
    binary rounding decides a tie."""
    f = 10 ** scale
    a = f"CAST(round(({new} - {old}) * {f}) AS HUGEINT)"
    b = f"CAST(round(({old}) * {f}) AS HUGEINT)"
    return (f"CASE WHEN {b} = 0 THEN NULL ELSE CAST(sign({a}) * sign({b}) * "
            f"((abs({a}) * 2000 + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 10 END")
