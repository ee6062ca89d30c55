"""DuckDB reference queries for the migration jobs. Assumes a UTC session time zone."""

_PAIRS_CTE = """
pairs AS (
    SELECT coalesce(o.order_id, n.order_id) AS order_id,
           CASE WHEN n.present IS NULL THEN 'ONLY_IN_OLD' WHEN o.present IS NULL THEN 'ONLY_IN_NEW'
                ELSE 'MATCH_IN_BOTH' END AS existence_status,
           o.status AS old_status, n.status AS new_status,
           o.status IS NOT DISTINCT FROM n.status AS status_match_status,
           o.order_amount AS old_order_amount, n.order_amount AS new_order_amount,
           o.order_amount IS NOT DISTINCT FROM n.order_amount AS order_amount_match_status,
           o.item_count AS old_item_count, n.item_count AS new_item_count,
           o.item_count IS NOT DISTINCT FROM n.item_count AS item_count_match_status,
           o.discount_pct AS old_discount_pct, n.discount_pct AS new_discount_pct,
           o.discount_pct IS NOT DISTINCT FROM n.discount_pct::VARCHAR AS discount_pct_match_status,
           existence_status = 'MATCH_IN_BOTH' AND NOT (
               status_match_status AND order_amount_match_status
               AND item_count_match_status AND discount_pct_match_status) AS any_data_mismatch
    FROM (SELECT *, true AS present FROM legacy_orders) o
    FULL JOIN (SELECT *, true AS present FROM migrated_orders) n ON o.order_id = n.order_id
)
"""

DISCREPANCIES_SQL = f"""
WITH {_PAIRS_CTE} SELECT * FROM pairs WHERE existence_status <> 'MATCH_IN_BOTH' OR any_data_mismatch
"""

RECONCILIATION_COUNTS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT (SELECT count(*) FROM legacy_orders) AS total_rows_old_table,
       (SELECT count(*) FROM migrated_orders) AS total_rows_new_table,
       count(*) FILTER (existence_status = 'MATCH_IN_BOTH') AS rows_in_both_by_pk,
       count(*) FILTER (existence_status = 'ONLY_IN_OLD') AS rows_only_in_old_table,
       count(*) FILTER (existence_status = 'ONLY_IN_NEW') AS rows_only_in_new_table,
       count(*) FILTER (any_data_mismatch) AS rows_in_both_with_data_mismatches
FROM pairs
"""

COLUMN_MISMATCHES_SQL = f"""
WITH {_PAIRS_CTE}, cells AS (
    SELECT unnest(['status', 'order_amount', 'item_count', 'discount_pct']) AS column_name,
           unnest([status_match_status, order_amount_match_status, item_count_match_status,
                   discount_pct_match_status]) AS agrees
    FROM pairs WHERE existence_status = 'MATCH_IN_BOTH'
)
SELECT column_name, count(*) AS pairs, count(*) FILTER (NOT agrees) AS mismatches,
       mismatches / count(*) AS mismatch_share
FROM cells GROUP BY column_name
"""

SAMPLED_PAIRS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT order_id, existence_status, any_data_mismatch FROM pairs
WHERE md5(order_id::VARCHAR)[:2] < '1a'
"""


def _build_metrics_sql(table: str) -> str:
    return f"""
    SELECT '*' AS column_name, 'count' AS metric, count(*)::DECIMAL(38,6) AS value FROM {table}
    UNION ALL
    SELECT name, unnest(['sum', 'min', 'max', 'avg']),
           unnest([sum(v), min(v), max(v), avg(v)::DECIMAL(38,6)])
    FROM (SELECT unnest(['order_amount', 'item_count']) AS name,
                 unnest([order_amount, item_count])::DECIMAL(38,6) AS v FROM {table})
    GROUP BY name
    """


COMPARED_TOTALS_SQL = f"""
SELECT column_name, metric, o.value AS old_value, n.value AS new_value,
       o.value IS NOT DISTINCT FROM n.value AS matches
FROM ({_build_metrics_sql("legacy_orders")}) o
JOIN ({_build_metrics_sql("migrated_orders")}) n USING (column_name, metric)
"""

_BOTH_SIDES_CTE = """
both_sides AS (
    SELECT true AS is_old, order_id, customer_ref AS user_id, region, category, product_id, status,
           order_amount, item_count FROM legacy_orders
    UNION ALL
    SELECT false, order_id, user_id, region, category, product_id, status, order_amount, item_count
    FROM migrated_orders
)
"""

COMPARED_DOMAINS_SQL = f"""
WITH {_BOTH_SIDES_CTE}, cells AS (
    SELECT is_old, unnest(['status', 'region', 'category']) AS column_name,
           unnest([status, region, category]) AS column_value
    FROM both_sides
)
SELECT column_name, column_value, count(*) FILTER (is_old) AS old_rows,
       count(*) FILTER (NOT is_old) AS new_rows,
       CASE WHEN new_rows = 0 THEN 'ONLY_IN_OLD' WHEN old_rows = 0 THEN 'ONLY_IN_NEW'
            ELSE 'MATCH_IN_BOTH' END AS presence
FROM cells GROUP BY column_name, column_value
"""

SURPLUS_ROWS_SQL = f"""
WITH {_BOTH_SIDES_CTE}, balances AS (
    SELECT * EXCLUDE (is_old), sum(if(is_old, 1, -1))::BIGINT AS excess FROM both_sides GROUP BY ALL
)
SELECT * EXCLUDE (excess), if(excess > 0, 'ONLY_IN_OLD', 'ONLY_IN_NEW') AS side,
       abs(excess) AS surplus
FROM balances WHERE excess <> 0
"""

MIGRATED_COLUMNS_SQL = r"""
SELECT order_id, customer_ref AS user_id, region, category, product_id, status, order_amount,
       item_count,
       try_cast(regexp_extract(discount_pct, '^ *([+-]?\d+) *$', 1) AS INT) AS discount_pct,
       CASE WHEN regexp_full_match(order_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(order_time AS TIMESTAMP) END AS ordered_at,
       NULL::VARCHAR AS channel
FROM legacy_orders
"""

BACKFILLED_MONTHS_SQL = f"""
SELECT strftime(ordered_at, '%Y-%m') AS order_month, count(*) AS source_rows,
       sum(order_amount)::DECIMAL(20,2) AS source_amount, count(ordered_at) AS target_rows,
       (sum(order_amount) FILTER (ordered_at IS NOT NULL))::DECIMAL(20,2) AS target_amount,
       source_rows = target_rows AS complete
FROM ({MIGRATED_COLUMNS_SQL}) GROUP BY order_month
"""

COLUMN_CHANGES_SQL = """
WITH migrated AS (SELECT * FROM catalog_tables WHERE migrated_from IS NOT NULL), entries AS (
    SELECT table_id, unnest(column_meta) AS entry, generate_subscripts(column_meta, 1) AS place
    FROM migrated
), declared AS (
    SELECT table_id, lower(entry.column_name) AS column_name, true AS is_declared,
           nullif(lower(entry.previous_column_name), '') <> lower(entry.column_name) AS renamed,
           nullif(lower(entry.previous_column_type), '') <> nullif(lower(entry.data_type), '')
               AS retyped
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY table_id, lower(entry.column_name) ORDER BY place) = 1
), added AS (
    SELECT DISTINCT table_id, lower(unnest(added_columns)) AS column_name, true AS is_added
    FROM migrated
), deleted AS (
    SELECT DISTINCT table_id, lower(unnest(deleted_columns)) AS column_name, true AS is_deleted
    FROM migrated
)
SELECT table_id, column_name, migrated_from,
       CASE WHEN is_deleted AND is_declared THEN 'deleted_but_declared'
            WHEN is_deleted THEN 'deleted' WHEN is_added THEN 'added'
            WHEN renamed AND retyped THEN 'renamed_and_retyped'
            WHEN renamed THEN 'renamed' WHEN retyped THEN 'retyped' ELSE 'unchanged'
       END AS change_kind
FROM declared FULL JOIN added USING (table_id, column_name)
FULL JOIN deleted USING (table_id, column_name) JOIN migrated USING (table_id)
WHERE column_name <> ''
"""

RELEASE_OUTCOMES_SQL = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS uses FROM migrated_orders),
facts AS (
    SELECT count(*) AS all_rows,
           count(*) FILTER (order_id IS NOT NULL AND uses = 1 AND order_amount > 0) AS sound_rows,
           count(*) FILTER (order_id IS NULL) AS nulls,
           count(DISTINCT order_id) FILTER (uses > 1) AS repeats,
           count(*) FILTER (coalesce(order_amount, 0) <= 0) AS unpriced
    FROM counted
)
SELECT 1 AS release_no, sound_rows AS row_count, 0::BIGINT AS null_keys, 0::BIGINT AS repeated_keys,
       0::BIGINT AS bad_amounts, true AS published, sound_rows AS live_rows FROM facts
UNION ALL
SELECT 2, all_rows, nulls, repeats, unpriced, all_rows = sound_rows, sound_rows FROM facts
"""
