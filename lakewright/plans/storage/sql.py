"""DuckDB reference queries for the storage jobs. The session time zone must be UTC."""

CURATED_EVENTS_SQL = """
WITH firsts AS (
    FROM raw_user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT created_at::DATE AS event_date, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count, sum(amount)::DECIMAL(20,2) AS total_amount
FROM firsts WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""

EXPORT_TOTALS_SQL = """
SELECT unnest(['parquet_snappy', 'parquet_zstd', 'orc']) AS file_format, * FROM (
    SELECT event_type, count(*) AS row_count, sum(amount)::DECIMAL(20,2) AS total_amount,
           sum(strlen(properties))::BIGINT AS properties_bytes, max(created_at) AS last_created_at
    FROM raw_user_events GROUP BY ALL
)
"""

RESTORED_ARCHIVES_SQL = """
SELECT 'json' AS archive_format, order_id, status, order_amount, order_time, clerk_note
FROM legacy_orders
UNION ALL
SELECT 'csv', order_id, nullif(status, ''), order_amount, nullif(order_time, ''),
       nullif(clerk_note, '')
FROM legacy_orders
"""

PARTITION_TOTALS_SQL = """
SELECT created_at::DATE AS event_date, nullif(region, '') AS region, count(*) AS row_count,
       count(DISTINCT event_id) AS event_ids, sum(amount)::DECIMAL(20,2) AS total_amount
FROM raw_user_events GROUP BY ALL
"""

_TABLE_FILES_CONDITION = "starts_with(file_path, table_path || '/')"

_INVENTORY_CTE = f"""
files AS (SELECT *, committed_at IS NOT NULL AND removed_at IS NULL AS live FROM lake_files),
inventory AS (
    SELECT table_id, catalog_name, schema_name, table_name,
           coalesce(table_format, 'unknown') AS table_format, table_path IS NOT NULL AS readable,
           coalesce(sum(size_bytes) FILTER (live), 0)::BIGINT AS live_bytes,
           count(*) FILTER (live) AS live_files, max(modified_at) FILTER (live) AS last_modified,
           coalesce(sum(size_bytes) FILTER (NOT live), 0)::BIGINT AS other_bytes
    FROM catalog_tables LEFT JOIN files ON {_TABLE_FILES_CONDITION}
    WHERE lower(entity_type) IS DISTINCT FROM 'view' AND lower(schema_name) <> 'information_schema'
    GROUP BY ALL
)
"""

TABLE_INVENTORY_SQL = f"""
WITH {_INVENTORY_CTE}
SELECT table_id, concat_ws('.', catalog_name, schema_name, table_name) AS full_name, table_format,
       readable, if(readable, live_bytes, NULL) AS size_bytes,
       if(readable, live_files, NULL) AS num_files, last_modified,
       if(readable, other_bytes, NULL) AS dead_bytes
FROM inventory
"""

LARGEST_TABLES_SQL = f"""
WITH {_INVENTORY_CTE}, scaled AS (
    SELECT *, least((length(bin(live_bytes)) - 1) // 10, 5) AS steps FROM inventory WHERE readable
)
SELECT (row_number() OVER (ORDER BY live_bytes DESC, table_id))::INT AS size_rank, catalog_name,
       schema_name, table_name, table_format, last_modified, live_bytes AS size_bytes,
       printf('%.2f %s', live_bytes / 1024 ** steps, ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][steps + 1])
           AS size_readable,
       live_files AS num_files
FROM scaled ORDER BY size_rank LIMIT 100
"""

SMALL_FILE_FOLDERS_SQL = """
SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder, count(*) AS file_count,
       count(*) FILTER (size_bytes < 104857600) AS small_files,
       (sum(size_bytes) FILTER (size_bytes < 104857600))::BIGINT AS small_bytes,
       greatest(small_bytes // 134217728, 1) AS target_files
FROM lake_files WHERE committed_at IS NOT NULL AND removed_at IS NULL
GROUP BY folder HAVING small_files > 1
"""

LIFECYCLE_ACTIONS_SQL = """
SELECT file_path, size_bytes, (DATE '2025-05-01' - modified_at::DATE)::INT AS age_days,
       CASE WHEN starts_with(file_path, 'raw/') THEN 'expire-raw'
            WHEN starts_with(file_path, 'processed/') THEN 'archive-processed' END AS rule_id,
       CASE WHEN rule_id = 'expire-raw' AND age_days >= 90 THEN 'expire'
            WHEN rule_id = 'archive-processed' AND age_days >= 180
                 AND storage_class IS DISTINCT FROM 'GLACIER' THEN 'archive'
            ELSE 'keep' END AS action
FROM lake_files
"""

UNUSED_FILES_SQL = f"""
SELECT file_path, table_id, size_bytes,
       if(removed_at IS NULL, 'never_committed', 'removed') AS reason,
       coalesce(removed_at, modified_at) AS unreferenced_since
FROM lake_files JOIN catalog_tables ON {_TABLE_FILES_CONDITION}
WHERE (removed_at IS NOT NULL OR committed_at IS NULL)
  AND unreferenced_since < TIMESTAMPTZ '2025-04-24 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY length(table_path) DESC, table_id) = 1
"""

RESTORE_POINTS_SQL = f"""
WITH owned AS (
    SELECT table_id, size_bytes, committed_at, coalesce(removed_at, 'infinity') AS removed
    FROM lake_files JOIN catalog_tables ON {_TABLE_FILES_CONDITION} WHERE committed_at < removed
    QUALIFY row_number() OVER (
        PARTITION BY file_path ORDER BY length(table_path) DESC, table_id) = 1
), versions AS (
    SELECT table_id, committed_at AS version_at FROM owned
    UNION SELECT table_id, removed FROM owned WHERE isfinite(removed)
)
SELECT table_id, row_number() OVER (PARTITION BY table_id ORDER BY version_at) - 1 AS version_no,
       version_at, count(*) FILTER (committed_at = version_at) AS files_added,
       count(*) FILTER (removed = version_at) AS files_removed,
       count(*) FILTER (removed > version_at) AS num_files,
       sum(if(removed > version_at, size_bytes, 0))::BIGINT AS size_bytes,
       count(*) FILTER (removed > version_at AND removed < '2025-04-24') AS lost_files,
       lost_files = 0 AS restorable
FROM versions JOIN owned USING (table_id)
WHERE version_at BETWEEN committed_at AND removed GROUP BY table_id, version_at
"""
