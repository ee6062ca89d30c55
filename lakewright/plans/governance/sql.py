"""DuckDB reference queries for the governance jobs. They assume a UTC session time zone."""

MISSING_VALUES_SQL = """
SELECT 'user_id' AS column_name, event_id, ingested_at FROM raw_user_events WHERE user_id IS NULL
UNION ALL
SELECT 'event_date', event_id, ingested_at FROM raw_user_events WHERE created_at IS NULL
"""

DUPLICATE_LOAD_KEYS_SQL = """
SELECT event_date, record_id, count(*) AS row_count,
       count(DISTINCT (status, amount)) AS version_count
FROM daily_loads GROUP BY ALL HAVING row_count > 1
"""

UNKNOWN_EVENT_TYPES_SQL = """
SELECT event_id, ingested_at, event_type FROM raw_user_events
WHERE event_type NOT IN (
    'page_view', 'search', 'add_to_cart', 'checkout', 'purchase', 'signup', 'refund')
"""

ORPHANS_SQL = """
SELECT * FROM (
    SELECT 'raw_user_events' AS child_table, event_id AS child_id, user_id FROM raw_user_events
    UNION ALL
    SELECT 'migrated_orders', order_id, user_id FROM migrated_orders
) WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM raw_users)
"""

FAILED_RULES_SQL = """
WITH groups AS (
    SELECT ordered_at::DATE AS order_date, region, count(*) AS row_count,
           [coalesce(sum(order_amount), 0), count(*) FILTER (order_amount < 0),
            count(*) FILTER (item_count < 1)]::DECIMAL(20,2)[] AS figures
    FROM migrated_orders GROUP BY ALL
), outcomes AS (
    SELECT order_date, region,
           unnest(['revenue_positive', 'amount_not_negative', 'item_count_positive']) AS rule_name,
           row_count, unnest(figures) AS observed
    FROM groups
)
SELECT * FROM outcomes WHERE (rule_name = 'revenue_positive') = (observed <= 0)
"""

_RETENTION_TAG_EXPR = """
coalesce(nullif(retention, ''), CASE lower(schema_name)
    WHEN 'stage' THEN '2y' WHEN 'core' THEN '3y' WHEN 'report' THEN '5y' ELSE 'permanent' END)
"""

RETENTION_TAGS_SQL = f"""
SELECT table_id, concat_ws('.', catalog_name, schema_name, table_name) AS full_name,
       {_RETENTION_TAG_EXPR} AS retention_tag, coalesce(retention, '') <> '' AS is_override
FROM catalog_tables
"""

EXPIRED_COUNTS_SQL = f"""
WITH dated AS (
    SELECT 'stage' AS schema_name, 'raw_user_events' AS table_name, created_at::DATE AS day
    FROM raw_user_events
    UNION ALL SELECT 'stage', 'raw_users', updated_at::DATE FROM raw_users
    UNION ALL SELECT 'stage', 'daily_loads', event_date FROM daily_loads
    UNION ALL SELECT 'core', 'migrated_orders', ordered_at::DATE FROM migrated_orders
), tagged AS (
    SELECT table_name, day, {_RETENTION_TAG_EXPR} AS retention_tag,
           try_cast(regexp_extract(retention_tag, '^([0-9][0-9]?[0-9]?)[dy]$', 1) AS INT) AS amount,
           (DATE '2025-04-30' - if(retention_tag[-1] = 'y', to_years(amount), to_days(amount)))
               ::DATE AS cutoff_date
    FROM dated
    LEFT JOIN (FROM catalog_tables WHERE catalog_name = 'main') USING (schema_name, table_name)
)
SELECT table_name, retention_tag, cutoff_date,
       count(*) - count(*) FILTER (day < cutoff_date) AS kept_rows,
       count(*) FILTER (day < cutoff_date) AS expired_rows
FROM tagged GROUP BY ALL
"""

RETAINED_ORDERS_SQL = """
SELECT order_id, user_id, order_amount, ordered_at::DATE AS order_date FROM migrated_orders
WHERE ordered_at IS NULL OR ordered_at::DATE >= DATE '2024-04-30'
"""

PRIVACY_TAGS_SQL = """
WITH entries AS (
    SELECT table_id, unnest(column_meta) AS entry, generate_subscripts(column_meta, 1) AS place
    FROM catalog_tables WHERE is_gdpr_model
)
SELECT table_id, entry.column_name AS column_name, 'gdpr_column_type' AS tag_name,
       coalesce(nullif(entry.gdpr_column_type, ''),
                CASE WHEN entry.is_gdpr_column THEN 'user_identifier' END) AS tag_value
FROM entries WHERE entry.column_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_id, entry.column_name ORDER BY place DESC) = 1
UNION ALL
SELECT table_id, NULL, 'gdpr_deletion', 'enabled' FROM catalog_tables WHERE is_gdpr_model
"""

ERASED_COUNTS_SQL = f"""
WITH policies AS (
    SELECT schema_name, table_name,
           list(column_name) FILTER (tag_value = 'user_identifier') AS identifiers, true AS listed
    FROM ({PRIVACY_TAGS_SQL}) JOIN catalog_tables USING (table_id)
    WHERE catalog_name = 'main' GROUP BY ALL
), stored AS (
    SELECT 'stage' AS schema_name, 'raw_user_events' AS table_name, to_json(t) AS fields
    FROM raw_user_events t
    UNION ALL SELECT 'stage', 'raw_users', to_json(t) FROM raw_users t
    UNION ALL SELECT 'stage', 'legacy_orders', to_json(t) FROM legacy_orders t
    UNION ALL SELECT 'core', 'migrated_orders', to_json(t) FROM migrated_orders t
), judged AS (
    SELECT table_name, coalesce(listed, false) AS opted_in, list_has_any(
        list_transform(identifiers, lambda name: json_extract_string(fields, name)),
        (SELECT list(DISTINCT user_id) FROM raw_users WHERE erasure_requested_at IS NOT NULL)
    ) AS erased
    FROM stored LEFT JOIN policies USING (schema_name, table_name)
)
SELECT table_name, opted_in, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       rows_before - rows_erased AS rows_after
FROM judged GROUP BY table_name, opted_in
"""

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_PHONE_PATTERN = r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}"

REDACTED_DOCUMENTS_SQL = f"""
WITH passes AS (
    SELECT doc_id, text, regexp_replace(text, '{_EMAIL_PATTERN}', '[EMAIL]', 'g') AS without_emails,
           regexp_extract_all(
               regexp_replace(without_emails, '{_PHONE_PATTERN}', '[PHONE]', 'g'), '[0-9]+|[^0-9]+') AS runs
    FROM documents
)
SELECT doc_id,
       if(text = '', '', array_to_string(list_transform(
           runs, lambda run: regexp_replace(run, '^[0-9]{{13,19}}$', '[CARD]')), ''))
           AS redacted_text,
       coalesce(len(regexp_extract_all(text, '{_EMAIL_PATTERN}')), 0)::INT AS email_count,
       coalesce(len(regexp_extract_all(without_emails, '{_PHONE_PATTERN}')), 0)::INT AS phone_count,
       coalesce(len(list_filter(
           runs, lambda run: regexp_full_match(run, '[0-9]{{13,19}}'))), 0)::INT AS card_count
FROM passes
"""
