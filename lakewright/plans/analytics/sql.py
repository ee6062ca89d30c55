"""What the analytical jobs compute, stated in DuckDB SQL for a session in UTC."""

SALES_PER_REGION_SQL = """
SELECT region, count(*) AS sales_count FROM migrated_orders WHERE year(ordered_at) = 2025
GROUP BY region
"""

MEAN_SALE_PER_PRODUCT_SQL = """
SELECT product_id, sum(order_amount)::DOUBLE / count(order_amount) AS avg_sales
FROM migrated_orders WHERE category = 'electronics' GROUP BY product_id
"""

WEEKEND_AND_MONTH_END_ORDERS_SQL = """
SELECT order_id, order_amount, ordered_at::DATE AS order_date, year(order_date)::INT AS year,
       quarter(order_date)::INT AS quarter, isodow(order_date)::INT AS iso_weekday,
       order_date = last_day(order_date) AS is_month_end
FROM migrated_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2025-04-30'
  AND (iso_weekday >= 6 OR is_month_end)
"""

TOP_KEY_VALUES_SQL = """
WITH cells AS (
    SELECT unnest(['user_id', 'session_id', 'region', 'event_type', 'user_session']) AS key_name,
           unnest([user_id, session_id, region, event_type, user_id || ':' || session_id])
               AS key_value
    FROM raw_user_events
), totals AS (
    SELECT key_name, count(*) AS all_rows, count(DISTINCT key_value) AS distinct_values,
           count(*) - count(key_value) AS null_rows
    FROM cells GROUP BY key_name
), frequencies AS (
    SELECT *, count(*) AS value_rows FROM cells WHERE key_value IS NOT NULL GROUP BY ALL
)
SELECT key_name,
       (row_number() OVER (PARTITION BY key_name ORDER BY value_rows DESC, key_value))::INT
           AS value_rank,
       key_value, value_rows, value_rows / all_rows AS row_share, distinct_values, null_rows
FROM frequencies JOIN totals USING (key_name) QUALIFY value_rank <= 5
"""

# The true counts of which the job gives estimates.
DISTINCT_KEYS_SQL = """
SELECT event_date, key_name, count(value) AS filled_rows, count(DISTINCT value) AS distinct_values
FROM (
    SELECT created_at::DATE AS event_date,
           unnest(['user_id', 'session_id', 'event_id']) AS key_name,
           unnest([user_id, session_id, event_id::VARCHAR]) AS value
    FROM raw_user_events WHERE created_at IS NOT NULL
) GROUP BY ALL
"""

LATE_EVENTS_SQL = """
WITH marked AS (
    SELECT event_id, created_at, ingested_at,
           max(created_at) OVER (
               ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 5 SECOND AS watermark
    FROM raw_user_events WHERE created_at IS NOT NULL
)
SELECT *, epoch_us(watermark) - epoch_us(created_at) AS behind_micros,
       time_bucket(INTERVAL 10 SECOND, created_at) + INTERVAL 10 SECOND <= watermark
           AS window_closed
FROM marked WHERE created_at < watermark
"""

WATERMARK_DROPS_SQL = """
WITH overdue AS (
    SELECT epoch_us(max(created_at) OVER (
               ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) - epoch_us(time_bucket(INTERVAL 10 SECOND, created_at) + INTERVAL 10 SECOND) AS micros
    FROM raw_user_events WHERE created_at IS NOT NULL
), delays AS (SELECT unnest([0, 5, 30, 300, 3600, 21600, 86400, 259200]) AS delay_seconds)
SELECT delay_seconds, count(*) FILTER (micros >= delay_seconds * 1000000::BIGINT) AS lost_events,
       lost_events / count(*) AS lost_share
FROM overdue, delays GROUP BY delay_seconds
"""

PARTITION_LOAD_SQL = """
WITH records AS (
    SELECT *, count(record_key) OVER (PARTITION BY topic, partition_no, record_key) AS key_records
    FROM (SELECT DISTINCT * FROM topic_records)
)
SELECT topic, partition_no, count(*) AS record_count,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT record_key) AS key_count, max(key_records) / count(*) AS hottest_key_share,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM records GROUP BY topic, partition_no
"""
