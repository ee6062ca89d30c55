"""DuckDB reference queries for the final output of the streaming jobs. Assumes a UTC session."""


def _text(json_col: str, path: str) -> str:
    return f"CASE WHEN json_type({json_col}, '{path}') = 'VARCHAR' THEN {json_col} ->> '{path}' END"


_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z"

_PAYLOADS_CTE = f"""
texts AS (SELECT *, try(decode(record_value)) AS text FROM topic_records), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS doc
    FROM texts
), payloads AS (
    SELECT topic, partition_no, record_offset, record_ts, doc,
           {_text("doc", "$.event_type")} AS event_type, {_text("doc", "$.user_id")} AS user_id,
           {_text("doc", "$.session_id")} AS session_id, {_text("doc", "$.timestamp")} AS stamp,
           CASE WHEN regexp_full_match(stamp, '{_TIMESTAMP_PATTERN}') THEN try_cast(stamp AS TIMESTAMP) END
               AS event_time,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN coalesce(event_type, '') = '' THEN 'bad_event_type'
                WHEN coalesce(user_id, '') = '' THEN 'bad_user_id'
                WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
    FROM objects
)
"""

PAYLOAD_VALIDATION_SQL = f"""
WITH {_PAYLOADS_CTE}
SELECT topic, partition_no, record_offset, reason IS NULL AS is_valid, reason FROM payloads
"""

RELAYED_EVENTS_SQL = f"""
WITH {_PAYLOADS_CTE}
SELECT DISTINCT topic, partition_no, record_offset, event_type, user_id, session_id, event_time,
       record_ts
FROM payloads WHERE reason IS NULL
"""

# Omits the target partition, which depends on the job's partitioner.
REKEYED_RECORDS_SQL = f"""
WITH {_PAYLOADS_CTE}
SELECT partition_no AS source_partition, record_offset AS source_offset, 'events_by_user' AS topic,
       encode(user_id) AS record_key, user_id, event_type
FROM payloads p
WHERE p.topic = 'events_by_country' AND user_id IS NOT NULL AND event_type IS NOT NULL
"""

EVENT_TAGS_SQL = f"""
WITH {_PAYLOADS_CTE}, elements AS (
    SELECT *, unnest(json_extract(doc, '$.tags[*]')) AS element,
           (generate_subscripts(json_extract(doc, '$.tags[*]'), 1) - 1)::INT AS tag_pos
    FROM payloads WHERE user_id IS NOT NULL
)
SELECT topic, partition_no, record_offset, user_id, tag_pos,
       lower(trim({_text("element", "$")}, ' ')) AS tag
FROM elements WHERE tag <> ''
"""

SCHEMA_DRIFT_SQL = f"""
WITH {_PAYLOADS_CTE}, versioned AS (
    SELECT DISTINCT *, try_cast(doc ->> '$.schema_version' AS BIGINT) AS version FROM payloads
    WHERE json_type(doc, '$.schema_version') IN ('BIGINT', 'UBIGINT')
), members AS (
    SELECT version, unnest(json_keys(doc)) AS subject, unnest(json_type(doc, '$.*')) AS found
    FROM versioned
), traits AS (
    SELECT version, 'field' AS kind, subject,
           CASE found WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
                WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS type
    FROM members WHERE found <> 'NULL' GROUP BY version, subject, type
    QUALIFY row_number() OVER (PARTITION BY version, subject ORDER BY count(*) DESC, type) = 1
    UNION
    SELECT version, 'value', event_type, 'string' FROM versioned WHERE event_type <> ''
), steps AS (
    SELECT lag(version) OVER (ORDER BY version) AS from_version, version AS to_version
    FROM (SELECT DISTINCT version FROM traits) QUALIFY from_version IS NOT NULL
)
SELECT from_version, to_version,
       CASE WHEN o.type IS NULL THEN kind || '_added' WHEN n.type IS NULL THEN kind || '_removed'
            ELSE 'type_changed' END AS change_kind,
       subject, if(kind = 'field', o.type, NULL) AS old_type,
       if(kind = 'field', n.type, NULL) AS new_type, o.type IS NOT NULL AS breaking
FROM (FROM traits JOIN steps ON version = from_version) o
FULL JOIN (FROM traits JOIN steps ON version = to_version) n
    USING (from_version, to_version, kind, subject)
WHERE o.type IS DISTINCT FROM n.type
"""

PUBLISHED_RECORDS_SQL = """
SELECT * FROM (
    SELECT unnest(['user-events', 'session-events']) AS topic,
           encode(unnest([user_id, user_id || ':' || session_id])) AS record_key,
           event_id, event_type, created_at AS event_time
    FROM raw_user_events WHERE user_id <> '' AND event_type <> '' AND created_at IS NOT NULL
) WHERE record_key IS NOT NULL
"""

ENRICHED_PURCHASES_SQL = f"""
WITH purchases AS (
    SELECT event_id, amount,
           CASE WHEN json_valid(properties) THEN {_text("properties", "$.sku")} END AS sku
    FROM raw_user_events WHERE event_type = 'purchase'
)
SELECT p.*, product_name, unit, active, c.sku IS NOT NULL AS matched
FROM purchases p LEFT JOIN product_catalog c ON p.sku = c.sku
"""

_COUNT_AND_AMOUNT = (
    "count(*) AS event_count, sum(amount)::DECIMAL(20,2) AS total_amount"
)

TYPE_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, created_at) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end, event_type, {_COUNT_AND_AMOUNT}
FROM raw_user_events WHERE created_at IS NOT NULL GROUP BY ALL
"""

REGION_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(15 * range) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, region, {_COUNT_AND_AMOUNT}
FROM raw_user_events, range(4) WHERE created_at IS NOT NULL GROUP BY ALL
"""

SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
                           + INTERVAL 30 MINUTE AS starts
    FROM raw_user_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
    FROM gaps
)
SELECT user_id, min(created_at) AS session_start,
       max(created_at) + INTERVAL 30 MINUTE AS session_end, {_COUNT_AND_AMOUNT}
FROM numbered GROUP BY user_id, session_no
"""

USER_TOTALS_SQL = f"""
SELECT user_id, {_COUNT_AND_AMOUNT}, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM raw_user_events GROUP BY user_id
"""

HOURLY_COUNTS_SQL = """
SELECT time_mode, date_trunc('hour', moment) AS window_start, count(*) AS event_count
FROM (
    SELECT unnest(['event', 'ingestion']) AS time_mode, unnest([created_at, ingested_at]) AS moment
    FROM raw_user_events
) WHERE moment IS NOT NULL GROUP BY ALL
"""

# Lower and upper bounds on a watermarked window's count, regardless of micro-batch boundaries.
WINDOW_COUNT_BOUNDS_SQL = """
WITH marked AS (
    SELECT event_type, time_bucket(INTERVAL 10 SECOND, created_at) AS window_start,
           window_start + INTERVAL 15 SECOND <= max(created_at) OVER (
               ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS is_late
    FROM raw_user_events WHERE created_at IS NOT NULL
)
SELECT window_start, event_type, count(*) FILTER (is_late IS NOT TRUE) AS at_least,
       count(*) AS at_most
FROM marked GROUP BY ALL
"""

DEDUPLICATED_EVENTS_SQL = """
SELECT event_id, user_id, event_type, amount, created_at, ingested_at FROM raw_user_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
"""

_NUMBERED_EVENTS_CTE = """
counted AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ingested_at, event_id) AS row_no
    FROM raw_user_events WHERE user_id IS NOT NULL
)
"""

RUNNING_COUNTS_SQL = f"""
WITH {_NUMBERED_EVENTS_CTE} SELECT user_id, row_no AS running_count, event_id, ingested_at FROM counted
"""

COUNT_WINDOWS_SQL = f"""
WITH {_NUMBERED_EVENTS_CTE}
SELECT user_id, (row_no + 9) // 10 AS window_no, arg_min(event_id, row_no) AS first_event_id,
       arg_max(event_id, row_no) AS last_event_id, max(ingested_at) AS fired_at,
       sum(amount)::DECIMAL(20,2) AS total_amount
FROM counted GROUP BY ALL HAVING count(*) = 10
"""

ORDERED_EVENTS_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS seq_no,
       event_id, created_at
FROM raw_user_events WHERE user_id IS NOT NULL AND ingested_at <= created_at + INTERVAL 1 HOUR
"""
