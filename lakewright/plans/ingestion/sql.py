"""DuckDB reference queries for the ingestion jobs. Assumes a UTC session time zone."""

LATEST_RESPONSES_SQL = """
SELECT spreadsheet_id, worksheet, worksheet || '!' || cell_range AS sheet_range, major_dimension,
       cell_values
FROM sheet_values
QUALIFY row_number() OVER (
    PARTITION BY spreadsheet_id, worksheet ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

_SHEET_ROWS_CTE = """
daily AS (
    SELECT *, fetched_at::DATE AS day, coalesce(cell_values[1], []) AS header
    FROM sheet_values
    QUALIFY row_number() OVER (
        PARTITION BY spreadsheet_id, worksheet, day ORDER BY fetched_at DESC, fetch_id DESC) = 1
), grid_rows AS (
    SELECT fetch_id, worksheet, cell_range, day, header,
           (generate_subscripts(cell_values, 1) - 1)::INT AS row_no, unnest(cell_values) AS cells
    FROM daily
), sheet_rows AS (SELECT * REPLACE (coalesce(cells, []) AS cells) FROM grid_rows WHERE row_no > 0)
"""

EXPORTED_FIELDS_SQL = rf"""
WITH {_SHEET_ROWS_CTE}, listed AS (
    SELECT fetch_id, row_no,
           list_transform(header, lambda name: lower(replace(regexp_replace(coalesce(name, ''),
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ' ', '_')))
           || ['worksheet', 'range', 'file_name', 'date_of_file_transfer', 'source'] AS names,
           list_resize(cells, len(header))
           || [worksheet, cell_range, worksheet || '.jsonl', day::VARCHAR, 'google_sheets'] AS texts
    FROM sheet_rows
), fields AS (
    SELECT fetch_id, row_no, unnest(names) AS field_name, unnest(texts) AS field_value,
           generate_subscripts(names, 1) AS place
    FROM listed
)
SELECT fetch_id, row_no, field_name, field_value FROM fields
QUALIFY row_number() OVER (PARTITION BY fetch_id, row_no, field_name ORDER BY place DESC) = 1
"""

PACKED_ROWS_SQL = rf"""
WITH {_SHEET_ROWS_CTE}
SELECT fetch_id, row_no,
       coalesce(array_to_string(list_transform(
           list_resize(cells, greatest(len(cells), len(header))),
           lambda cell: replace(coalesce(cell, ''), '|', '\|')), '|'), '') AS payload,
       worksheet, cell_range, worksheet || '.jsonl' AS file_name, day AS date_of_file_transfer
FROM sheet_rows
"""

UNPACKED_ROWS_SQL = r"""
WITH grid_rows AS (
    SELECT fetch_id, (generate_subscripts(cell_values, 1) - 1)::INT AS row_no,
           unnest(cell_values) AS cells
    FROM sheet_values WHERE worksheet = 'packed'
), split AS (
    SELECT *, list_transform(string_split(replace(cells[1], '\|', chr(1)), '|'),
                             lambda piece: replace(piece, chr(1), '|')) AS pieces
    FROM grid_rows WHERE row_no > 0
)
SELECT fetch_id, row_no, pieces[1] AS sku, pieces[2] AS note, pieces[3] AS quantity,
       coalesce(len(pieces), 0)::INT AS piece_count
FROM split
"""

TYPED_BUDGET_SQL = rf"""
WITH fields AS ({EXPORTED_FIELDS_SQL}), objects AS (
    SELECT map(list(field_name ORDER BY field_name), list(field_value ORDER BY field_name)) AS o
    FROM fields GROUP BY fetch_id, row_no
)
SELECT o['cost_center'] AS cost_center,
       try_cast(regexp_extract(o['due_date'], '^ *(\d\d\d\d-\d\d-\d\d) *$', 1) AS DATE) AS due_date,
       try_cast(regexp_extract(o['amount'], '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(10,2)) AS amount,
       CASE lower(trim(o['approved'], ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS approved,
       o['date_of_file_transfer']::DATE AS date_of_file_transfer
FROM objects WHERE o['worksheet'] = 'budget'
"""

LANDED_CHANGES_SQL = """
SELECT DISTINCT topic, partition_no, record_offset, record_value, year(record_ts)::INT AS year,
       month(record_ts)::INT AS month, day(record_ts)::INT AS day
FROM cdc_records WHERE starts_with(topic, 'shop.') AND record_value IS NOT NULL
"""

_ENVELOPES_CTE = """
envelopes AS (
    SELECT DISTINCT topic, partition_no, record_offset, record_ts,
           CASE WHEN json_valid(record_value) THEN record_value END AS doc
    FROM cdc_records WHERE starts_with(topic, 'shop.')
)
"""


def _build_json_integer_sql(doc: str, path: str) -> str:
    cast_expr = f"try_cast({doc} ->> '{path}' AS BIGINT)"
    return f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"


def _text(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN {doc} ->> '{path}' END"
    )


_CHANGES_CTE = f"""
{_ENVELOPES_CTE}, opened AS (
    SELECT *, {_text("doc", "$.payload.op")} AS op,
           {_build_json_integer_sql("doc", "$.payload.source.lsn")} AS lsn,
           epoch_ms({_build_json_integer_sql("doc", "$.payload.source.ts_ms")}) AS changed_at,
           json_extract(doc, if(op = 'd', '$.payload.before', '$.payload.after')) AS image
    FROM envelopes WHERE topic IN ('shop.public.payments', 'shop.public.refunds')
), changes AS (
    SELECT topic, partition_no, record_offset, op, lsn, changed_at,
           {_build_json_integer_sql("image", "$.id")} AS id,
           {_text("image", "$.user_id")} AS user_id,
           {_text("image", "$.status")} AS status,
           try_cast({_text("image", "$.amount")} AS DECIMAL(10,2)) AS amount,
           make_timestamp({_build_json_integer_sql("image", "$.updated_at")}) AS updated_at
    FROM opened WHERE op IN ('r', 'c', 'u', 'd') AND lsn IS NOT NULL AND id IS NOT NULL
)
"""

_ORDER_BY_LATEST = "ORDER BY lsn DESC, partition_no DESC, record_offset DESC"

DECODED_CHANGES_SQL = f"WITH {_CHANGES_CTE} SELECT * FROM changes"

STATE_BEFORE_APRIL_SQL = f"""
WITH {_CHANGES_CTE}
SELECT topic, id, lsn, user_id, status, amount FROM changes
WHERE changed_at < TIMESTAMP '2025-04-01'
QUALIFY row_number() OVER (PARTITION BY topic, id {_ORDER_BY_LATEST}) = 1 AND op <> 'd'
"""

CURRENT_PAYMENTS_SQL = f"""
WITH {_CHANGES_CTE}
SELECT id, lsn, user_id, status, amount FROM changes WHERE topic = 'shop.public.payments'
QUALIFY row_number() OVER (PARTITION BY id {_ORDER_BY_LATEST}) = 1 AND op <> 'd'
"""

DAILY_PAYMENTS_SQL = f"""
WITH {_CHANGES_CTE}, days AS (SELECT DATE '2025-04-01' + range::INT AS event_date FROM range(30))
SELECT event_date, id, status, amount
FROM changes JOIN days ON changed_at::DATE <= event_date
WHERE topic = 'shop.public.payments'
QUALIFY row_number() OVER (PARTITION BY event_date, id {_ORDER_BY_LATEST}) = 1 AND op <> 'd'
"""

SCHEMA_HISTORY_SQL = f"""
WITH {_ENVELOPES_CTE}, entries AS (
    SELECT * EXCLUDE (doc), unnest(json_extract(
        list_filter(json_extract(doc, '$.schema.fields[*]'),
                    lambda part: (part ->> '$.field') = 'after')[1], '$.fields[*]')) AS entry
    FROM envelopes
), declared AS (
    SELECT DISTINCT * EXCLUDE (entry), {_text("entry", "$.field")} AS column_name,
           {_text("entry", "$.type")} AS column_type
    FROM entries WHERE column_name IS NOT NULL AND column_type IS NOT NULL
)
SELECT topic, column_name, column_type, count(*) AS record_count, min(record_ts) AS first_seen,
       max(record_ts) AS last_seen,
       first_seen > min(first_seen) OVER (PARTITION BY topic) AS added_later,
       last_seen < max(last_seen) OVER (PARTITION BY topic) AS retired
FROM declared GROUP BY topic, column_name, column_type
"""

# Exact lag values, as a reference for the job's approximate percentiles.
SORTED_LAGS_SQL = f"""
WITH {_ENVELOPES_CTE}, lags AS (
    SELECT topic, record_ts::DATE AS record_date,
           epoch_ms(record_ts) - {_build_json_integer_sql("doc", "$.payload.source.ts_ms")} AS lag_ms
    FROM envelopes
)
SELECT topic, record_date, list(lag_ms ORDER BY lag_ms) AS lags
FROM lags WHERE lag_ms IS NOT NULL GROUP BY ALL
"""

_DEDUPLICATED_CHANGES_CTE = f"""
{_CHANGES_CTE}, logged AS (
    FROM changes QUALIFY row_number() OVER (PARTITION BY topic, id, lsn {_ORDER_BY_LATEST}) = 1
)
"""

ROW_VERSIONS_SQL = f"""
WITH {_DEDUPLICATED_CHANGES_CTE}
SELECT topic, id, count(nullif(op, 'd')) OVER log AS version_no, op, user_id, status, amount,
       updated_at, lsn AS valid_from_lsn, lead(lsn) OVER log AS valid_to_lsn,
       changed_at AS valid_from, lead(changed_at) OVER log AS valid_to,
       lead(op) OVER log AS ended_by, ended_by IS NULL AS is_current
FROM logged WINDOW log AS (PARTITION BY topic, id ORDER BY lsn) QUALIFY op <> 'd'
"""

LOG_GAPS_SQL = f"""
WITH {_DEDUPLICATED_CHANGES_CTE}, linked AS (
    SELECT *, json_extract(doc, '$.payload.before') AS before,
           lag(lsn) OVER log AS previous_lsn, lag(op) OVER log AS previous_op,
           lag((user_id, status, amount, updated_at)) OVER log AS previous_row,
           coalesce(previous_op <> 'd', false) AS live
    FROM logged JOIN envelopes USING (topic, partition_no, record_offset)
    WINDOW log AS (PARTITION BY topic, id ORDER BY lsn)
)
SELECT topic, id, lsn, op, changed_at, CASE
           WHEN op IN ('u', 'd') AND NOT live THEN 'change_without_row'
           WHEN op = 'c' AND live THEN 'create_over_row'
           WHEN op = 'u' AND json_type(before) = 'OBJECT' AND previous_row IS DISTINCT FROM (
               {_text("before", "$.user_id")}, {_text("before", "$.status")},
               try_cast({_text("before", "$.amount")} AS DECIMAL(10,2)),
               make_timestamp({_build_json_integer_sql("before", "$.updated_at")})) THEN 'before_mismatch'
       END AS finding, previous_lsn, previous_op
FROM linked WHERE finding IS NOT NULL
"""

REPLICA_CELLS_SQL = f"""
WITH {_CHANGES_CTE}, described AS (
    SELECT topic, id, lsn, op, json_extract(doc, '$.payload.after') AS image,
           row_number() OVER (PARTITION BY topic, id {_ORDER_BY_LATEST}) = 1 AS is_last,
           list_filter(json_extract(doc, '$.schema.fields[*]'),
                       lambda entry: (entry ->> '$.field') = 'after')[1] AS entry
    FROM changes JOIN envelopes USING (topic, partition_no, record_offset)
), declared AS (
    SELECT *, {_text("field", "$.field")} AS column_name, {_text("field", "$.type")} AS kind,
           json_extract(image, '/' || column_name) AS cell
    FROM (SELECT *, unnest(json_extract(entry, '$.fields[*]')) AS field FROM described)
    WHERE column_name <> 'id' AND kind IS NOT NULL
), types AS (
    SELECT topic, column_name,
           CASE WHEN bool_and(kind = 'int32') THEN 'int'
                WHEN bool_and(kind IN ('int32', 'int64')) THEN 'bigint'
                ELSE 'string' END AS column_type
    FROM declared GROUP BY topic, column_name
), cells AS (
    SELECT topic, id, column_name,
           CASE kind WHEN 'int32' THEN try_cast({_build_json_integer_sql("cell", "$")} AS INT)::VARCHAR
                     WHEN 'int64' THEN ({_build_json_integer_sql("cell", "$")})::VARCHAR
                     ELSE cell ->> '$' END AS column_value
    FROM declared WHERE is_last
)
SELECT topic, id, column_name, lsn, column_type, column_value
FROM described JOIN types USING (topic) LEFT JOIN cells USING (topic, id, column_name)
WHERE is_last AND op <> 'd'
"""
