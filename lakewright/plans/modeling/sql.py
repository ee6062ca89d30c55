"""DuckDB reference queries for the incremental models and snapshots. Assumes a UTC session."""

EVENTS_MODEL_SQL = """
SELECT created_at::DATE AS event_date, user_id, session_id, event_type, properties, created_at
FROM raw_user_events
WHERE event_date BETWEEN DATE '2025-04-30' - 90 AND DATE '2025-04-30'
  AND ingested_at < greatest(event_date, DATE '2025-04-27') + INTERVAL 27 HOUR
"""


def _build_incremental_run_sql(
    previous_run: str, source: str, watermark_col: str, arrival_col: str, run_date: str
) -> str:
    return f"""
    FROM {previous_run} UNION ALL
    FROM {source} WHERE {arrival_col} < DATE '{run_date}'
      AND ({watermark_col} > (SELECT max({watermark_col}) FROM {previous_run}) OR NOT EXISTS (FROM {previous_run}))
    """


APPENDED_EVENTS_SQL = f"""
WITH first_run AS (FROM raw_user_events WHERE ingested_at < DATE '2025-04-29'), second_run AS (
    {_build_incremental_run_sql("first_run", "raw_user_events", "created_at", "ingested_at", "2025-04-30")}
), third_run AS (
    {_build_incremental_run_sql("second_run", "raw_user_events", "created_at", "ingested_at", "2025-05-01")}
)
SELECT event_id, user_id, event_type, created_at, ingested_at FROM third_run
"""

MERGED_USERS_SQL = f"""
WITH first_run AS (FROM raw_users WHERE loaded_at < DATE '2025-03-01'),
second_run AS ({_build_incremental_run_sql("first_run", "raw_users", "updated_at", "loaded_at", "2025-04-01")}),
third_run AS ({_build_incremental_run_sql("second_run", "raw_users", "updated_at", "loaded_at", "2025-05-01")})
SELECT user_id, email, updated_at FROM third_run
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, email DESC) = 1
"""

RELOADED_EVENTS_SQL = """
WITH dated AS (
    SELECT *, created_at::DATE AS event_date,
           ingested_at < TIMESTAMPTZ '2025-04-28 12:00:00+00' AS in_first_run
    FROM raw_user_events WHERE created_at IS NOT NULL
)
SELECT event_date, event_id, user_id, event_type, created_at FROM dated
WHERE in_first_run
   OR coalesce(event_date >= (SELECT max(event_date) FROM dated WHERE in_first_run), true)
"""

_LOADS_SUBQUERY = "(FROM daily_loads WHERE record_id IS NOT NULL) l"
_ORDER_BY_LATEST = (
    "ORDER BY l.event_date DESC, loaded_at DESC, amount DESC, status DESC"
)

MERGED_RECORDS_SQL = f"""
WITH winners AS (
    SELECT *, event_date >= DATE '2025-04-30' AS in_batch FROM {_LOADS_SUBQUERY}
    QUALIFY row_number() OVER (PARTITION BY record_id, in_batch {_ORDER_BY_LATEST}) = 1
)
SELECT record_id, event_date, status, amount FROM winners
WHERE in_batch OR event_date < DATE '2025-04-23'
   OR record_id NOT IN (SELECT record_id FROM winners WHERE in_batch)
"""


def _build_snapshots_sql(
    first_day: int, last_day: int, visibility_predicate: str = "true"
) -> str:
    return f"""
    SELECT day AS event_date, record_id, status, amount
    FROM (SELECT make_date(2025, 4, range) AS day FROM range({first_day}, {last_day} + 1))
    JOIN {_LOADS_SUBQUERY} ON l.event_date <= day AND ({visibility_predicate})
    QUALIFY row_number() OVER (PARTITION BY day, record_id {_ORDER_BY_LATEST}) = 1
    """


NIGHTLY_SNAPSHOTS_SQL = _build_snapshots_sql(
    27, 30, "loaded_at::DATE <= greatest(l.event_date, DATE '2025-04-27')"
)

REFRESHED_SNAPSHOT_SQL = f"SELECT record_id, status, amount, event_date FROM ({_build_snapshots_sql(20, 20)})"

MONTH_OF_SNAPSHOTS_SQL = _build_snapshots_sql(1, 30)

LOOKBACK_SNAPSHOTS_SQL = _build_snapshots_sql(
    26, 30, "day >= DATE '2025-04-28' OR loaded_at::DATE <= day"
)
