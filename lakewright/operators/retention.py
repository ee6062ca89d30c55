"""Table retention policies and deletion of expired rows."""

import re
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lower, to_date, when

from lakewright.functions.text import null_if_empty
from lakewright.functions.times import utc_today
from lakewright.operators.incremental import delete_where
from lakewright.sources.tables import Table

DEFAULT_RETENTION_DAYS = 365

# Default retention by schema name, for tables that do not declare their own.
SCHEMA_RETENTION = {"stage": "2y", "core": "3y", "report": "5y"}
PERMANENT = "permanent"

_PERIOD_PATTERN = re.compile(r"([0-9]{1,3})([dy])")


def add_retention_tag(catalog: DataFrame) -> DataFrame:
    """Add each table's ``retention_tag``: its declared retention, else its schema's default."""
    default: Column = lit(PERMANENT)
    for schema, retention in SCHEMA_RETENTION.items():
        default = when(lower("schema_name") == schema, retention).otherwise(default)
    declared = null_if_empty("retention")
    return catalog.withColumns(
        {
            "retention_tag": coalesce(declared, default),
            "is_override": declared.isNotNull(),
        }
    )


def get_cutoff_date(tag: str, run_date: date) -> date | None:
    """Return the earliest date retained by a tag like '90d' or '2y', or None if not a period."""
    period = _PERIOD_PATTERN.fullmatch(tag)
    if period is None:
        return None
    length, unit = int(period[1]), period[2]
    if unit == "d":
        return run_date - timedelta(days=length)
    try:
        return run_date.replace(year=run_date.year - length)
    except ValueError:
        return run_date.replace(year=run_date.year - length, day=28)


def is_due(run_date: date, today: date | None = None) -> bool:
    """Check that the run date is not in the future, where a typo could expire live data."""
    return run_date <= (today or utc_today())


def expire_rows(
    table: Table,
    run_date: date,
    days_to_keep: int = DEFAULT_RETENTION_DAYS,
    date_column: str = "event_date",
    today: date | None = None,
) -> None:
    """Delete rows dated before ``run_date`` minus ``days_to_keep``. Rows with null dates are kept.

    If the date is a partition column, expired partitions are dropped without reading any data.
    """
    if not is_due(run_date, today):
        return
    is_expired = to_date(date_column) < run_date - timedelta(days=days_to_keep)
    if date_column in table.partition_by:
        table.drop_partitions(table.partitions(is_expired))
    else:
        delete_where(table, is_expired)
