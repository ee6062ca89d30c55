"""Reconcile pairs of legacy and migrated catalog tables and log the outcomes."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from lakewright.execution import (
    SPARK_ERRORS,
    first_line,
    create_local_dataframe,
    run_concurrently,
)
from lakewright.lake import Lake
from lakewright.operators.incremental import LOAD_NO, append_load, next_load_no
from lakewright.operators.reconcile import KeyedComparison
from lakewright.sources.naming import safe_name

_PAIR_LOG_SCHEMA = """pair_name string, old_table string, new_table string, outcome string, reason string,
    total_rows_old_table bigint, total_rows_new_table bigint, rows_in_both_by_pk bigint,
    rows_only_in_old_table bigint, rows_only_in_new_table bigint,
    rows_in_both_with_data_mismatches bigint"""


class CatalogPair(NamedTuple):
    """The catalog names of two tables, their join keys and the columns to compare."""

    name: str
    old_table: str
    new_table: str
    keys: Sequence[str]
    compare: Sequence[str]


def reconcile_pairs(pairs: Sequence[CatalogPair], lake: Lake) -> DataFrame:
    """Compare every pair, append the outcomes to ``pair_log`` as one load, and return that load.

    Each outcome is 'match', 'mismatch' or 'error'. Errors are logged with a reason and do not stop
    the other pairs. Row-level discrepancies are written to ``discrepancies_<name>``.
    """
    if len({pair.name for pair in pairs}) < len(pairs):
        raise ValueError("Every pair needs a name of its own.")
    outcomes = run_concurrently(
        lake.spark, *(partial(_reconcile_pair, pair, lake) for pair in pairs)
    )
    rows = [
        (pair.name, pair.old_table, pair.new_table, *outcome)
        for pair, outcome in zip(pairs, outcomes)
    ]
    entries_df = create_local_dataframe(lake.spark, rows, _PAIR_LOG_SCHEMA).withColumn(
        "checked_at", current_timestamp()
    )
    log_table = lake.table("pair_log", partition_by=[LOAD_NO])
    load_no = next_load_no(log_table)
    append_load(log_table, entries_df)
    return log_table.read().filter(col(LOAD_NO) == load_no)


def _reconcile_pair(pair: CatalogPair, lake: Lake) -> tuple:
    try:
        old_df, new_df = map(lake.spark.table, (pair.old_table, pair.new_table))
        comparison = KeyedComparison(old_df, new_df, pair.keys, pair.compare)
        lake.save(f"discrepancies_{safe_name(pair.name)}", comparison.discrepancies())
        counts = comparison.summary().first()
    except (ValueError, *SPARK_ERRORS) as exc:
        return "error", first_line(exc)
    old_row_count, new_row_count, _, *discrepancy_counts = counts
    return (
        (
            "mismatch"
            if old_row_count != new_row_count or any(discrepancy_counts)
            else "match"
        ),
        None,
        *counts,
    )
