"""Tests for reconciliation, column migration, backfills and blue/green publishing."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lakewright import Table
from lakewright.operators import publishing, reconcile
from lakewright.operators.migration import (
    ColumnChanges,
    migrate_columns,
    write_migrated,
)
from lakewright.plans.migration.cutover import (
    RELEASE_TESTS,
    backfill_orders,
    get_backfill_status,
)
from lakewright.plans.migration.reconciliation import reconcile_by_key
from lakewright.plans.migration.table_pairs import CatalogPair, reconcile_pairs
from tests.support import assert_rows, list_data_files

BOTH = reconcile.IN_BOTH
OLD = reconcile.ONLY_OLD
NEW = reconcile.ONLY_NEW


def test_null_keys_never_match_and_duplicate_keys_join_many_to_many(frame):
    duplicates = [(2, "5"), (2, "5"), (2, "05")]
    old = frame("ID int, V string", (1, None), *duplicates, (None, "1"), (3, None))
    new = frame("id bigint, v int", (1, None), (2, 5), (2, 6), (None, 1), (None, 1))
    discrepancies, summary = reconcile_by_key(old, new, ["o.Id"], ["db.t.v"])
    assert_rows(
        discrepancies,
        [
            *[(2, BOTH, "5", 6, False, True)] * 2,
            (2, BOTH, "05", 5, False, True),
            (2, BOTH, "05", 6, False, True),
            (3, OLD, None, None, True, False),
            (None, OLD, "1", None, False, False),
            *[(None, NEW, None, 1, False, False)] * 2,
        ],
    )
    assert_rows(summary, [(6, 5, 7, 2, 2, 4)])


def test_partially_null_composite_key_is_unmatched(frame):
    df = frame("a int, b string", (1, "x"), (1, None))
    discrepancies, summary = reconcile_by_key(df, df, ["a", "b"], [])
    assert_rows(discrepancies, [(1, None, OLD, False), (1, None, NEW, False)])
    assert_rows(summary, [(2, 2, 1, 1, 1, 0)])


def test_missing_compared_column_is_null_and_missing_key_raises(frame):
    old = frame("id int, v int", (1, 7), (2, None))
    new = frame("id int", (1,), (2,))
    result = reconcile_by_key(old, new, ["id"], ["v"])
    assert_rows(result.discrepancies, [(1, BOTH, 7, None, False, True)])
    with pytest.raises(ValueError, match="new table lacks key columns: v"):
        reconcile_by_key(old, new, ["v"], [])


def test_empty_tables_have_zero_counts(frame):
    empty_df = frame("id int")
    assert_rows(reconcile_by_key(empty_df, empty_df, ["id"], []).summary, [(0,) * 6])


def test_rows_are_repeated_across_blocks(frame):
    repeated = reconcile.repeat_rows(
        frame("n bigint", (1,), (4,), (9,)), col("n"), block=4
    )
    assert_rows(repeated.groupBy("n").count(), [(1, 1), (4, 4), (9, 9)])


def test_aggregates_are_exact_and_skip_non_numeric_columns(frame):
    old = frame("n bigint, t string", (2**62, "1"), (2**62, "1"), (0, None))
    new = frame("N bigint, t int")
    aggregates = reconcile.compare_aggregates(
        {"p": reconcile.TablePair(old, new, ["n", "t"])}
    )
    assert_rows(
        aggregates.drop("table_pair"),
        [
            ("*", "count", 3, 0, False),
            ("n", "sum", 2**63, None, False),
            ("n", "min", 0, None, False),
            ("n", "max", 2**62, None, False),
            ("n", "avg", Decimal("3074457345618258602.666667"), None, False),
        ],
    )


def test_migration_records_column_lineage(lake, frame):
    legacy = frame("a string, b int, c int", (" 7", 1, 2), ("7%", None, 3))
    changes = ColumnChanges(
        "old", {"a": "n"}, {"a": "int", "b": "string"}, {"d": "date"}, ["c"]
    )
    table = lake.table("t")
    write_migrated(legacy, changes, table)
    assert_rows(table.read(), [(7, "1", None), (None, None, None)])
    lineage = {
        "column.n.previous_column_name": "a",
        "column.n.previous_column_type": "string",
    }
    assert lineage.items() <= table.properties().items()
    with pytest.raises(ValueError, match="has no columns: z"):
        migrate_columns(legacy, ColumnChanges("old", deleted=["z"]))


def test_interrupted_backfill_resumes_with_pending_months(lake, dataset, monkeypatch):
    times = ["2025-01-31 23:59:59", "2025-02-01 00:00:00", "2025-02-30 00:00:00"]
    rows = [dict(order_time=time, order_amount=Decimal(1)) for time in times]
    orders = dataset("legacy_orders", *rows, dict(order_time="2025-03-01 00:00:00"))
    original_overwrite = Table.overwrite_partitions

    def interrupt_second_batch(table, df):
        if table.exists():
            raise KeyboardInterrupt
        original_overwrite(table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "overwrite_partitions", interrupt_second_batch)
        backfill_orders(orders, lake, "2025-01", "2025-02", months_per_batch=2)
    january_files = list_data_files(lake.table_folder("orders"))
    backfill_orders(orders, lake, "2025-01", "2025-02", months_per_batch=2)

    assert len(january_files) == 1 and january_files < list_data_files(
        lake.table_folder("orders")
    )
    assert_rows(
        get_backfill_status(lake).drop("measured_at"),
        [
            (None, 1, 1, 0, None, False),
            ("2025-01", 1, 1, 1, 1, True),
            ("2025-02", 1, 1, 1, 1, True),
        ],
    )
    assert_rows(lake.read("undated_orders").select("order_time"), [(times[2],)])


def test_readers_only_see_validated_releases(lake, frame):
    def try_publish(*rows):
        orders = frame("order_id int, order_amount int", *rows)
        return publishing.publish(lake, "orders", orders, RELEASE_TESTS)

    failed = try_publish((1, 1), (1, None), (None, 0), (None, 1))
    assert failed.violations == {"null_keys": 2, "repeated_keys": 1, "bad_amounts": 2}
    assert not failed.published and not lake.table("orders").exists()
    blue = try_publish((1, 1))
    green = try_publish((2, 2))
    assert green.published and not try_publish((3, -1)).published
    assert_rows(lake.read("orders"), [(2, 2)])
    publishing.switch_view(lake, "orders", blue.table)
    assert_rows(lake.read("orders"), [(1, 1)])


def test_original_types_are_preserved_when_cast_is_lossy(frame):
    old = frame("id int, v array<int>, w bigint", (1, [1], 1), (2, [2], 2**53 + 1))
    new = frame("id int, v string, w double", (1, "[1]", 1.0), (2, "[2]", 0.5))
    discrepancies = reconcile_by_key(old, new, ["id"], ["v", "w"]).discrepancies
    assert_rows(
        discrepancies, [(2, BOTH, [2], "[2]", True, 2**53 + 1, 0.5, False, True)]
    )


def test_reconcile_pairs_logs_outcomes_and_isolates_failures(lake, frame):
    for name, value in (("a", 1), ("b", 2)):
        lake.save(name, frame("id int, v int", (1, value)))
    a, b, missing = map(lake.qualified, ("a", "b", "missing"))
    pairs = [
        CatalogPair("no table", missing, a, ["id"], ["v"]),
        CatalogPair("no key", a, b, ["key"], ["v"]),
        CatalogPair("same", a, a, ["id"], []),
        CatalogPair("changed", a, b, ["id"], ["v"]),
    ]
    log = reconcile_pairs(pairs, lake)
    assert_rows(
        log.select("outcome", col("reason").rlike("missing|key"), "rows_in_both_by_pk"),
        [("error", True, None)] * 2 + [("match", None, 1), ("mismatch", None, 1)],
    )
    assert lake.read("discrepancies_changed").count() == 1
    assert (
        reconcile_pairs(pairs[:1], lake).count(),
        lake.read("pair_log").count(),
    ) == (1, 5)
