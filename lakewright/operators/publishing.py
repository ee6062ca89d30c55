"""Blue/green publishing: readers query a view that switches to a release only if its tests pass."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakewright.execution import run_concurrently
from lakewright.lake import Lake

DataTest = Callable[[DataFrame], DataFrame]


class Release(NamedTuple):
    """The result of a publish attempt, including the violation count for each test."""

    table: str
    row_count: int
    violations: dict[str, int]
    published: bool


def publish(
    lake: Lake, view_name: str, rows: DataFrame, tests: Mapping[str, DataTest]
) -> Release:
    """Write ``rows`` to a new release table and point the view at it if all tests pass.

    A failed or interrupted attempt leaves the view unchanged. Previous releases are retained for
    active readers and for rollback with :func:`switch_view`.
    """
    table = f"{view_name}__release_{uuid.uuid4().hex[:12]}"
    staged_df = lake.save(table, rows)
    row_count, *violation_counts = run_concurrently(
        lake.spark,
        staged_df.count,
        *(partial(_count_violations, test, staged_df) for test in tests.values()),
    )
    passed = not any(violation_counts)
    if passed:
        switch_view(lake, view_name, table)
    return Release(table, row_count, dict(zip(tests, violation_counts)), passed)


def switch_view(lake: Lake, view_name: str, table: str) -> None:
    """Point the public view at a release table in a single catalog update."""
    view = lake.qualified(view_name)
    # CREATE OR REPLACE would drop the view first, making it briefly unavailable to readers.
    command = "ALTER" if lake.spark.catalog.tableExists(view) else "CREATE"
    lake.spark.sql(f"{command} VIEW {view} AS SELECT * FROM {lake.qualified(table)}")


def _count_violations(test: DataTest, rows: DataFrame) -> int:
    return test(rows).count()
