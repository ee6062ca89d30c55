"""Shared test helpers."""

import math
import random
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakewright.execution import create_local_dataframe
from lakewright.sources.datasets import SCHEMAS, dataset_path


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each dataset in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    """Read a dataset's rows with PyArrow, bypassing Spark."""
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return value


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as hashable tuples, converting timestamps to UTC and arrays to tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def evaluate(
    spark: SparkSession, column_fn: Callable, data_type: str, values: list
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in to_tuples(df.select(column_fn(df.value)))]


def random_texts(
    alphabet: Sequence[str], count: int = 300, longest: int = 12
) -> list[str]:
    """Generate reproducible random strings from an alphabet of edge-case fragments."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(map(_normalize_value, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {[*actual_counts - expected_counts][:5]}, missing {[*expected_counts - actual_counts][:5]}"


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, abs_tol=1e-12) if both_floats else left == right
        )

    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        *(sorted(to_tuples(table), key=sort_key) for table in (actual, expected))
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the `part-*` data files in a directory."""
    return set(Path(directory.removeprefix("file:")).rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
