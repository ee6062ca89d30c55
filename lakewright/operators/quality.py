"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lakewright.functions.logic import all_of, any_of
from lakewright.functions.money import TOTAL_TYPE
from lakewright.operators.keyed import anti_join


class Rule(NamedTuple):
    """An assertion on a group of rows, defined by an aggregate and a failure predicate."""

    name: str
    observed: Column
    fails: Callable[[Column], Column]


def build_no_violations_rule(name: str, is_violation: Column) -> Rule:
    """Build a rule that counts the rows matching ``is_violation`` and fails if there are any."""
    return Rule(name, count_if(is_violation), lambda count: count > 0)


def find_missing_values(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, named in ``column_name``."""
    null_columns = array_compact(
        array(*(when(col(name).isNull(), name) for name in required))
    )
    incomplete_rows = df.filter(any_of(col(name).isNull() for name in required))
    return incomplete_rows.withColumn("column_name", explode(null_columns))


def count_nulls(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return one row per required column with its null count."""
    null_counts = df.agg(
        *(count_if(col(name).isNull()).alias(name) for name in required)
    )
    return null_counts.unpivot([], list(required), "column_name", "null_rows")


def repeated_keys(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicate keys.

    Per key, ``row_count`` counts rows and ``version_count`` distinct ``value_columns`` combinations.
    """
    versions = df.groupBy(*keys, *value_columns).agg(F.count("*").alias("_copies"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return the rows where ``column`` is neither null nor in ``accepted_values``."""
    return df.filter(col(column).isNotNull() & ~col(column).isin(list(accepted_values)))


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent."""
    rows_with_key = child_df.filter(all_of(col(key).isNotNull() for key in keys))
    return anti_join(rows_with_key, parent_df, keys)


def find_failed_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and failed rule. All rules are evaluated in a single pass."""
    outcomes = [
        struct(
            lit(rule.name).alias("rule_name"),
            rule.observed.cast(TOTAL_TYPE).alias("observed"),
            rule.fails(rule.observed).alias("failed"),
        )
        for rule in rules
    ]
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("row_count"), array(*outcomes).alias("outcomes"))
        .select(*by, "row_count", inline("outcomes"))
        .filter("failed")
        .select(*by, "rule_name", "row_count", "observed")
    )
