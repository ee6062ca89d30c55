"""Reconcile a table with its migrated version, from cheap aggregate checks to row-level diffs."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    md5,
    sequence,
    struct,
    substring,
    try_divide,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from lakewright.execution import materialize
from lakewright.functions.logic import all_of
from lakewright.operators.keyed import join_per_key, union_all, anti_join
from lakewright.sources.tables import sql_name

# Existence status of a key, row or value across the two tables.
IN_BOTH = "MATCH_IN_BOTH"
ONLY_OLD = "ONLY_IN_OLD"
ONLY_NEW = "ONLY_IN_NEW"

METRIC_TYPE = "decimal(38,6)"

# Maximum number of copies generated per block when replicating a row.
_COPIES_PER_BLOCK = 65_536


class TablePair(NamedTuple):
    """Two tables and the columns whose aggregates should match."""

    old: DataFrame
    new: DataFrame
    columns: Sequence[str]


def _normalize_column_names(names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(name.rpartition(".")[2].lower() for name in names))


def _lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def _count_rows_by_side(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per table, as ``old_rows`` and ``new_rows``."""
    combined = union_all(
        [old.withColumn("_old", lit(True)), new.withColumn("_old", lit(False))]
    )
    return combined.groupBy(*map(sql_name, combined.drop("_old").columns)).agg(
        count_if("_old").alias("old_rows"), count_if(~col("_old")).alias("new_rows")
    )


class KeyedComparison:
    """A row-level comparison of two tables joined on key columns.

    Column names are case-insensitive and may be qualified. A missing key column is an error; a
    compared column missing from one side is treated as null there. Columns of incompatible types
    are compared as strings. Null keys never match, and duplicate keys produce a many-to-many join.
    """

    def __init__(
        self,
        old: DataFrame,
        new: DataFrame,
        keys: Sequence[str],
        compare: Sequence[str],
    ):
        self.keys = _normalize_column_names(keys)
        self.compare = _normalize_column_names(compare)
        old, new = _lowercase_columns(old), _lowercase_columns(new)
        if not self.keys:
            raise ValueError("At least one key column is needed.")
        for side, df in (("old", old), ("new", new)):
            if missing := [key for key in self.keys if key not in df.columns]:
                raise ValueError(
                    f"The {side} table lacks key columns: {', '.join(missing)}"
                )
        old, new = _add_missing_columns(
            old, self.compare, like=new
        ), _add_missing_columns(new, self.compare, like=old)
        self._types = {
            name: _resolve_common_type(old, new, name)
            for name in (*self.keys, *self.compare)
        }
        self._old, self._new = self._project("old", old), self._project("new", new)

    def discrepancies(self) -> DataFrame:
        """Return unmatched rows and mismatched row pairs, with each column's old and new values."""
        is_unmatched = col("existence_status") != IN_BOTH
        return self._pairs(self.disputed_variants()).filter(
            is_unmatched | col("any_data_mismatch")
        )

    def rows(self) -> DataFrame:
        """Return all joined row pairs and all unmatched rows."""
        return self._pairs(self._variants())

    def disputed_variants(self) -> DataFrame:
        """Return the distinct rows for keys that have multiple variants or exist on only one side.

        Each table is scanned once, and only these rows are passed on to the row-level join.
        """
        variants = self._variants()
        is_match = (F.count("*") == 1) & (F.min(least("old_rows", "new_rows")) > 0)
        mismatched_keys = (
            variants.groupBy("_key")
            .agg(is_match.alias("_agrees"))
            .filter("not _agrees")
        )
        return join_per_key(variants, mismatched_keys, ["_key"], "left_semi")

    def _pairs(self, variants: DataFrame) -> DataFrame:
        """Join the distinct old and new rows on the key and compare their values.

        Duplicate rows are joined once and replicated afterwards, so they add no cost unless they
        are reported. Matched and unmatched rows come from separate inner and anti joins because
        Spark can split skewed partitions in those, but not in a full outer join.
        """
        variants = materialize(variants)
        old = self._side("old", self._old, variants)
        new = self._side("new", self._new, variants)
        status_column = "existence_status"
        joined = union_all(
            [
                join_per_key(old, new, ["_key"]).withColumn(
                    status_column, lit(IN_BOTH)
                ),
                anti_join(old, new, ["_key"]).withColumn(status_column, lit(ONLY_OLD)),
                anti_join(new, old, ["_key"]).withColumn(status_column, lit(ONLY_NEW)),
            ]
        )
        repeat_count = coalesce("old_rows", lit(1)) * coalesce("new_rows", lit(1))
        max_row_count = (
            variants.agg(F.max(greatest("old_rows", "new_rows"))).first()[0] or 0
        )
        joined = repeat_rows(
            joined, repeat_count, share_out=max_row_count**2 > _COPIES_PER_BLOCK
        )
        joined = joined.select("_key", status_column, "_old.*", "_new.*")

        matches = {
            name: self._comparable("old", name).eqNullSafe(
                self._comparable("new", name)
            )
            for name in self.compare
        }
        detail_columns = [
            column
            for name, is_match in matches.items()
            for column in (
                f"old_{name}",
                f"new_{name}",
                is_match.alias(f"{name}_match_status"),
            )
        ]
        has_mismatch = (col(status_column) == IN_BOTH) & ~all_of(matches.values())
        keys = [col("_key")[key].alias(key) for key in self.keys]
        return joined.select(
            *keys,
            status_column,
            *detail_columns,
            has_mismatch.alias("any_data_mismatch"),
        )

    def summary(self) -> DataFrame:
        """Return one row of six counts, multiplying per-key counts to avoid materializing pairs."""

        def get_row_values(side: str) -> list[Column]:
            return [
                self._comparable(side, name).alias(f"_{name}") for name in self.compare
            ]

        is_unmatched = col("pairs") == 0
        counts = {
            "total_rows_old_table": col("old_rows"),
            "total_rows_new_table": col("new_rows"),
            "rows_in_both_by_pk": col("pairs"),
            "rows_only_in_old_table": when(is_unmatched, col("old_rows")),
            "rows_only_in_new_table": when(is_unmatched, col("new_rows")),
            "rows_in_both_with_data_mismatches": col("mismatches"),
        }
        return self._tally(get_row_values).agg(
            *(
                coalesce(F.sum(count), lit(0)).alias(name)
                for name, count in counts.items()
            )
        )

    def mismatches_by_column(self) -> DataFrame:
        """Return the pair count, mismatch count and mismatch rate for each compared column."""

        def unpivot_values(side: str) -> list[Column]:
            string_values = [
                self._comparable(side, name).cast("string") for name in self.compare
            ]
            values_by_column = map_from_arrays(lit(self.compare), array(*string_values))
            return [explode(values_by_column).alias("column_name", "_text")]

        per_column = self._tally(unpivot_values, by=["column_name"]).groupBy(
            "column_name"
        )
        return per_column.agg(
            F.sum("pairs").alias("pairs"),
            F.sum("mismatches").alias("mismatches"),
            try_divide(F.sum("mismatches"), F.sum("pairs")).alias("mismatch_share"),
        )

    def _tally(
        self, get_values: Callable[[str], list[Column]], by: Sequence[str] = ()
    ) -> DataFrame:
        """Count each side's rows, their ``pairs`` and ``mismatches`` in the given values, per key."""
        old_count = col("old_rows")
        new_count = col("new_rows")
        pair_count = when(
            self._has_key(), F.sum(old_count) * F.sum(new_count)
        ).otherwise(0)
        equal_pair_count = when(
            self._has_key(), F.sum(old_count * new_count)
        ).otherwise(0)
        variants = _count_rows_by_side(
            self._old.select(*self.keys, *get_values("old")),
            self._new.select(*self.keys, *get_values("new")),
        )
        return variants.groupBy(*self.keys, *by).agg(
            F.sum(old_count).alias("old_rows"),
            F.sum(new_count).alias("new_rows"),
            pair_count.alias("pairs"),
            (pair_count - equal_pair_count).alias("mismatches"),
        )

    def _project(self, side: str, df: DataFrame) -> DataFrame:
        keys = [col(key).cast(self._types[key]) for key in self.keys]
        return df.select(
            *keys, *(col(name).alias(f"{side}_{name}") for name in self.compare)
        )

    def _variants(self) -> DataFrame:
        """Return distinct rows with per-side counts. Null keys are tagged so they never match."""

        def select_key_and_values(side: str, df: DataFrame) -> DataFrame:
            join_key = struct(
                *self.keys, when(~self._has_key(), side).alias("_unpairable")
            )
            values = [
                self._comparable(side, name).alias(f"_value_{name}")
                for name in self.compare
            ]
            original_values = [
                col(f"{side}_{name}").alias(f"_{side}_{name}")
                for name in self.compare
                if not _is_lossless_cast(
                    df.schema[f"{side}_{name}"].dataType, self._types[name]
                )
            ]
            return df.select(join_key.alias("_key"), *values, *original_values)

        return _count_rows_by_side(
            select_key_and_values("old", self._old),
            select_key_and_values("new", self._new),
        )

    def _side(self, side: str, df: DataFrame, variants: DataFrame) -> DataFrame:
        """Return the variants present on one side, with values in that side's original types."""

        def restore_value(name: str) -> Column:
            if f"_{side}_{name}" in variants.columns:
                return col(f"_{side}_{name}")
            return col(f"_value_{name}").try_cast(df.schema[f"{side}_{name}"].dataType)

        values = struct(
            *(restore_value(name).alias(f"{side}_{name}") for name in self.compare)
        )
        side_variants = variants.filter(col(f"{side}_rows") > 0)
        return side_variants.select("_key", f"{side}_rows", values.alias(f"_{side}"))

    def _comparable(self, side: str, name: str) -> Column:
        return col(f"{side}_{name}").cast(self._types[name])

    def _has_key(self) -> Column:
        return all_of(col(key).isNotNull() for key in self.keys)


def _add_missing_columns(
    df: DataFrame, columns: Sequence[str], like: DataFrame
) -> DataFrame:
    """Add missing columns as nulls, using their types in ``like`` and defaulting to string."""
    dtypes = dict.fromkeys(columns, "string") | dict(like.dtypes)
    missing = [name for name in columns if name not in df.columns]
    return df.withColumns({name: lit(None).cast(dtypes[name]) for name in missing})


def _resolve_common_type(old: DataFrame, new: DataFrame, column: str) -> DataType:
    """Return a column's comparison type: the shared type, the wider numeric type, or string."""
    old_type = old.schema[column].dataType
    new_type = new.schema[column].dataType
    if old_type == new_type:
        return old_type
    if isinstance(old_type, NumericType) and isinstance(new_type, NumericType):
        return old.select(column).union(new.select(column)).schema[0].dataType
    return StringType()


def _is_lossless_cast(source_type: DataType, common_type: DataType) -> bool:
    """Return whether a value cast to the common type can be cast back unchanged."""
    is_lossless = isinstance(source_type, AtomicType) and isinstance(
        common_type, StringType | IntegralType
    )
    return source_type == common_type or is_lossless


def repeat_rows(
    df: DataFrame,
    repeat_count: Column,
    block: int = _COPIES_PER_BLOCK,
    share_out: bool = True,
) -> DataFrame:
    """Repeat each row ``repeat_count`` times, in blocks optionally repartitioned across all cores."""
    blocks = df.withColumn(
        "_left", explode(sequence(repeat_count, lit(1), lit(-block)))
    )
    if share_out:
        blocks = blocks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    copies = array_repeat(lit(True), least("_left", lit(block)).cast("int"))
    return blocks.withColumn("_copy", explode(copies)).drop("_left", "_copy")


def sample_keys(df: DataFrame, keys: Sequence[str], fraction: float) -> DataFrame:
    """Return all rows for a deterministic sample of the non-null keys, at a granularity of 1/256.

    Sampling depends only on the MD5 hash of the key string, so any system that holds one side
    of a comparison can reproduce the same sample.
    """
    key_string = concat_ws(":", *(col(key).cast("string") for key in keys))
    first_byte = conv(substring(md5(key_string), 1, 2), 16, 10).cast("int")
    has_key = all_of(col(key).isNotNull() for key in keys)
    return df.filter(has_key & (first_byte < fraction * 256))


def compare_rows(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows that occur more often in one table, with ``side`` and ``surplus``."""
    count_diff = col("old_rows") - col("new_rows")
    return (
        _count_rows_by_side(old.select(*columns), new.select(*columns))
        .filter(count_diff != 0)
        .select(
            *columns,
            when(count_diff > 0, ONLY_OLD).otherwise(ONLY_NEW).alias("side"),
            F.abs(count_diff).alias("surplus"),
        )
    )


def compare_domains(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct value of the categorical columns, with its row count in each table."""

    def unpivot_values(df: DataFrame) -> DataFrame:
        string_values = df.select(
            *(col(name).cast("string").alias(name) for name in columns)
        )
        return string_values.unpivot([], list(columns), "column_name", "column_value")

    presence = (
        when(col("new_rows") == 0, ONLY_OLD)
        .when(col("old_rows") == 0, ONLY_NEW)
        .otherwise(IN_BOTH)
    )
    return _count_rows_by_side(unpivot_values(old), unpivot_values(new)).withColumn(
        "presence", presence
    )


def _get_numeric_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }


def _compute_metrics(
    df: DataFrame, columns: Sequence[str], value_name: str
) -> DataFrame:
    metrics = {("*", "count"): F.count("*")}
    for name in columns:
        # Sum as decimals to avoid integer overflow and order-dependent floating-point results.
        data_type, value = df.schema[name].dataType, col(name)
        if isinstance(data_type, IntegralType):
            value = value.cast("decimal(20,0)")
        elif not isinstance(data_type, DecimalType):
            value = value.try_cast(METRIC_TYPE)
        metrics[name, "sum"] = F.sum(value)
        metrics[name, "min"] = F.min(value)
        metrics[name, "max"] = F.max(value)
        metrics[name, "avg"] = try_divide(
            F.sum(value).cast(METRIC_TYPE), F.count(value)
        )
    entries = [
        struct(
            lit(name).alias("column_name"),
            lit(metric).alias("metric"),
            value.cast(METRIC_TYPE).alias(value_name),
        )
        for (name, metric), value in metrics.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def compare_aggregates(pairs: Mapping[str, TablePair]) -> DataFrame:
    """Compare row counts and each column's sum, minimum, maximum and mean for each table pair.

    Columns that are not numeric on both sides are skipped. Each table is scanned once.
    """
    metric_dfs = []
    for pair_name, pair in pairs.items():
        old = _lowercase_columns(pair.old)
        new = _lowercase_columns(pair.new)
        numeric_columns = _get_numeric_columns(old) & _get_numeric_columns(new)
        columns = [
            name
            for name in _normalize_column_names(pair.columns)
            if name in numeric_columns
        ]
        for df, value_name in ((old, "old_value"), (new, "new_value")):
            metrics = _compute_metrics(df, columns, value_name)
            metric_dfs.append(metrics.withColumn("table_pair", lit(pair_name)))
    return (
        union_all(metric_dfs)
        .groupBy("table_pair", "column_name", "metric")
        .agg(
            F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
        )
        .withColumn("matches", col("old_value").eqNullSafe(col("new_value")))
    )
