"""Write to managed catalog tables.

File-based tables do not support ``MERGE`` or ``DELETE``, so updates overwrite whole partitions.
All operations use Spark's table commands; files are never moved or deleted by path. A table must
have a single writer at a time, and readers may see changes applied one partition at a time.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, replace, str_to_map, url_decode
from pyspark.sql.types import StructType

# A partition is identified by its partition column values, as strings or None.
Partition = tuple[str | None, ...]

# Optional column that assigns each row to a write task, and therefore to an output file.
FILE_NO = "_file_no"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONING_PROPERTY = "lakewright.partitioning"
_REWRITE_PROPERTY = "lakewright.rewrite"


def sql_name(name: str) -> str:
    """Quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or ``NULL`` for None."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def align_columns(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Select ``target_columns`` in order, dropping extra columns and raising on missing ones."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in target_columns if name.lower() not in available]
    if missing:
        raise ValueError(f"The rows lack target columns: {', '.join(missing)}")
    return df.select(*map(sql_name, target_columns))


def _string_array_sql(expressions: Iterable[str]) -> str:
    return "array(" + ", ".join(f"CAST({expr} AS STRING)" for expr in expressions) + ")"


def _format_sql_pairs(pairs: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_literal(key)} = {sql_literal(value)}" for key, value in pairs.items()
    )


@dataclass(frozen=True)
class Table:
    """Handle for writing to a managed table, which is created on first write.

    ``sort_by`` sorts rows within each file. With ``rebalance``, partitioned writes coalesce small
    partitions into one file each and split large ones across tasks. ``fixed`` holds immutable
    table properties, which are set at creation and must match for every writer.
    """

    spark: SparkSession
    name: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = True
    fixed: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_format_sql_pairs(properties)})"
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if self._is_established():
            return
        options = {**self.options, "partitionOverwriteMode": "dynamic"}
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) "
            f"USING {self.file_format} OPTIONS ({_format_sql_pairs(options)}) "
            f"TBLPROPERTIES ({_format_sql_pairs({_PARTITIONING_PROPERTY: self._partitioning, **self.fixed})}) "
            + (f"PARTITIONED BY {self._partitioning}" if self.partition_by else "")
        )

    def add_columns(self, schema: StructType) -> None:
        """Add columns without rewriting data files. The new columns are null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({schema.toNullable().toDDL()})"
        )

    def partition_rows(self) -> DataFrame:
        """Return one row of typed partition values for each partition in the catalog."""
        schema = self.spark.table(self.name).schema
        escaped = replace("partition", lit("+"), lit("%2B"))
        values = str_to_map(escaped, lit("/"), lit("="))
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            *(
                nullif(url_decode(values[name]), lit(_NULL_PARTITION))
                .cast(schema[name].dataType)
                .alias(name)
                for name in self.partition_by
            )
        )

    def partitions(self, predicate: Column | None = None) -> set[Partition]:
        """List partitions, optionally filtered on partition columns, without scanning data."""
        partitions_df = (
            self.partition_rows()
            if predicate is None
            else self.partition_rows().filter(predicate)
        )
        return {
            tuple(key)
            for (key,) in partitions_df.select(self.partition_key()).collect()
        }

    def partition_key(self) -> Column:
        """Return an expression for a row's partition values as an array of strings."""
        return F.expr(_string_array_sql(map(sql_name, self.partition_by)))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to. The table must exist."""
        schema = self.spark.table(self.name).schema
        partition_cols = [
            col(name).cast(schema[name].dataType) for name in self.partition_by
        ]
        keys = (
            df.select(*partition_cols).distinct().select(self.partition_key()).collect()
        )
        # Spark writes empty strings to the null partition.
        return {
            tuple(None if value in ("", _NULL_PARTITION) else value for value in key)
            for (key,) in keys
        }

    def read_partitions(self, partitions: set[Partition]) -> DataFrame:
        """Read the given partitions. Partition pruning avoids listing the other directories."""
        key = _string_array_sql(map(sql_name, self.partition_by))
        in_list = ", ".join(
            _string_array_sql(map(sql_literal, values)) for values in partitions
        )
        return self.read().filter(f"{key} IN ({in_list})" if in_list else "false")

    def drop_partitions(self, partitions: set[Partition]) -> None:
        """Drop the given partitions and purge their data files."""
        specs = [
            ", ".join(
                f"{sql_name(name)} = {sql_literal(value)}"
                for name, value in zip(self.partition_by, partition)
            )
            for partition in partitions
        ]
        if specs and self._is_established():
            clauses = ", ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses} PURGE")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, matching columns by name."""
        self._insert(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the data and schema. Existing rows are kept until all new rows are staged."""
        if self._is_established():
            self.rewrite(df)
        else:
            self.append(df)

    def overwrite_partitions(self, df: DataFrame, scope: Column | None = None) -> None:
        """Dynamically overwrite the partitions present in ``df`` once all new files are written.

        Existing partitions that match ``scope`` but receive no rows are dropped.
        """
        in_scope = (
            self.partitions(scope) if scope is not None and self.exists() else set()
        )
        stale_partitions = in_scope - self.partitions_of(df) if in_scope else set()
        self._insert(df, overwrite=True)
        self.drop_partitions(stale_partitions)

    def rewrite(
        self,
        df: DataFrame,
        partitions: set[Partition] | None = None,
        files: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with data derived from this table.

        ``df`` is written to a staging table first, because it cannot be recomputed once part of
        its input is overwritten. If interrupted, :meth:`recover` resumes from the staging table.
        If ``files`` is set, ``df`` must have a ``FILE_NO`` column with values below that number.
        """
        if _REWRITE_PROPERTY in self._staged_properties():
            raise RuntimeError(
                f"{self.name} has an unfinished rewrite; call recover() first."
            )
        if partitions is not None and not partitions:
            return
        plan = {
            "partitions": None if partitions is None else list(partitions),
            "files": files,
        }
        self._staged._drop()
        self._staged.append(df)
        self._staged.set_properties({_REWRITE_PROPERTY: json.dumps(plan)})
        self._apply_staged(**plan)

    def recover(self) -> None:
        """Complete a rewrite that was interrupted after its data was staged."""
        plan = self._staged_properties().get(_REWRITE_PROPERTY)
        if plan is not None:
            self._apply_staged(**json.loads(plan))

    @property
    def _staged(self) -> "Table":
        return Table(self.spark, f"{self.name}__staged")

    def _staged_properties(self) -> dict[str, str]:
        return self._staged.properties() if self._staged.exists() else {}

    def _apply_staged(
        self, partitions: Sequence[Partition] | None, files: int | None
    ) -> None:
        staged_df = self._staged.read()
        if partitions is None and self.partition_by and self._has_columns_of(staged_df):
            partitions = list(self.partitions())
        elif partitions is None:
            self._drop()
        self._insert(staged_df, overwrite=True, files=files)
        if partitions and self.partition_by:
            self.drop_partitions(
                set(map(tuple, partitions)) - self.partitions_of(staged_df)
            )
        self._staged._drop()

    def _has_columns_of(self, df: DataFrame) -> bool:
        return self.exists() and sorted(self.read().dtypes) == sorted(df.dtypes)

    @property
    def _partitioning(self) -> str:
        return f"({', '.join(map(sql_name, self.partition_by))})"

    def _is_established(self) -> bool:
        """Return whether the table exists, raising if its partitioning or fixed properties differ.

        This prevents modifying a table that was created externally or has a different layout.
        """
        if not self.exists():
            return False
        properties = self.properties()
        if properties.get(_PARTITIONING_PROPERTY) != self._partitioning:
            raise ValueError(
                f"{self.name} is no lake table partitioned by {self._partitioning}."
            )
        for key, value in self.fixed.items():
            if properties.get(key) != value:
                raise ValueError(
                    f"{self.name} has {key} = {properties.get(key)}, not {value}."
                )
        return True

    def _drop(self) -> None:
        if self._is_established():
            self.spark.sql(f"DROP TABLE {self.name} PURGE")

    def _insert(self, df: DataFrame, overwrite: bool, files: int | None = None) -> None:
        if files:
            df = df.repartitionById(files, FILE_NO).drop(FILE_NO)
        elif self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        self.create(df.schema)
        df = align_columns(df, self.spark.table(self.name).columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.insertInto(self.name, overwrite=overwrite)
