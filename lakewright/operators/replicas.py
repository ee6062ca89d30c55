"""Replicas of database tables whose schemas are inferred from their CDC records.

A replica has every column that a change record has ever declared. A column is 'int' if it has only
been declared 'int32', 'bigint' if only 'int32' or 'int64', and 'string' otherwise.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    from_json,
    get,
    inline,
    inline_outer,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    typeof,
    when,
)

from lakewright.functions.logic import let, evaluate_once
from lakewright.functions.strict_json import (
    DOCUMENT_COLUMN,
    Json,
    document,
    with_parsed_document,
)
from lakewright.operators import cdc
from lakewright.operators.incremental import KEY_BUCKET
from lakewright.sources.naming import source_column, source_columns
from lakewright.sources.tables import Table, sql_name

# Ordered from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "string")
CDC_METADATA_COLUMNS = ("id", "op", *cdc.LOG_ORDER)

# Captures everything up to the next number outside a JSON string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def add_cells(records: DataFrame) -> DataFrame:
    """Add ``cells``: each declared column's name, ``TYPE_WIDENING_ORDER`` index and string value.

    Strings are unchanged and numbers keep their original formatting. A value that is not valid for
    its declared integer type becomes null.
    """

    def parse_after_image(json: Column) -> Column:
        return from_json(
            json, "payload struct<after: map<string, string>>"
        ).payload.after

    def build_cell(column: Column, members: Column) -> Column:
        name = column.column_name
        declared_type = column.column_type
        value = Json(members[name])
        raw = F.col("record_value")
        quoted = regexp_replace(raw, _NEXT_NUMBER_PATTERN, '$1"$2"')
        text = (
            when(
                declared_type == "int32", value.integer().try_cast("int").cast("string")
            )
            .when(declared_type == "int64", value.integer().cast("string"))
            .when(value.is_null() | value.string().isNotNull(), value.string())
            .otherwise(
                parse_after_image(when(value.number().isNull(), raw).otherwise(quoted))[
                    name
                ]
            )
        )
        width = (
            when(declared_type == "int32", 0)
            .when(declared_type == "int64", 1)
            .otherwise(2)
        )
        return struct(
            name.alias("column_name"), width.alias("width"), text.alias("text")
        )

    declared = F.filter(
        cdc.declared_columns(), lambda column: column.column_name != "id"
    )
    members = document()["payload"]["after"].members()
    cells = let(
        members,
        lambda fields: transform(declared, lambda column: build_cell(column, fields)),
    )
    return (
        with_parsed_document(records, "record_value")
        .withColumn("cells", evaluate_once(cells))
        .drop(DOCUMENT_COLUMN)
    )


def get_widest_declared_types(changes: DataFrame) -> dict[str, dict[str, int]]:
    """Return the index of the widest type declared in ``cells``, by topic and column."""
    cells = changes.select("topic", inline_outer("cells"))
    widths = {}
    for topic, name, width in (
        cells.groupBy("topic", "column_name").max("width").collect()
    ):
        widths.setdefault(topic, {}).update({} if name is None else {name: width})
    return widths


def widen_schema(replica: Table, widths: Mapping[str, int]) -> dict[str, str]:
    """Rewrite stored columns that need a wider type, and return every column's target type."""
    stored_fields = source_columns(replica.read()) if replica.exists() else {}
    stored_widths = {
        name: TYPE_WIDENING_ORDER.index(field.dataType.simpleString())
        for name, field in stored_fields.items()
    }
    types = {
        name: TYPE_WIDENING_ORDER[max(stored_widths.get(name, 0), widths.get(name, 0))]
        for name in sorted({*stored_widths, *widths})
    }
    to_widen = {
        name: stored_fields[name].name
        for name in stored_fields
        if TYPE_WIDENING_ORDER[stored_widths[name]] != types[name]
    }
    if to_widen:
        df = replica.read()
        unchanged_columns = map(sql_name, df.drop(*to_widen.values()).columns)
        widened_columns = [
            _column(F.col(sql_name(stored_name)), name, types)
            for name, stored_name in to_widen.items()
        ]
        replica.rewrite(df.select(*unchanged_columns, *widened_columns))
    return types


def to_typed_rows(changes: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert changes with ``cells`` to typed replica rows, with null for missing columns."""

    def get_cell_text(name: str) -> Column:
        # A column may be declared twice, and its value must then fit both types.
        matching_cells = F.filter("cells", lambda cell: cell.column_name == name)
        return get(sort_array(matching_cells.text), 0)

    return changes.select(
        *CDC_METADATA_COLUMNS,
        *(_column(get_cell_text(name), name, types) for name in types),
    )


def unpivot_replica(df: DataFrame) -> DataFrame:
    """Unpivot a replica to one row per live record and source column, with values as strings."""
    columns = {
        name: F.col(sql_name(field.name)) for name, field in source_columns(df).items()
    }
    cells = [
        struct(lit(name), typeof(col), col.cast("string"))
        for name, col in columns.items()
    ]
    cell_schema = (
        "struct<column_name: string, column_type: string, column_value: string>"
    )
    cell_array = array(*(cell.cast(cell_schema) for cell in cells)).cast(
        f"array<{cell_schema}>"
    )
    return cdc.live_rows(df).select("id", "lsn", inline(cell_array))


def _column(value: Column, name: str, types: Mapping[str, str]) -> Column:
    return source_column(
        value.cast(types[name]), name, (*CDC_METADATA_COLUMNS, KEY_BUCKET)
    )
