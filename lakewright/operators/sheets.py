"""Convert fetched spreadsheet grids into records.

A fetch stores its grid in ``cell_values``: a ragged list of rows, starting with the header row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    map_concat,
    map_from_arrays,
    posexplode,
    regexp_replace,
    reverse,
    size,
    to_date,
    transform,
    translate,
)

from lakewright.functions.packing import DEFAULT_SEPARATOR, pack, unpack
from lakewright.operators.keyed import latest_per_key

WORKSHEET_KEY = ("spreadsheet_id", "worksheet")
FETCH_ORDER = ("fetched_at", "fetch_id")
EXPORT_DATE = "date_of_file_transfer"

_TRIM_PATTERN = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def get_latest_daily_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per worksheet and UTC day, with its export date and file name."""
    with_export_columns = fetches.withColumns(
        {
            "file_name": concat("worksheet", lit(".jsonl")),
            EXPORT_DATE: to_date("fetched_at"),
        }
    )
    return latest_per_key(
        with_export_columns, [*WORKSHEET_KEY, EXPORT_DATE], FETCH_ORDER
    )


def has_data_rows() -> Column:
    """Check whether a fetch's grid has any rows below the header."""
    return coalesce(array_size("cell_values"), lit(0)) > 1


def build_ingestion_metadata() -> dict[str, Column]:
    """Build the lineage fields for records exported from :func:`get_latest_daily_fetches`."""
    return {
        "worksheet": col("worksheet"),
        "range": col("cell_range"),
        "file_name": col("file_name"),
        EXPORT_DATE: col(EXPORT_DATE).cast("string"),
    }


def field_name(header: Column) -> Column:
    """Normalize a header cell to a field name: trim, replace spaces with underscores, lowercase."""
    trimmed = regexp_replace(coalesce(header, lit("")), _TRIM_PATTERN, "")
    return lower(translate(trimmed, " ", "_"))


def _get_header() -> Column:
    return coalesce(get("cell_values", 0), array())


def get_field_names() -> Column:
    """Return the normalized field names from a fetch's header row, in column order."""
    return transform(_get_header(), field_name)


def explode_data_rows(fetches: DataFrame) -> DataFrame:
    """Explode grids into data rows with a 1-based ``row_no`` and ``cells``, skipping the header."""
    rows = fetches.select("*", posexplode("cell_values").alias("row_no", "cells"))
    return (
        rows.filter(col("row_no") > 0)
        .withColumn("cells", coalesce("cells", array()))
        .drop("cell_values")
    )


def to_string_map(fields: Mapping[str, Column]) -> Column:
    """Build a map column from field names to string values."""
    return map_from_arrays(lit(list(fields)), array(*fields.values()))


def build_sheet_records(
    fetches: DataFrame, extra_fields: Mapping[str, Column]
) -> DataFrame:
    """Return each data row with a ``record`` that maps field names to cell values.

    Short rows are padded with nulls and long rows are truncated. Duplicate headers resolve to the
    last occurrence, and ``extra_fields`` override headers of the same name.
    """
    names = col("_names")
    # Resolve headers once per grid, before exploding its rows.
    last_indices = transform(
        array_except(names, lit(list(extra_fields))),
        lambda name: size(names) - array_position(reverse(names), name).cast("int"),
    )
    with_names = fetches.withColumn("_names", get_field_names())
    rows = explode_data_rows(with_names.withColumn("_places", last_indices))
    fields = map_from_arrays(
        transform("_places", lambda index: names[index]),
        transform("_places", lambda index: get("cells", index)),
    )
    records = rows.withColumn("record", map_concat(fields, to_string_map(extra_fields)))
    return records.drop("_names", "_places", "cells")


def pack_rows(fetches: DataFrame, separator: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Pack each data row's cells into a delimited ``payload``, padded to the header's length."""
    rows = explode_data_rows(fetches.withColumn("_width", size(_get_header())))
    padding = array_repeat(lit(""), col("_width") - size("cells"))
    payload = pack(concat("cells", padding), separator)
    return rows.withColumn("payload", payload).drop("_width", "cells")


def unpack_columns(
    df: DataFrame,
    payload: Column,
    names: Sequence[str],
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """Unpack a payload's leading values into the named columns, and add its ``piece_count``."""
    unpacked = df.withColumn("_pieces", coalesce(unpack(payload, separator), array()))
    columns = {name: get("_pieces", index) for index, name in enumerate(names)}
    return unpacked.withColumns({**columns, "piece_count": size("_pieces")}).drop(
        "_pieces"
    )
