"""Load raw spreadsheet responses from a landing directory into one table per worksheet name."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode_outer,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from lakewright.execution import create_local_dataframe, materialize, run_concurrently
from lakewright.lake import Lake
from lakewright.operators import sheets
from lakewright.operators.keyed import latest_per_key, union_all
from lakewright.operators.sheets import FETCH_ORDER, WORKSHEET_KEY
from lakewright.sources.files import read_files
from lakewright.sources.naming import (
    folder_name,
    safe_name,
    source_column,
    source_columns,
)
from lakewright.sources.tables import sql_name

RESPONSE_SCHEMA = """spreadsheet_id string, worksheet string, fetched_at timestamp, fetch_id bigint,
    values array<array<string>>, unparsed string"""
ROW_KEY = ("spreadsheet_id", "row_no")
_WORKSHEETS_SCHEMA = "worksheet string, table_name string, row_count bigint"


def load_worksheets(landing_dir: str, lake: Lake) -> DataFrame:
    """Load JSON Lines responses into worksheet tables and register them in ``worksheets``.

    Each table has a string column for every header found in that worksheet across spreadsheets.
    A rerun overwrites the tables and truncates those whose worksheet no longer has data rows.
    Malformed or empty responses are recorded in ``skipped_responses``.
    """
    options = {"recursiveFileLookup": True, "columnNameOfCorruptRecord": "unparsed"}
    responses = read_files(lake.spark, landing_dir, RESPONSE_SCHEMA, "json", **options)
    responses = responses.select("*", "_metadata.file_path").withColumnRenamed(
        "values", "cell_values"
    )
    responses = materialize(responses)
    is_valid = expr(
        "unparsed is null and spreadsheet_id is not null and worksheet is not null"
    )
    latest = latest_per_key(responses.filter(is_valid), WORKSHEET_KEY, FETCH_ORDER)
    skipped = responses.filter(~is_valid).unionByName(
        latest.filter(~sheets.has_data_rows())
    )
    reason = when(is_valid, "no_data").otherwise("unreadable").alias("reason")
    lake.save("skipped_responses", skipped.select("file_path", *WORKSHEET_KEY, reason))

    # Partition by worksheet so that each table's load scans only its own partition.
    partition_column = folder_name(col("worksheet")).alias("sheet")
    grids = latest.filter(sheets.has_data_rows()).select(
        *WORKSHEET_KEY, "cell_values", partition_column
    )
    grids = lake.save("landed_grids", grids, partition_by=["sheet"])
    worksheet_headers = (
        grids.select(
            "sheet",
            "worksheet",
            explode_outer(sheets.get_field_names()).alias("header"),
        )
        .groupBy("sheet", "worksheet")
        .agg(sort_array(collect_set("header")))
    )
    tasks = (
        partial(
            _write_worksheet,
            lake,
            grids.filter(col("sheet") == partition_value),
            worksheet,
            headers,
        )
        for partition_value, worksheet, headers in worksheet_headers.collect()
    )
    manifest = create_local_dataframe(
        lake.spark, run_concurrently(lake.spark, *tasks), _WORKSHEETS_SCHEMA
    )
    if lake.table("worksheets").exists():
        for stale_entry in (
            lake.read("worksheets").join(manifest, "worksheet", "left_anti").collect()
        ):
            lake.save(
                stale_entry.table_name, lake.read(stale_entry.table_name).limit(0)
            )
    return lake.save("worksheets", manifest)


def read_worksheets(lake: Lake) -> DataFrame:
    """Union all worksheet tables, returning each row's headers and values as arrays."""
    schema = """worksheet string, spreadsheet_id string, row_no int,
        column_names array<string>, column_values array<string>"""
    dfs = [create_local_dataframe(lake.spark, [], schema)]
    for worksheet, table_name, _ in lake.read("worksheets").collect():
        df = lake.read(table_name)
        columns = source_columns(df)
        names = lit(list(columns)).alias("column_names")
        values = array(*(sql_name(field.name) for field in columns.values())).alias(
            "column_values"
        )
        dfs.append(
            df.select(lit(worksheet).alias("worksheet"), *ROW_KEY, names, values)
        )
    return union_all(dfs)


def _write_worksheet(
    lake: Lake, grids: DataFrame, worksheet: str, headers: list[str]
) -> tuple:
    """Write a worksheet's table and validate its row count against the source grids."""
    table_name = f"worksheet_{safe_name(worksheet)}"
    columns = (
        source_column(col("record")[lit(header)], header, ROW_KEY) for header in headers
    )
    row_count = lake.save(
        table_name, sheets.build_sheet_records(grids, {}).select(*ROW_KEY, *columns)
    ).count()
    (expected_count,) = grids.agg(F.sum(size("cell_values") - 1)).first()
    if row_count != expected_count:
        raise RuntimeError(
            f"{table_name} holds {row_count} rows, but its grids have {expected_count}."
        )
    return worksheet, table_name, row_count
