"""Spreadsheet ingestion: raw responses, daily JSON Lines exports, and typed tables over them."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, get, lit, to_date, to_json

from lakewright.execution import materialize, run_concurrently, ensure_parallelism
from lakewright.functions.money import AMOUNT_TYPE
from lakewright.functions.packing import DEFAULT_SEPARATOR
from lakewright.lake import Lake
from lakewright.operators import sheets
from lakewright.operators.incremental import (
    open_bucketed_table,
    upsert_latest,
    bucket_count_estimator,
    with_key_bucket,
)
from lakewright.operators.sheets import EXPORT_DATE, FETCH_ORDER, WORKSHEET_KEY
from lakewright.sources.datasets import read_dataset
from lakewright.sources.files import JSON_OPTIONS, read_typed_json
from lakewright.sources.naming import folder_name

SOURCE_FIELDS = {"source": "google_sheets"}
FETCHES_PER_BUCKET = 50_000

BUDGET_COLUMNS = {
    "cost_center": "string",
    "due_date": "date",
    "amount": AMOUNT_TYPE,
    "approved": "boolean",
    EXPORT_DATE: "date",
}


def land_responses(
    fetches: DataFrame, lake: Lake, num_buckets: int | None = None
) -> None:
    """Upsert each worksheet's latest response into ``raw_sheet_responses`` as one JSON object."""
    responses_df = fetches.select(
        *WORKSHEET_KEY,
        *FETCH_ORDER,
        concat_ws("!", "worksheet", "cell_range").alias("range"),
        col("major_dimension").alias("majorDimension"),
        col("cell_values").alias("values"),
    )
    landing_table = open_bucketed_table(
        lake,
        "raw_sheet_responses",
        num_buckets or bucket_count_estimator(fetches, FETCHES_PER_BUCKET),
        file_format="json",
        options=JSON_OPTIONS,
    )
    bucketed_df = with_key_bucket(responses_df, WORKSHEET_KEY, landing_table)
    upsert_latest(landing_table, bucketed_df, WORKSHEET_KEY, FETCH_ORDER)


def export_sheets(
    fetches: DataFrame,
    lake: Lake,
    first_day: date | None = None,
    last_day: date | None = None,
    extras: Mapping[str, str] = SOURCE_FIELDS,
) -> DataFrame:
    """Write one JSON object per sheet row to ``sheet_exports``, and return those rows.

    Exports ``first_day`` alone, the range ``first_day`` through ``last_day``, or every fetch date
    if neither is given. Only the partitions for those dates are overwritten. ``extras`` are
    constant fields added to every object.
    """
    date_filter = _build_export_date_filter(fetches, first_day, last_day)
    daily_df = materialize(
        ensure_parallelism(sheets.get_latest_daily_fetches(fetches).filter(date_filter))
    )
    metadata_fields = {
        **sheets.build_ingestion_metadata(),
        **{name: lit(value) for name, value in extras.items()},
    }
    rows_df = sheets.build_sheet_records(daily_df, metadata_fields)
    _write_export(lake, "sheet_exports", daily_df, rows_df, col("record"), date_filter)
    return rows_df


def export_packed_sheets(
    fetches: DataFrame,
    lake: Lake,
    first_day: date | None = None,
    last_day: date | None = None,
    separator: str = DEFAULT_SEPARATOR,
    payload_field: str = "payload",
) -> DataFrame:
    """Export like :func:`export_sheets`, but pack each row's cells into a single field.

    Writes to ``packed_sheet_exports``. Packing keeps the output schema stable when the sheet's
    columns change.
    """
    date_filter = _build_export_date_filter(fetches, first_day, last_day)
    daily_df = materialize(
        ensure_parallelism(sheets.get_latest_daily_fetches(fetches).filter(date_filter))
    )
    rows_df = sheets.pack_rows(daily_df, separator)
    record = sheets.to_string_map(
        {payload_field: col("payload"), **sheets.build_ingestion_metadata()}
    )
    _write_export(lake, "packed_sheet_exports", daily_df, rows_df, record, date_filter)
    return rows_df


def _build_export_date_filter(
    fetches: DataFrame, first_day: date | None, last_day: date | None
) -> Column:
    if first_day is not None:
        return col(EXPORT_DATE).between(first_day, last_day or first_day)
    if last_day is not None:
        raise ValueError("A range of days needs its first day.")
    fetch_dates = fetches.select(to_date("fetched_at")).distinct().collect()
    return col(EXPORT_DATE).isin([day for (day,) in fetch_dates])


def _write_export(
    lake: Lake,
    name: str,
    daily_df: DataFrame,
    rows_df: DataFrame,
    record: Column,
    date_filter: Column,
) -> None:
    """Write the records as JSON Lines and log worksheets with no data rows to ``<name>_skipped``."""
    export_table = lake.table(
        name, partition_by=[EXPORT_DATE, "sheet"], file_format="text"
    )
    sheet_partition = folder_name(col("worksheet")).alias("sheet")
    json_lines_df = rows_df.select(
        to_json(record).alias("value"), EXPORT_DATE, sheet_partition
    )
    skipped_table = lake.table(f"{name}_skipped", partition_by=[EXPORT_DATE])
    empty_sheets_df = daily_df.filter(~sheets.has_data_rows()).select(
        "fetch_id", *WORKSHEET_KEY, EXPORT_DATE
    )
    run_concurrently(
        lake.spark,
        partial(export_table.overwrite_partitions, json_lines_df, date_filter),
        partial(skipped_table.overwrite_partitions, empty_sheets_df, date_filter),
    )


def sheet_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each worksheet's latest response as raw JSON and read it back as a table."""
    lake = Lake.scratch(spark, "sheet_landing")
    land_responses(read_dataset(spark, data_dir, "sheet_values"), lake)
    return lake.read("raw_sheet_responses").select(
        *WORKSHEET_KEY,
        col("range").alias("sheet_range"),
        col("majorDimension").alias("major_dimension"),
        col("values").alias("cell_values"),
    )


def sheet_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's worksheets as JSON Lines and return one row per field of each record."""
    fetches = read_dataset(spark, data_dir, "sheet_values")
    rows_df = export_sheets(fetches, Lake.scratch(spark, "sheet_export"))
    return rows_df.select(
        "fetch_id", "row_no", explode("record").alias("field_name", "field_value")
    )


def sheet_packed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's worksheets with every row packed into a single payload."""
    fetches = read_dataset(spark, data_dir, "sheet_values")
    rows_df = export_packed_sheets(fetches, Lake.scratch(spark, "sheet_packed_export"))
    return rows_df.select(
        "fetch_id",
        "row_no",
        "payload",
        "worksheet",
        "cell_range",
        "file_name",
        EXPORT_DATE,
    )


def sheet_payload_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the single-cell rows of the 'packed' worksheets into SKU, note and quantity."""
    fetches = read_dataset(spark, data_dir, "sheet_values").filter(
        col("worksheet") == "packed"
    )
    column_names = ["sku", "note", "quantity"]
    rows_df = sheets.unpack_columns(
        sheets.explode_data_rows(fetches), get("cells", 0), column_names
    )
    return rows_df.select("fetch_id", "row_no", *column_names, "piece_count")


def sheet_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 'budget' worksheets and read them back with the ``BUDGET_COLUMNS`` schema."""
    lake = Lake.scratch(spark, "sheet_typed")
    fetches = read_dataset(spark, data_dir, "sheet_values").filter(
        col("worksheet") == "budget"
    )
    export_sheets(fetches, lake)
    return read_typed_json(spark, lake.table_folder("sheet_exports"), BUDGET_COLUMNS)
