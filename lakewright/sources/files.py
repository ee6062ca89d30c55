"""Folders of CSV, JSON Lines and columnar files. Writers refuse a folder that already exists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakewright.functions.casts import parse_as

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options for a lossless round trip through text formats.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": _TIMESTAMP_FORMAT}
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TIMESTAMP_FORMAT,
}
_FORMAT_OPTIONS = {"json": JSON_OPTIONS, "csv": CSV_OPTIONS}

# GZIP is not splittable (one task reads each file), so cap the number of rows per archive file.
ARCHIVE_ROWS_PER_FILE = 1_000_000


def write_files(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``df`` to a new directory in any data source format available to the session.

    With ``partition_by``, small partitions get one file each and large ones are split across tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    write_options = {**_FORMAT_OPTIONS.get(file_format, {}), **options}
    df.write.format(file_format).options(**write_options).partitionBy(
        *partition_by
    ).save(folder)


def read_files(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read a directory with an explicit schema. In text formats, malformed values become null."""
    read_options = {**_FORMAT_OPTIONS.get(file_format, {}), **options}
    return (
        spark.read.format(file_format)
        .options(**read_options)
        .schema(schema)
        .load(folder)
    )


def write_archive(
    df: DataFrame,
    folder: str,
    file_format: str,
    rows_per_file: int = ARCHIVE_ROWS_PER_FILE,
) -> None:
    """Write GZIP-compressed 'csv' or 'json' files that :func:`read_files` can read back."""
    write_files(
        df, folder, file_format, compression="gzip", maxRecordsPerFile=rows_per_file
    )


def read_typed_json(
    spark: SparkSession, folder: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read string-valued JSON Lines, such as worksheet exports, and cast to ``column_types``."""
    schema = StructType([StructField(name, StringType()) for name in column_types])
    raw_df = read_files(spark, folder, schema, "json", recursiveFileLookup=True)
    return raw_df.select(
        *(
            parse_as(col(name), dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )


def read_sheet_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read spreadsheet API responses saved by an external tool, one response per file.

    A file's parent directory gives the spreadsheet ID, and its modification time the fetch time.
    """
    schema = "range string, majorDimension string, values array<array<string>>"
    responses = read_files(
        spark, folder, schema, "json", multiLine=True, recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    # Ranges use A1 notation: Sheet!A1:C9, or 'My ''own'' sheet'!A1:C9 if the name needs quoting.
    sheet_name = regexp_extract("range", r"(?s)^('?)(.*)\1![^!]*$", 2)
    return responses.dropna(subset=["range"]).select(
        xxhash64(path).alias("fetch_id"),
        element_at(split(path, "/"), -2).alias("spreadsheet_id"),
        replace(sheet_name, lit("''"), lit("'")).alias("worksheet"),
        substring_index("range", "!", -1).alias("cell_range"),
        col("majorDimension").alias("major_dimension"),
        col("values").alias("cell_values"),
        col("_metadata.file_modification_time").alias("fetched_at"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list data files for the storage reports, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
        lit(None).cast("string").alias("storage_class"),
        col("modificationTime").alias("committed_at"),
        lit(None).cast("timestamp").alias("removed_at"),
    )
