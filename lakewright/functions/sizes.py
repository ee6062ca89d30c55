"""Helpers for formatting byte sizes and computing target file counts."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat_ws, floor, greatest, lit, when

MB = 1024**2

# Size units in increasing powers of 1024.
UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def readable_size(size_bytes: Column) -> Column:
    """Format a byte count like '1.12 KB', rounded half-even to two decimals, or 'N/A' if null."""

    def format_in_unit(power: int) -> Column:
        hundredths = bround(size_bytes.cast("double") / 1024**power * 100).cast(
            "decimal(30,0)"
        )
        amount = (hundredths / 100).cast("decimal(30,2)")
        return concat_ws(" ", amount.cast("string"), lit(UNITS[power]))

    formatted = when(size_bytes.isNull(), "N/A")
    for power in range(len(UNITS) - 1):
        formatted = formatted.when(
            size_bytes < 1024 ** (power + 1), format_in_unit(power)
        )
    return formatted.otherwise(format_in_unit(len(UNITS) - 1))


def target_file_count(size_bytes: Column, target_bytes: int) -> Column:
    """Return the file count for a target file size, rounded down with a minimum of one."""
    return greatest(floor(size_bytes / target_bytes), lit(1))
