"""Serialization of a row's cells to and from a delimited string."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
)

DEFAULT_SEPARATOR = "|"


def _validate_separator(separator: str) -> None:
    if not separator or "\\" in separator:
        raise ValueError("The separator must be non-empty and hold no backslash.")


def pack(
    cells: Column, separator: str = DEFAULT_SEPARATOR, lossless: bool = False
) -> Column:
    """Join cells into a delimited string, escaping embedded separators with a backslash.

    Nulls become empty strings. A trailing backslash in a cell makes the next separator look
    escaped. ``lossless`` prevents this by also escaping backslashes; the resulting payloads must
    be unpacked with the same flag.
    """
    _validate_separator(separator)

    def escape(cell: Column) -> Column:
        text = coalesce(cell, lit(""))
        if lossless:
            text = replace(text, lit("\\"), lit("\\\\"))
        return replace(text, lit(separator), lit("\\" + separator))

    return array_join(transform(cells, escape), separator)


def unpack(
    payload: Column, separator: str = DEFAULT_SEPARATOR, lossless: bool = False
) -> Column:
    """Split a packed string on unescaped separators and unescape each cell."""
    _validate_separator(separator)
    separator_pattern = re.escape(separator)
    if lossless:
        cell_pattern = (
            rf"(?s)\G((?:\\.|(?!{separator_pattern})[^\\])*+){separator_pattern}"
        )
        cells = regexp_extract_all(
            concat(payload, lit(separator)), lit(cell_pattern), 1
        )
        return transform(cells, lambda text: regexp_replace(text, r"(?s)\\(.)", "$1"))
    return transform(
        split(payload, rf"(?<!\\){separator_pattern}"),
        lambda text: replace(text, lit("\\" + separator), lit(separator)),
    )
