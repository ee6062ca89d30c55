"""Sanitize directory, table and column names derived from data."""

import hashlib
import re
from collections.abc import Collection
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, left, lit, regexp_replace, sha2
from pyspark.sql.types import StructField

_SOURCE_NAME_PREFIX = "Source name: "
_READABLE_CHARS, _DIGEST_CHARS = 32, 32


def safe_name(name: str, reserved: Collection[str] = ()) -> str:
    """Return ``name`` if it is a simple, unreserved lowercase identifier, else a slug plus a hash.

    Distinct names, even those differing only by case, stay distinct in any catalog or file format.
    """
    if (
        re.fullmatch(r"[a-z][a-z0-9_]{0,63}", name)
        and "__" not in name
        and name not in reserved
    ):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:_READABLE_CHARS]
    return f"{slug}__{hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_CHARS]}"


def folder_name(name: Column) -> Column:
    """Build a short directory name (a slug plus a hash) from a Unicode string of any length."""
    slug = left(regexp_replace(name, "[^A-Za-z0-9]+", "_"), lit(_READABLE_CHARS))
    return concat_ws("-", slug, left(sha2(name, 256), lit(_DIGEST_CHARS)))


def source_column(column: Column, name: str, reserved: Collection[str]) -> Column:
    """Alias a column with a sanitized name and record the source name in the column comment."""
    return column.alias(
        safe_name(name, reserved),
        metadata={"comment": _SOURCE_NAME_PREFIX + quote(name)},
    )


def source_columns(df: DataFrame) -> dict[str, StructField]:
    """Return the fields created by :func:`source_column`, keyed and sorted by source name."""
    comments = ((field.metadata.get("comment", ""), field) for field in df.schema)
    fields = {
        unquote(comment.removeprefix(_SOURCE_NAME_PREFIX)): field
        for comment, field in comments
        if comment.startswith(_SOURCE_NAME_PREFIX)
    }
    return dict(sorted(fields.items()))
