"""Typed access to untrusted JSON.

``from_json`` accepts trailing garbage and coerces numbers to strings. This module parses each
document into a variant instead, and returns a value only if it has the requested JSON type.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lakewright.functions.logic import evaluate_once

DOCUMENT_COLUMN = "_document"


@dataclass(frozen=True)
class Json:
    """A JSON path into a parsed document. Field access extends the path without copying data.

    Typed accessors return null if the value is missing, null or of a different type.
    """

    variant: Column
    path: str = "$"

    def __getitem__(self, name: str) -> "Json":
        return Json(self.variant, f"{self.path}['{name}']")

    def cast(self, data_type: str) -> Column:
        """Leniently cast the value to a SQL type. Use when its JSON type is already known."""
        return try_variant_get(self.variant, self.path, data_type)

    def is_null(self) -> Column:
        """Check whether the value is missing or null."""
        return self.cast("string").isNull()

    def string(self) -> Column:
        """Extract a JSON string."""
        # Only strings can be cast to binary, which is much cheaper than inspecting the type.
        return self.cast("binary").cast("string")

    def integer(self) -> Column:
        """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
        return when(
            schema_of_variant(self.cast("variant")) == "BIGINT", self.cast("bigint")
        )

    def number(self) -> Column:
        """Extract a JSON number as a double."""
        return self._unquoted().try_cast("double")

    def boolean(self) -> Column:
        """Extract a JSON boolean."""
        return when(self._unquoted().isin("true", "false"), self.cast("boolean"))

    def elements(self) -> Column:
        """Extract a JSON array as an array of variants."""
        return self.cast("array<variant>")

    def members(self) -> Column:
        """Extract a JSON object as a map from field names to variants."""
        return self.cast("map<string, variant>")

    def type_name(self) -> Column:
        """Return the JSON type name: 'array', 'boolean', 'number', 'object' or 'string'."""
        return (
            when(self.string().isNotNull(), "string")
            .when(self.elements().isNotNull(), "array")
            .when(self.members().isNotNull(), "object")
            .when(self.boolean().isNotNull(), "boolean")
            .when(~self.is_null(), "number")
        )

    def _unquoted(self) -> Column:
        return when(self.string().isNull(), self.cast("string"))


def with_parsed_document(df: DataFrame, source_col: str) -> DataFrame:
    """Parse a string or binary column as JSON, once per row, for access via :func:`document`."""
    text = col(source_col).cast("string")
    # The parser stops after the first value, so wrap the text as [text, checksum] to force a full
    # parse. The checksum is the second element only if the text was a single JSON value.
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    looks_like_object = is_valid_utf8(text) & (
        text.startswith("{") | text.rlike(r"\A\s*\{")
    )
    parsed_array = col(DOCUMENT_COLUMN)
    is_single_value = Json(parsed_array, "$[1]").cast("bigint") == checksum
    parsed_df = df.withColumn(
        DOCUMENT_COLUMN, evaluate_once(when(looks_like_object, try_parse_json(wrapped)))
    )
    return parsed_df.withColumn(
        DOCUMENT_COLUMN, evaluate_once(when(is_single_value, parsed_array))
    )


def document() -> Json:
    """Return the root object parsed by :func:`with_parsed_document`."""
    return Json(col(DOCUMENT_COLUMN), "$[0]")


def is_malformed() -> Column:
    """Check whether the source value was anything other than a single UTF-8 JSON object."""
    return col(DOCUMENT_COLUMN).isNull()
