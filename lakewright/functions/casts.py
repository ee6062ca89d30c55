"""Strict casts from strings. Values that do not exactly match the expected format become null.

Spark's built-in casts are lenient: they accept ``2025`` as a date and ``yes`` as a boolean.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, translate, trim, when

# Regex patterns for the accepted formats of each type.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}"
_INTEGER = r"[+-]?\d+"
_DECIMAL = r"-?\d+(\.\d+)?"
_SCIENTIFIC = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_BOOLEAN = r"(?i:true|false)"
_PATTERNS_BY_TYPE = {
    "boolean": _BOOLEAN,
    "tinyint": _INTEGER,
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _DECIMAL,
    "float": _SCIENTIFIC,
    "double": _SCIENTIFIC,
    "date": _DATE,
}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the given SQL type.

    Numbers, booleans and dates may have leading or trailing spaces. A timestamp must be valid
    and match ``YYYY-MM-DD HH:MM:SS`` exactly; it is interpreted as UTC.
    """
    base_type = data_type.lower().partition("(")[0]
    if base_type == "timestamp":
        return _cast_if_matches(text, f"{_DATE} {_TIME}", data_type)
    if base_type in _PATTERNS_BY_TYPE:
        return _cast_if_matches(trim(text), _PATTERNS_BY_TYPE[base_type], data_type)
    return text.try_cast(data_type)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 UTC timestamp: ``YYYY-MM-DDTHH:MM:SS``, up to six decimals, then ``Z``."""
    return _cast_if_matches(text, rf"{_DATE}T{_TIME}(\.\d{{1,6}})?Z", "timestamp")


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number in plain or scientific notation, with any exponent, as an exact decimal."""
    # These values underflow to zero in any decimal type, and rounding them would expand their
    # huge exponent.
    is_underflow = F.abs(text.try_cast("double")) < 1e-100
    number = when(is_underflow, lit(0).cast(data_type)).otherwise(
        text.try_cast(data_type)
    )
    return when(trim(text).rlike(rf"\A{_SCIENTIFIC}\z"), number)


def parse_quantity(text: Column) -> Column:
    """Parse an unsigned number, accepting a point or a comma as the decimal separator."""
    return _cast_if_matches(translate(text, ",", "."), r"\d+(\.\d+)?", "double")
