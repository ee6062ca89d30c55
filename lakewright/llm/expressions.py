"""Column helpers for the operators that run entirely in the JVM."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    from_json,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
    zip_with,
)

from lakewright.functions.logic import let


def array_literal(values: list, data_type: str) -> Column:
    """Build a single literal from a nested list; ``F.lit`` would call the JVM once per element."""
    return from_json(lit(json.dumps(values)), data_type)


def total(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shift = least(F.pow(lit(2), exponent).cast("int"), size(sums))
        shifted = concat(
            array_repeat(lit(0), shift), F.slice(sums, 1, size(sums) - shift)
        )
        return zip_with(sums, shifted, lambda x, y: x + y)

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(passes, array, add_shifted)

    return let(values, scan)


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)
