"""Text normalization and splitting into words, tokens and character trigrams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    # Most runs are already a single space, so the pattern skips those.
    return trim(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def word_set(text: Column | str) -> Column:
    """Return the distinct lowercased words."""
    return array_distinct(words(lower(text)))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def trigram_set(text: Column | str) -> Column:
    """Return the distinct character trigrams of the lowercased text, including spaces."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"(?s)(?=(.{3}))."), 1))


def first_words(text: Column, count: int) -> Column:
    """Truncate text to its first ``count`` words, preserving the original whitespace."""
    spaced_words = regexp_extract_all(text, lit(r"\G\s*+\S+"), 0)
    return array_join(F.slice(spaced_words, 1, count), "")
