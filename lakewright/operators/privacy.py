"""PII handling: table and column tagging, GDPR erasure and text redaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    split,
    when,
)

from lakewright.functions.logic import any_of
from lakewright.functions.text import null_if_empty
from lakewright.operators.incremental import DeletionResult, delete_flagged
from lakewright.operators.keyed import join_per_key, latest_per_key
from lakewright.sources.tables import Table

# Table-level and column-level tags for tables that opt in to GDPR erasure.
DELETION_TAG = "gdpr_deletion"
DELETION_ENABLED = "enabled"
COLUMN_TAG = "gdpr_column_type"
USER_IDENTIFIER = "user_identifier"

# Masking rules as (PII type, pattern, mask), applied in order. The email pattern only matches from
# the start of a run of address characters, which keeps matching time linear on long runs.
PII_MASKS = (
    (
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
        "[EMAIL]",
    ),
    (
        "phone",
        r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}",
        "[PHONE]",
    ),
    ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])", "[CARD]"),
)

# A character that every match of the PII type contains, used as a cheap check to skip the regex.
_REQUIRED_CHARS = {"email": "@", "phone": "+"}


def privacy_tags(catalog: DataFrame) -> DataFrame:
    """Return the table and column tags for every opted-in table; a null value means unset.

    A column's declared type overrides its flag. For duplicate columns, the last entry is used.
    """
    gdpr_tables = catalog.filter("is_gdpr_model")
    table_tags = gdpr_tables.select(
        "table_id",
        lit(None).cast("string").alias("column_name"),
        lit(DELETION_TAG).alias("tag_name"),
        lit(DELETION_ENABLED).alias("tag_value"),
    )
    column_entries = (
        gdpr_tables.select("table_id", posexplode("column_meta"))
        .select("table_id", "pos", "col.*")
        .dropna(subset=["column_name"])
    )
    default_tag_value = when(col("is_gdpr_column"), USER_IDENTIFIER)
    column_tags = latest_per_key(
        column_entries, ["table_id", "column_name"], ["pos"]
    ).select(
        "table_id",
        "column_name",
        lit(COLUMN_TAG).alias("tag_name"),
        coalesce(null_if_empty("gdpr_column_type"), default_tag_value).alias(
            "tag_value"
        ),
    )
    return table_tags.unionByName(column_tags)


def erase_subjects(
    table: Table, id_columns: Sequence[str], subjects: DataFrame
) -> DeletionResult:
    """Delete the rows where any identifier column matches a data subject's ID.

    ``subjects`` must have a single column. Affected files are rewritten; originals are not retained.
    """
    flag_columns = [f"_subject_{index}" for index in range(len(id_columns))]
    subject_ids = subjects.dropna().distinct()

    def flag_for_deletion(df: DataFrame) -> DataFrame:
        for id_column, flag_column in zip(id_columns, flag_columns):
            lookup = subject_ids.toDF(id_column).withColumn(flag_column, lit(True))
            df = join_per_key(df, lookup, [id_column], "left")
        return df.withColumn("doomed", any_of(map(col, flag_columns))).drop(
            *flag_columns
        )

    return delete_flagged(table, flag_for_deletion)


def redact(df: DataFrame, column: str) -> DataFrame:
    """Mask email addresses, phone numbers and card numbers in a column, and count each type."""
    text = col(column)
    for pii_type, pattern, mask in PII_MASKS:
        may_match = text.contains(_REQUIRED_CHARS.get(pii_type, ""))
        # A single split gives both the masked text and the match count.
        segments = when(may_match, split(text, pattern))
        df = df.withColumn("_pieces", segments).withColumns(
            {
                column: coalesce(array_join("_pieces", mask), text),
                f"{pii_type}_count": coalesce(array_size("_pieces") - 1, lit(0)),
            }
        )
    return df.drop("_pieces")
