"""Line item extraction from tenders: LLM prompts, reply validation and plain-text table parsing."""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from lakewright.functions.casts import parse_quantity
from lakewright.functions.logic import all_of, holds, let, evaluate_once
from lakewright.functions.strict_json import (
    DOCUMENT_COLUMN,
    Json,
    document,
    is_malformed,
    with_parsed_document,
)
from lakewright.functions.text import first_words, null_if_empty
from lakewright.operators.privacy import redact

PLACEHOLDER = "{{INPUT_TEXT}}"
DEFAULT_TEMPLATE = """\
List the products that the tender below asks for. Reply with a single JSON object and nothing else.

The object has "items", with one entry for each product line, and "source_language", a language
code. Every entry has the strings "raw_mention", "normalized_name", "unit" and "context_span" (the
line, quoted) and the number "qty". Where the tender gives them it also has "packaging" and "notes"
(strings), "standards" (an array of strings) and "price" (a number); otherwise these are null.

Tender:
{{INPUT_TEXT}}"""

# Maps alternative unit spellings to the catalog's canonical units.
UNIT_ALIASES = {"pieces": "pcs", "stk": "pcs", "meter": "m", "kilo": "kg", "liter": "l"}

# The text fields of an extracted item.
_REQUIRED_TEXT_FIELDS = ("raw_mention", "normalized_name", "unit", "context_span")
_OPTIONAL_TEXT_FIELDS = ("packaging", "notes")

_STANDARD = r"(?<![\p{L}\p{N}_])(?:EN|ISO|DIN) [0-9]+"
_TABLE_LINE = re.compile(
    r"^ *([^|\n]*[^|\s]) *\| *(\d+(?:[.,]\d+)?) *\| *(\w+).*", re.MULTILINE
)


def render_prompts(
    texts: DataFrame, template: str = DEFAULT_TEMPLATE, max_tokens: int | None = None
) -> DataFrame:
    """Replace ``text`` with a rendered ``prompt`` in which PII is redacted.

    If ``max_tokens`` is set, longer texts are truncated to that many words and flagged in the
    ``truncated`` column.
    """
    if template.count(PLACEHOLDER) != 1:
        raise ValueError(f"The template must hold {PLACEHOLDER} exactly once.")
    prefix, suffix = template.split(PLACEHOLDER)
    other_cols = [name for name in texts.columns if name != "text"]
    text, truncated = col("text"), lit(False)
    if max_tokens is not None:
        truncated = col("token_count") > max_tokens
        text = when(truncated, first_words(text, max_tokens)).otherwise(text)
    return (
        redact(texts, "text")
        .withColumn("token_count", regexp_count("text", lit(r"\S+")))
        .select(
            *other_cols,
            "token_count",
            truncated.alias("truncated"),
            text.alias("input_text"),
        )
        .withColumn("prompt", concat(lit(prefix), "input_text", lit(suffix)))
    )


def table_reading_model(prompts: list[str]) -> list[str]:
    """Stub language model that needs no weights and only extracts pipe-delimited table rows."""

    def build_item(match: re.Match) -> dict:
        name, quantity, unit = match.groups()
        return {
            "raw_mention": name,
            "normalized_name": name,
            "qty": float(quantity.replace(",", ".")),
            "unit": UNIT_ALIASES.get(unit.lower(), unit.lower()),
            "context_span": match.group(),
        }

    return [
        json.dumps({"items": list(map(build_item, _TABLE_LINE.finditer(text)))})
        for text in prompts
    ]


def _parse_item(entry: Column) -> Column:
    """Parse a reply entry into a typed struct, or null if it fails schema validation."""
    item = Json(entry)
    texts = {
        name: item[name].string()
        for name in (*_REQUIRED_TEXT_FIELDS, *_OPTIONAL_TEXT_FIELDS)
    }
    numbers = {name: item[name].number() for name in ("qty", "price")}
    standards = transform(
        item["standards"].elements(), lambda element: Json(element).string()
    )
    fields = texts | numbers | {"standards": standards}

    def null_if_invalid(parsed: Column) -> Column:
        optional_fields = (*_OPTIONAL_TEXT_FIELDS, "price", "standards")
        is_valid = (
            all_of(parsed[name].isNotNull() for name in _REQUIRED_TEXT_FIELDS)
            & all_of(
                parsed[name].isNotNull() | item[name].is_null()
                for name in optional_fields
            )
            & (parsed.qty >= 0)
            & ~holds(parsed.price < 0)
            & ~holds(exists(parsed.standards, isnull))
        )
        return when(is_valid, parsed)

    return let(
        struct(*(value.alias(name) for name, value in fields.items())), null_if_invalid
    )


def validate_replies(replies: DataFrame, column: str = "extraction_json") -> DataFrame:
    """Validate model replies against the extraction schema, with strict type checking.

    Adds a rejection ``reason`` and the ``first_bad_item`` index for invalid replies, and typed
    ``items`` for valid ones.
    """
    items = col("items")
    language = document()["source_language"]
    first_invalid_pos = array_position(transform(items, isnull), True).cast("int")
    reason = (
        when(col(column).isNull(), "missing")
        .when(is_malformed(), "malformed")
        .when(~holds(array_size(items) > 0), "no_items")
        .when(col("first_bad_item").isNotNull(), "bad_item")
        .when(language.string().isNull() & ~language.is_null(), "bad_language")
    )
    return (
        with_parsed_document(replies, column)
        .withColumn(
            "items",
            evaluate_once(transform(document()["items"].elements(), _parse_item)),
        )
        .withColumn(
            "first_bad_item", when(first_invalid_pos > 0, first_invalid_pos - 1)
        )
        .withColumn("reason", reason)
        .withColumn("items", when(col("reason").isNull(), items))
        .drop(DOCUMENT_COLUMN)
    )


def extract_table_items(text: Column) -> Column:
    """Extract items from lines of the form ``name | quantity | unit | price | packaging``."""

    def split_line(line: Column) -> Column:
        cells = transform(split(line, r"\|"), lambda cell: trim(cell))
        return struct(line.alias("line"), cells.alias("cells"))

    def build_item(row: Column) -> Column:
        name, quantity, unit, price, packaging = (
            get(row.cells, index) for index in range(5)
        )
        normalized_unit = lower(unit)
        for alias, canonical in UNIT_ALIASES.items():
            normalized_unit = when(lower(unit) == alias, canonical).otherwise(
                normalized_unit
            )
        standards = regexp_extract_all(upper(name), lit(_STANDARD), 0)
        return struct(
            name.alias("raw_mention"),
            name.alias("normalized_name"),
            parse_quantity(quantity).alias("qty"),
            normalized_unit.alias("unit"),
            null_if_empty(packaging).alias("packaging"),
            when(size(standards) > 0, standards).alias("standards"),
            parse_quantity(price).alias("price"),
            row.line.alias("context_span"),
            lit(None).cast("string").alias("notes"),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.contains("|"))
    return F.filter(
        transform(transform(lines, split_line), build_item),
        lambda item: (item.raw_mention != "")
        & item.qty.isNotNull()
        & (item.unit != ""),
    )


def explode_items(tenders: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``items`` into one row per item, indexed by ``item_idx``, keeping ``extra_cols``."""
    # posexplode_outer stops the optimizer from inferring a filter that recomputes the array.
    indexed_items = posexplode_outer("items").alias("item_idx", "item")
    exploded = tenders.select("tender_id", *extra_cols, indexed_items).dropna(
        subset=["item_idx"]
    )
    return exploded.select("tender_id", "item_idx", "item.*", *extra_cols)
