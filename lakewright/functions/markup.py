"""Plain text extraction from HTML."""

import html
import html.entities
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    when,
    zip_with,
)

from lakewright.functions.logic import let
from lakewright.functions.text import normalize_whitespace

# Matches comments, scripts and styles through their closing delimiter or the end of the page.
_NON_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?![^\s/>]).*?(?:</\1\s*>|\z))"
_TAG = r"<[^>]*+>"
_ENTITY = re.compile(r"&(?:#([0-9]+)|#[xX][0-9a-fA-F]+|([A-Za-z][A-Za-z0-9]*));")
_CODE_POINT_DIGITS = 7


def _decode_entity(match: re.Match) -> str:
    digits, name = match.groups()
    if name:
        return html.entities.html5.get(f"{name};", match.group())
    if digits:
        code_point = digits.lstrip("0") or "0"
        return (
            html.unescape(f"&#{code_point};")
            if len(code_point) <= _CODE_POINT_DIGITS
            else "\ufffd"
        )
    return html.unescape(match.group())


def _decode_entities(references: pa.Array) -> pa.Array:
    """Decode the HTML entities in each list, processing each distinct entity only once."""
    dict_array = references.values.dictionary_encode()
    decoded = (
        _ENTITY.sub(_decode_entity, entity.as_py()) for entity in dict_array.dictionary
    )
    characters = pa.array(decoded, pa.string()).take(dict_array.indices)
    return pa.ListArray.from_arrays(references.offsets, characters)


def _strip_tags(text: Column) -> Column:
    # Skip the text after the last '>': no tag can close there, and the regex would rescan the
    # remainder from every '<'.
    tail = substring_index(text, ">", -1)
    head = left(text, length(text) - length(tail))
    return concat(regexp_replace(head, _TAG, " "), tail)


def visible_text(page: Column) -> Column:
    """Extract an HTML page's text as a single line, stripping markup and decoding entities."""
    text = let(regexp_replace(page, _NON_CONTENT, " "), _strip_tags)
    # Only the entities are sent to the Python UDF; the surrounding text stays in the JVM.
    matches = regexp_extract_all(text, lit(_ENTITY.pattern), 0)
    entities = when(page.rlike(_ENTITY.pattern), matches).otherwise(array())
    characters = arrow_udf(_decode_entities, "array<string>")(entities)
    segments = split(text, _ENTITY.pattern)
    parts = zip_with(
        segments, characters, lambda segment, char: concat_ws("", segment, char)
    )
    return normalize_whitespace(array_join(parts, ""))
