"""Edge-case tests for column functions."""

import html
import re
import tracemalloc
from datetime import date
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from lakewright.functions.casts import (
    parse_as,
    parse_instant,
    parse_number,
    parse_quantity,
)
from lakewright.functions.markup import visible_text
from lakewright.functions.models import embed
from lakewright.functions.packing import pack, unpack
from lakewright.functions.sizes import readable_size
from lakewright.functions.strict_json import (
    document,
    is_malformed,
    with_parsed_document,
)
from lakewright.functions.text import first_words, tokens, trigram_set, words
from lakewright.functions.times import from_epoch
from lakewright.functions.vectors import is_usable
from tests.support import at, evaluate, random_texts, to_tuples

NAN, INF = float("nan"), float("inf")

TEXT_CASES = {
    "integer": (
        partial(parse_as, data_type="int"),
        {" +7 ": 7, "-0": 0, "007": 7},
        ["", "1.0", "1e2", "5%", "\t5", "5\n", "٥", "2147483648"],
    ),
    "decimal": (
        partial(parse_as, data_type="decimal(10,2)"),
        {
            "1.005": Decimal("1.01"),
            " -1.005": Decimal("-1.01"),
            "0." + "9" * 60: Decimal("1.00"),
        },
        ["+1", "1.", ".5", "1,5", "NaN", "99999999.995"],
    ),
    "boolean": (
        partial(parse_as, data_type="boolean"),
        {" TRUE": True, "false": False},
        ["yes"],
    ),
    "date": (
        partial(parse_as, data_type="date"),
        {"2024-02-29 ": date(2024, 2, 29)},
        ["2025-02-29", "2025-1-1", "2025", "2025-01-01T00", "0000-01-01"],
    ),
    "timestamp": (
        partial(parse_as, data_type="timestamp"),
        {"2025-03-30 02:30:00": at("2025-03-30 02:30")},
        [
            "2025-01-01",
            " 2025-01-01 00:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 00:00:60",
        ],
    ),
    "instant": (
        parse_instant,
        {"2025-01-01T00:00:00.000001Z": at("2025-01-01 00:00:00.000001")},
        ["2025-01-01T00:00:00", "2025-01-01T00:00:00.1234567Z", "2025-02-30T00:00:00Z"],
    ),
    "number": (
        partial(parse_number, data_type="decimal(10,2)"),
        {"1E+2": Decimal("100.00"), "-0.005": Decimal("-0.01"), "1e-999999999": 0},
        ["NaN", "1e999999999", "999999999999.99"],
    ),
    "quantity": (
        parse_quantity,
        {"4,5": 4.5, "10": 10.0},
        ["ca. 5", "-1", "1.", "1,000.5"],
    ),
    "words": (words, {" a\x0bb c\n": ("a", "b c"), "": ()}, []),
    "tokens": (tokens, {"Größe_M10, ½x": ("größe", "m10", "x")}, []),
    "trigrams": (trigram_set, {"AaAa😀\n": ("aaa", "aa😀", "a😀\n"), "ab": ()}, []),
    "first words": (partial(first_words, count=2), {" a \n b c": " a \n b"}, []),
}


@pytest.mark.parametrize(
    "function, readable, unreadable", TEXT_CASES.values(), ids=TEXT_CASES
)
def test_parses_valid_text_and_returns_null_for_invalid(
    spark, function, readable, unreadable
):
    expected = readable | dict.fromkeys([None, *unreadable])
    assert (
        dict(zip(expected, evaluate(spark, function, "string", list(expected))))
        == expected
    )


def test_json_parser_requires_single_complete_object(frame):
    valid = [b'{"a":1}', b' \n{"a":0,"a":1}\r\n']
    # Synthetic payloads that are intentionally malformed.
    invalid = [
        b"",
        b'{"a":1',
        b'{"a":1}x',
        b'{"a":1}{}',
        b'{"a":1},2',
        b'{"a":1}]',
        b'[{"a":1}]',
    ]
    invalid += [
        b"{'a':1}",
        b'{"a":NaN}',
        b'{"a":"\xff"}',
        b'\xef\xbb\xbf{"a":1}',
        b"null",
        None,
    ]
    parsed_df = with_parsed_document(frame("raw binary", *zip(valid + invalid)), "raw")
    actual = to_tuples(parsed_df.select(~is_malformed(), document()["a"].integer()))
    assert actual == [(True, 1)] * len(valid) + [(False, None)] * len(invalid)


def test_json_accessors_return_null_on_type_mismatch(frame):
    expected = {
        '"1"': ("string", "1", None, None, None),
        "1": ("number", None, 1, 1.0, None),
        "1.0": ("number", None, None, 1.0, None),
        "1e2": ("number", None, None, 100.0, None),
        "9223372036854775808": ("number", None, None, 2.0**63, None),
        "true": ("boolean", None, None, None, None),
        "[1,null]": ("array", None, None, None, 2),
        '"[1]"': ("string", "[1]", None, None, None),
        "{}": ("object", None, None, None, None),
        "null": (None,) * 5,
    }
    value = document()["a"]
    parsed_df = with_parsed_document(
        frame("raw string", *[(f'{{"a":{text}}}',) for text in expected]), "raw"
    )
    scalars = value.string(), value.integer(), value.number()
    actual_df = parsed_df.select(
        value.type_name(), *scalars, array_size(value.elements())
    )
    assert to_tuples(actual_df) == list(expected.values())


def test_from_epoch_returns_null_when_out_of_range(spark):
    actual = evaluate(
        spark, partial(from_epoch, micros_per_unit=1000), "bigint", [-1, 2**62, 2**50]
    )
    assert actual == [at("1969-12-31 23:59:59.999"), None, None]


def test_readable_size_formats_byte_counts(spark):
    expected = {
        None: "N/A",
        0: "0.00 B",
        1023: "1023.00 B",
        1024: "1.00 KB",
        1152: "1.12 KB",
        1408: "1.38 KB",
        1024**2 - 1: "1024.00 KB",
        2 * 1024**6: "2048.00 PB",
    }
    assert evaluate(spark, readable_size, "bigint", list(expected)) == list(
        expected.values()
    )


def test_pack_escapes_separator(spark):
    packed = evaluate(
        spark, partial(pack, separator=";"), "array<string>", [["a;b", None, "c\\d"]]
    )
    assert packed == [r"a\;b;;c\d"]
    unpacked = evaluate(spark, partial(unpack, separator=";"), "string", packed)
    assert unpacked == [("a;b", "", "c\\d")]


@pytest.mark.parametrize("separator", ["|", "\t", "^"])
def test_lossless_pack_round_trips(spark, separator):
    texts = random_texts(["\\", separator, "a", "\n", " ", "ü"], longest=4)
    rows = [tuple(texts[start : start + 3]) for start in range(0, len(texts), 3)]

    def round_trip(cells):
        return unpack(pack(cells, separator, lossless=True), separator, lossless=True)

    assert evaluate(spark, round_trip, "array<string>", rows) == rows


def test_is_usable_requires_complete_finite_nonzero_vector(spark):
    valid = [[1, 0], [-1, 0], [1e-40, 0]]
    invalid = [
        [0, -0.0],
        [1],
        [1, 2, 3],
        [1, None],
        [NAN, 1],
        [INF, 1],
        [-INF, 1],
        [],
        None,
    ]
    actual = evaluate(
        spark, partial(is_usable, dimensions=2), "array<float>", valid + invalid
    )
    assert list(map(bool, actual)) == [True] * len(valid) + [False] * len(invalid)


def test_visible_text_strips_html_markup(spark):
    expected = {
        '<title>T</title><SCRIPT>var t="</p>";</ScRiPt >a<style>b</style>c': "T a c",
        "a<!-- <script> -->b<script><!--</script>c-->": "a b c-->",
        "a<script>never closed": "a",
        "<scripted>a</scripted>": "a",
        "&amp;lt; &lt;b&gt; &copy &notit; &#65;&#x42;&nbsp;": "&lt; <b> &copy &notit; AB ",
        "a&#10;&#32;b &#" + "9" * 5000 + ";": "a b �",
        "<b>1</b> " + "<" * 200_000: "1 " + "<" * 200_000,
        "": "",
        None: None,
    }
    assert evaluate(spark, visible_text, "string", list(expected)) == list(
        expected.values()
    )


def test_visible_text_matches_reference_implementation(spark):
    def extract_expected_text(page):
        closing_tags = {"<!--": "-->", "<script>": "</script>", "<style>": "</style>"}
        text = ""
        while page:
            opening_tag = next(filter(page.startswith, closing_tags), None)
            text += " " if opening_tag else page[0]
            page = (
                page[len(opening_tag) :].partition(closing_tags[opening_tag])[2]
                if opening_tag
                else page[1:]
            )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", text)).split())

    fragments = [
        "<!--",
        "-->",
        "<script>",
        "</script>",
        "<style>",
        "</style>",
        "<",
        ">",
        "&lt;",
    ]
    pages = random_texts([*fragments, "x", "É", "\n"])
    assert evaluate(spark, visible_text, "string", pages) == list(
        map(extract_expected_text, pages)
    )


def test_text_between_html_entities_is_not_sent_to_python(frame):
    pages_df = frame("html string", (f"<p>&lt;{'word ' * 200_000}&#65;&amp;</p>",))
    text_df = pages_df.select(visible_text(col("html")))
    assert text_df.collect() == [(f"<{'word ' * 200_000}A&",)]
    plan_node = text_df._jdf.queryExecution().executedPlan()
    while not plan_node.metrics().contains("pythonDataSent"):
        plan_node = plan_node.children().head()
    assert 0 < plan_node.metrics().apply("pythonDataSent").value() < 10_000


def test_embed_memory_is_bounded_by_batch_size(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: func)
    texts = pa.array(["word " * 2_000] * 1_005)
    tracemalloc.start()
    vectors = embed(
        texts, lambda batch: [[len(text), 0] for text in batch], batch_size=10
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert vectors.to_pylist() == [[1, 0]] * 1_005 and peak_bytes < texts.nbytes / 10


def test_parse_number_accepts_exponents_of_any_length(spark):
    texts = [
        "1.5e0001",
        "1e-999999999",
        "0e99999999999",
        "1e999999999",
        f"1{'0' * 1000}e-1000",
    ]
    actual = evaluate(
        spark, partial(parse_number, data_type="decimal(10,2)"), "string", texts
    )
    assert actual == [15, 0, 0, None, 1]
