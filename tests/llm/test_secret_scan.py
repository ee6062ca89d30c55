"""Test the random forest and secret scanning. All credentials in this module are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from lakewright.execution import create_local_dataframe
from lakewright.llm.forest import fit_random_forest
from lakewright.llm.secret_scan import (
    _count_dictionary_chars,
    common_words,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from tests.llm.support import (
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("jvm_only")

FILE_SCHEMA = "doc_id long, text string, path string, truth boolean"


def made_up_file(number):
    """Build a synthetic file row whose label depends on the value's context and the file path."""
    value = f"{random.Random(number).getrandbits(128):032x}"
    line, path, is_secret = [
        (f'token = "{value}"', "deploy/app.yml", True),
        (f"password={value}", "src/main.py", True),
        (f'checksum = "{value}"', "deploy/app.yml", False),
        (f'token = "{value}"', "tests/fixtures.py", False),
        (f'token = "put_your_token_here_{number % 7}"', "src/main.py", False),
    ][number % 5]
    return (
        number,
        f"{generate_text(8, number)}\n{line}\n{generate_text(8, -number)}",
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    files = create_local_dataframe(spark, map(made_up_file, range(300)), FILE_SCHEMA)
    labels = files.select("doc_id", col("truth").alias("is_secret"))
    findings = find_candidates(files).join(labels, "doc_id")
    return fit_secret_model(findings, ["put", "your", "token", "here"])


def test_random_forest_learns_feature_interaction(frame):
    rng = random.Random(0)
    points = [[rng.random() for _ in range(3)] for _ in range(1_200)]
    rows = [
        (key, point, (point[0] > 0.4) != (point[1] > 0.7))
        for key, point in enumerate(points)
    ]
    examples = frame("key long, values array<double>, label boolean", *rows)
    forest = fit_random_forest(examples.filter("key < 900"), trees=8, max_depth=5)
    is_correct = (forest.probability(col("values")) > 0.5) == col("label")
    assert examples.filter("key >= 900").filter(is_correct).count() >= 0.93 * 300


def test_rejects_false_positives_in_held_out_files(frame, model):
    files = list(map(made_up_file, range(300, 400)))
    findings = scan_secrets(frame(FILE_SCHEMA, *files), model)
    predictions = dict(findings.select("doc_id", "is_secret").collect())
    assert predictions == {doc_id: is_secret for doc_id, _, _, is_secret in files}
    assert "Exchange" not in get_physical_plan(findings)


def test_reports_code_point_offsets_for_all_candidates(frame, model):
    values = [f"{number:020x}" for number in range(700)] + ["p4ss!w0rd", "Z" * 200_000]
    text = "".join(f"é😀 key={value}.\n" for value in values) + ":!" * 300_000
    findings = scan_secrets(frame(FILE_SCHEMA, (1, text, None, None)), model).collect()
    assert [text[row.start : row.start + row.length] for row in findings] == values
    assert findings[-2].sha256 == hashlib.sha256(b"p4ss!w0rd").hexdigest()


def test_dictionary_uses_all_documents_and_matches_overlapping_words(corpus, frame):
    docs = corpus(
        (1, "pass word sword zebra"), (2, None), (3, "word, Word ab sword pass word")
    )
    dictionary = common_words(docs, size=3)
    assert dictionary == ["pass", "sword", "word"]
    candidates = frame("candidate string", ("xPassWord9",), ("pas5w0rd",), ("",))
    assert candidates.select(_count_dictionary_chars(dictionary)).collect() == [
        (8,),
        (0,),
        (0,),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(corpus, model):
    secret_text = made_up_file(500)[1]
    docs = corpus(
        *make_edge_case_rows(),
        (None, secret_text),
        (8, secret_text),
        (8, secret_text),
        (9, "a " * 99_999 + secret_text),
    )
    findings = scan_secrets(
        with_conflicting_columns(docs).withColumn("path", lit("deploy/app.yml")), model
    )
    assert [row.doc_id for row in findings.collect() if row.is_secret] == [
        None,
        8,
        8,
        9,
    ]


def test_handles_empty_input(frame, model):
    assert scan_secrets(frame(FILE_SCHEMA), model).collect() == []
    no_findings = find_candidates(frame(FILE_SCHEMA)).withColumn("is_secret", lit(True))
    untrained = fit_secret_model(no_findings, [])
    assert scan_secrets(frame(FILE_SCHEMA, made_up_file(0)), untrained).first()[
        -2:
    ] == (0.5, True)
