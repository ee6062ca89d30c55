"""Test data mixing by recomputing expected token totals in Python and comparing them to targets."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from lakewright.execution import create_local_dataframe
from lakewright.llm import mixing
from lakewright.llm.domains import DomainClassifier, fit_domain_classifier
from lakewright.llm.jobs import fit_balanced_mixture
from lakewright.llm.mixing import sample_mixture, fit_mixture, temperature_weights
from tests.llm.support import (
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("jvm_only")

SCHEMA = "doc_id long, text string, source string, label string"


@pytest.fixture(scope="module")
def docs(spark):
    languages = ["en"] * 7 + ["de"] * 2 + ["el"]
    rows = [
        (i, generate_text(20 + i % 90, i, lang), "books" if i % 7 == 0 else "web", lang)
        for i, lang in enumerate(languages * 60)
    ]
    rows += [
        (-i, f"{generate_text(20, -i)} {generate_text(20, -i, 'de')}", "web", None)
        for i in range(1, 60)
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(docs, docs.filter("doc_id < 300"))


@pytest.fixture
def with_tiny_source(frame):
    rows = [(i, "word " * 1_000, f"site {i}", "en") for i in range(20)]
    return frame(SCHEMA, *rows, (20, "two words", "tiny", "en"))


def shares(rows):
    totals = Counter()
    for row in rows:
        for name, weight in [*row.posteriors.items(), (row.source, 1)]:
            totals[name] += row.rate * row.n_tokens * weight
    return {
        name: tokens / sum(row.n_tokens for row in rows)
        for name, tokens in totals.items()
    }


def test_meets_domain_and_source_targets_jointly(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"en": 2, "de": 2, "el": 1}, {"web": 7, "books": 3}
    )
    rows = mixture.rates.join(docs.select("doc_id", "label"), "doc_id").collect()
    targets = {"en": 0.4, "de": 0.4, "el": 0.2, "web": 0.7, "books": 0.3}
    assert shares(rows) == pytest.approx(targets, rel=3e-3)
    assert all(row.posteriors[row.label] > 0.5 for row in rows if row.doc_id >= 300)
    assert any(0.2 < row.posteriors["de"] < 0.8 for row in rows if row.doc_id < 0)
    sample_counts = Counter(
        row.doc_id for row in sample_mixture(docs, mixture).collect()
    )
    assert all(abs(sample_counts[row.doc_id] - row.rate) < 1 for row in rows)
    assert sample_counts.total() == pytest.approx(
        sum(row.rate for row in rows), rel=0.06
    )


def test_rates_stay_in_bounds_when_targets_are_infeasible(docs, classifier, caplog):
    mixture = fit_mixture(
        docs, classifier, {"el": 1, "absent": 1}, max_rate=2, tolerance=0.01
    )
    rows = mixture.rates.collect()
    assert {row.rate for row in rows if row.posteriors["el"] > 0.9} == {2}
    assert {row.rate for row in rows if row.posteriors["en"] == 1} == {0}
    assert (
        mixture.expected["domain", "absent"] == 0 and "misses a target" in caplog.text
    )


@pytest.mark.parametrize("cells_per_task", [mixing.CELLS_PER_TASK, 2_000])
def test_meets_per_source_targets_at_high_cardinality(
    frame, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    sizes = {f"site {i}": 1 + i % 9 for i in range(5_000)} | {None: 25}
    rows = (
        (i, "word " * size, name, None) for i, (name, size) in enumerate(sizes.items())
    )
    mixture = fit_mixture(
        frame(SCHEMA, *rows),
        DomainClassifier([], []),
        temperature_weights(),
        temperature_weights(),
    )
    scale = sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    targets = {name: scale * size**0.5 for name, size in sizes.items()}
    actual = {row.source: row.rate * row.n_tokens for row in mixture.rates.collect()}
    assert (
        sum(abs(actual[name] / target - 1) > 2e-3 for name, target in targets.items())
        == 0
    )
    reported = mixture.sources.collect()
    assert {row.source: row.target for row in reported} == pytest.approx(targets)
    assert {row.source: row.expected for row in reported} == pytest.approx(actual)


def test_balanced_mixture_upsamples_tiny_source_to_target(with_tiny_source, caplog):
    mixture = fit_balanced_mixture(with_tiny_source.withColumnRenamed("label", "lang"))
    target = 20_002 * 2**0.5 / (20 * 1_000**0.5 + 2**0.5)
    rate = mixture.rates.filter("source = 'tiny'").first().rate
    assert rate == pytest.approx(target / 2, rel=2e-3)
    assert "misses a target" not in caplog.text


def test_warns_when_max_rate_keeps_source_below_target(with_tiny_source, caplog):
    fit_mixture(
        with_tiny_source,
        DomainClassifier([], []),
        temperature_weights(),
        temperature_weights(),
        max_rate=8,
    )
    assert "with 16 tokens instead of 45; 1 missed in all" in caplog.text


def test_smaller_token_budget_scales_all_rates(docs, classifier):
    rows = fit_mixture(
        docs, classifier, temperature_weights(1), token_budget=5_000
    ).rates.collect()
    rate = 5_000 / sum(row.n_tokens for row in rows)
    assert [row.rate for row in rows] == pytest.approx([rate] * len(rows), rel=1e-3)


def test_handles_edge_case_rows_and_conflicting_columns(corpus, classifier):
    source = when(col("doc_id") > 4, "web")
    docs = with_conflicting_columns(corpus(*make_edge_case_rows())).withColumn(
        "source", source
    )
    mixture = fit_mixture(
        docs, classifier, temperature_weights(1), temperature_weights(1)
    )
    assert Counter(
        (row.n_tokens, round(row.rate, 2)) for row in mixture.rates.collect()
    ) == {
        (0, 0): 4,
        (30_000, 1): 1,
        (60, 1): 4,
        (4, 1): 1,
    }
    sampled_df = sample_mixture(docs, mixture)
    assert sampled_df.count() == 6 and preserves_other_columns(
        sampled_df, "rate", "copy"
    )


def test_handles_empty_input(frame, docs):
    untrained = fit_domain_classifier(frame(SCHEMA), frame(SCHEMA))
    assert (
        fit_mixture(
            frame(SCHEMA), untrained, temperature_weights(), temperature_weights()
        ).rates.collect()
        == []
    )
    by_source = fit_mixture(
        docs, untrained, temperature_weights(), temperature_weights(0), tolerance=0.01
    )
    assert shares(by_source.rates.collect()) == pytest.approx(
        {"web": 0.5, "books": 0.5}, rel=0.02
    )
