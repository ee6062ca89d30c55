"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier gives every document a posterior over the domains. A document contributes its sampling
rate times its token count, split across the domains in proportion to the posterior and counted in
full towards its source. Accelerated projected gradient descent fits the rates by least squares, so
that the expected totals match the targets. Uses only DataFrame functions.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    max_by,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from lakewright.execution import create_local_dataframe, materialize, drop_size_estimate
from lakewright.llm.corpus import document_key, join_result_fields
from lakewright.llm.domains import DomainClassifier
from lakewright.llm.expressions import array_literal, total, uniform
from lakewright.operators.keyed import join_per_key, union_all

LOG = logging.getLogger(__name__)

Weights = Mapping[str | None, float] | Callable[[Column], Column]
Tokens = float | Column

CELLS_PER_TASK = 100_000


@dataclass
class Mixture:
    """A fitted mixture: per-document sampling rates, with target and expected token totals.

    ``rates`` has ``doc`` (the document key), ``doc_id``, ``source``, ``n_tokens``, ``posteriors``
    by domain, ``rate`` and ``n_copies``. Domain totals are keyed by ("domain", name). ``sources``
    has one row per ``source`` with its ``supply``, ``target`` and ``expected`` token counts.
    """

    rates: DataFrame
    targets: dict[tuple[str, str | None], float]
    expected: dict[tuple[str, str | None], float]
    sources: DataFrame


def temperature_weights(exponent: float = 0.5) -> Callable[[Column], Column]:
    """Weight by available tokens raised to ``exponent``: 1 is proportional, 0 is uniform."""
    return lambda tokens: tokens**exponent


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Weights,
    source_weights: Weights | None = None,
    token_budget: float | None = None,
    max_rate: float = 8.0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate in [0, ``max_rate``] for each row of ``docs`` (``doc_id, text, source``).

    Weights are a mapping, or a function of the token count column of each domain or source. They
    are scaled to ``token_budget``, which defaults to the corpus size. Tokens are
    whitespace-separated words. A function gives every source its own target, regardless of
    cardinality. A mapping groups unlisted sources with the null source, under ``None``. A domain or
    source without a weight has target 0, and without ``source_weights`` the sources have no
    targets. Infeasible targets are approximated as closely as possible, with a warning if a
    relative error exceeds ten times ``tolerance``. ``max_rate`` may be ``math.inf``. ``n_copies``
    is the rate after unbiased stochastic rounding.

    Null and blank texts have no tokens and rate 0; long texts are not truncated. Rows with equal
    posteriors and source get equal rates, duplicate rows all count, and ``doc_id`` may be null.
    Other columns are ignored, and empty input returns an empty mixture.
    """
    spark = docs.sparkSession
    profile = classifier.classify(col("text")).alias("profile")
    profiles = docs.select(
        document_key().alias("doc"), col("source").cast("string"), profile
    )
    profiles = materialize(profiles).select("doc", "source", "profile.*")
    profiles = profiles.withColumn("pool", _source_group(source_weights))

    # Documents with equal posteriors and source group get equal updates, so fit them as one cell.
    cell_keys = ["posteriors", "pool"]
    cells = (
        profiles.filter("n_tokens > 0")
        .groupBy(cell_keys)
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    cells = materialize(cells)
    n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    n_partitions = 1 + n_cells // CELLS_PER_TASK
    cells = cells.coalesce(n_partitions)
    budget = (total_tokens or 0) if token_budget is None else token_budget
    domain_keys = [("domain", name) for name in classifier.domains]
    supply = cells.agg(
        _sum_by_domain(col("tokens"), "posteriors", len(domain_keys))
    ).first()[0]
    domain_supply = create_local_dataframe(
        spark, zip(classifier.domains, supply), "pool string, supply double"
    )
    domain_rows = _with_targets(
        domain_supply.coalesce(1), domain_weights, budget
    ).collect()
    targets = {("domain", row.pool): row.target for row in domain_rows}
    sources = cells.groupBy("pool").agg(F.sum("tokens").cast("double").alias("supply"))
    sources = _with_targets(sources, source_weights, budget).coalesce(n_partitions)

    initial_cells = _join_sources(cells, sources, n_partitions)
    initial_cells = initial_cells.withColumn(
        "rate", lit(min(budget / (total_tokens or 1), float(max_rate)))
    )
    domain_targets = [targets[key] for key in domain_keys]
    fitted, domain_totals = _optimize_rates(
        initial_cells,
        supply,
        domain_targets,
        max_rate,
        tolerance,
        max_steps,
        n_partitions,
    )
    expected = dict.fromkeys(targets, 0.0) | dict(zip(domain_keys, domain_totals))
    source_totals = fitted.groupBy("pool").agg(
        F.sum(col("rate") * col("tokens")).alias("expected")
    )
    sources = _join_sources(sources, source_totals, n_partitions).fillna(
        {"expected": 0.0}
    )
    domain_stats = [
        (row.supply, row.target, expected["domain", row.pool]) for row in domain_rows
    ]
    domain_stats = create_local_dataframe(
        spark, domain_stats, "supply double, target double, expected double"
    )
    _warn_on_missed_targets(union_all([sources, domain_stats]), 10 * tolerance)

    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    domains = array_literal(classifier.domains, "array<string>")
    rates = join_per_key(
        profiles, fitted.select(*cell_keys, "rate"), cell_keys, "left"
    ).select(
        "doc",
        col("doc.id").alias("doc_id"),
        "source",
        col("n_tokens").cast("long").alias("n_tokens"),
        map_from_arrays(domains, "posteriors").alias("posteriors"),
        rate.alias("rate"),
        floor(rate + uniform("doc", lit(seed))).cast("int").alias("n_copies"),
    )
    return Mixture(
        rates, targets, expected, sources.withColumnRenamed("pool", "source")
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs`` ``n_copies`` times, adding ``rate`` and a 1-based ``copy`` index.

    Rows with zero copies, or that the mixture was not fitted on, are dropped.
    """
    sampling_entry = struct("source", "rate", "n_copies")
    entries_by_doc = (
        mixture.rates.filter("n_copies > 0")
        .groupBy("doc")
        .agg(collect_set(sampling_entry).alias("all"))
    )
    source = col("source").cast("string")
    sampled = join_result_fields(
        docs,
        entries_by_doc,
        lambda row: get(
            F.filter(row["all"], lambda entry: entry["source"].eqNullSafe(source)), 0
        ),
        lambda entry: {
            "rate": entry["rate"],
            "copy": sequence(lit(1), entry["n_copies"]),
        },
    )
    return sampled.withColumn("copy", explode("copy"))


def _source_group(weights: Weights | None) -> Column:
    """Return the source group whose target a document counts towards."""
    if callable(weights):
        return col("source")
    weighted_sources = array_literal(
        [name for name in weights or {} if name is not None], "array<string>"
    )
    return when(array_contains(weighted_sources, col("source")), col("source"))


def _with_targets(
    groups: DataFrame, weights: Weights | None, budget: float
) -> DataFrame:
    """Add a ``target`` token count to the ``(pool, supply)`` rows of the domains or sources."""
    if weights is None:
        return groups.withColumn("target", lit(None).cast("double"))
    if callable(weights):
        groups = groups.withColumn(
            "weight", when(col("supply") > 0, weights(col("supply")))
        )
    else:
        weights_df = create_local_dataframe(
            groups.sparkSession, weights.items(), "pool string, weight double"
        )
        sums = (F.sum(name).alias(name) for name in ("supply", "weight"))
        groups = union_all([groups, weights_df]).groupBy("pool").agg(*sums)
    groups = materialize(groups.fillna(0))
    min_weight, total_weight = groups.agg(F.min("weight"), F.sum("weight")).first()
    if (min_weight or 0) < 0:
        raise ValueError("Weights must not be negative.")
    return groups.withColumn(
        "target", col("weight") * (budget / (total_weight or 1))
    ).drop("weight")


def _sum_by_domain(amount: Column, array_col: str, size: int) -> Column:
    """Build an aggregate that sums ``amount`` times each domain's element of ``array_col``."""
    sums = (zeroifnull(F.sum(amount * col(array_col)[i])) for i in range(size))
    return array(*sums).cast("array<double>")


def _join_sources(df: DataFrame, sources: DataFrame, n_partitions: int) -> DataFrame:
    """Left join ``sources``, which is small enough to broadcast if the cells fit one partition."""
    return join_per_key(
        df, broadcast(sources) if n_partitions == 1 else sources, ["pool"], "left"
    )


def _tally(cells: DataFrame, size: int) -> DataFrame:
    """Sum expected tokens per source at the last three rates, and by domain at the current rate."""
    tokens = col("tokens")
    past_totals = (
        F.sum(col(rate_col) * tokens).alias(rate_col)
        for rate_col in ("earlier", "oldest")
    )
    expected_tokens = col("rate") * tokens
    domain_totals = _sum_by_domain(expected_tokens, "posteriors", size).alias("domains")
    by_source = cells.groupBy("pool", "supply", "target")
    return materialize(
        by_source.agg(F.sum(expected_tokens).alias("now"), *past_totals, domain_totals)
    )


def _optimize_rates(
    cells: DataFrame,
    supply: list[float],
    targets: list[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
    n_partitions: int,
) -> tuple[DataFrame, list[float]]:
    """Minimise the sum of (total - target)^2 / supply; return the rates and the domain totals.

    The lists have one entry per domain, and each cell has its source's ``supply`` and ``target``.
    With rates weighted by token count, the curvature is at most 2 (1 from the domains and 1 from
    the sources), so a step size of 1/2 is safe. The driver collects only the domain totals and
    flags for whether all sources have met their targets or converged.
    """

    def sources_close_to(reference_col: str, rel_tol: float) -> Column:
        is_close = _is_within_tolerance(
            F.abs(col("now") - col(reference_col)),
            col(reference_col),
            col("supply"),
            rel_tol,
        )
        return count_if(~is_close) == 0

    def domains_close_to(references: list[float], rel_tol: float) -> bool:
        rows = zip(totals, references, supply)
        return all(
            _is_within_tolerance(abs(current - reference), reference, tokens, rel_tol)
            for current, reference, tokens in rows
        )

    progress_aggs = (
        _sum_by_domain(lit(1.0), "domains", len(supply)),
        sources_close_to("target", tolerance),
        sources_close_to("earlier", tolerance / 20)
        & sources_close_to("oldest", tolerance / 20),
    )
    cells = cells.withColumns({"earlier": col("rate"), "oldest": col("rate")})
    sources = _tally(cells, len(supply)).coalesce(n_partitions)
    totals = prev_totals = sources.agg(*progress_aggs).first()[0]
    for step in range(max_steps):
        momentum = step / (step + 3)
        domain_gradients = [
            (current + momentum * (current - previous) - target) / (tokens or 1)
            for current, previous, target, tokens in zip(
                totals, prev_totals, targets, supply
            )
        ]
        gradient_array = array_literal(domain_gradients, "array<double>")
        lookahead = col("now") + momentum * (col("now") - col("earlier"))
        source_gradient = zeroifnull((lookahead - col("target")) / col("supply")).alias(
            "slope"
        )
        cells = _join_sources(
            cells,
            drop_size_estimate(sources.select("pool", source_gradient)),
            n_partitions,
        )
        gradient = total(
            transform("posteriors", lambda posterior, i: posterior * gradient_array[i])
        )
        gradient += col("slope")
        updated_rate = (
            col("rate") + momentum * (col("rate") - col("earlier")) - gradient / 2
        )
        projected_rate = least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))
        updates = {
            "oldest": col("earlier"),
            "earlier": col("rate"),
            "rate": projected_rate,
        }
        cells = materialize(cells.withColumns(updates).drop("slope")).coalesce(
            n_partitions
        )
        sources = _tally(cells, len(supply)).coalesce(n_partitions)
        oldest_totals, prev_totals = prev_totals, totals
        totals, sources_on_target, sources_converged = sources.agg(
            *progress_aggs
        ).first()
        if sources_on_target and domains_close_to(targets, tolerance):
            break
        if sources_converged and all(
            domains_close_to(past, tolerance / 20)
            for past in (prev_totals, oldest_totals)
        ):
            break
    return cells, totals


def _warn_on_missed_targets(totals: DataFrame, tolerance: float) -> None:
    """Warn if any ``expected`` total is outside the tolerance of its ``target``, however small."""
    abs_error = F.abs(col("expected") - col("target"))
    missed = totals.filter(
        ~_is_within_tolerance(abs_error, col("target"), col("supply"), tolerance)
    )
    worst = max_by(
        struct("expected", "target"), abs_error / greatest("expected", "target")
    )
    n_missed, worst = missed.agg(count("*"), worst).first()
    if n_missed:
        message = "The mixture misses a target, with %.0f tokens instead of %.0f; %d missed in all."
        LOG.warning(message, worst.expected, worst.target, n_missed)


def _is_within_tolerance(
    abs_error: Tokens, reference: Tokens, supply: Tokens, tolerance: float
) -> bool | Column:
    """Check whether ``abs_error`` is within tolerance for ``reference``.

    The absolute term scales with the group's own supply, because scaling it with the token budget
    would hide errors in small sources.
    """
    return abs_error <= tolerance * reference + tolerance**2 * supply
