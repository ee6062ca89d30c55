"""Detection of line items, with their quantity and unit, using a model trained on labelled emails.

Every number followed by a word is a candidate quantity and unit. A naive Bayes model classifies
each candidate from its surrounding tokens. Training only needs counts, so it is a single
aggregation and produces the same model regardless of partitioning.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    substring,
    transform,
    when,
    xxhash64,
)

from lakewright.execution import materialize
from lakewright.functions.casts import parse_quantity
from lakewright.operators.keyed import first_per_key, join_per_key

# Number of feature hashing buckets. Caps the model size so that it can be broadcast.
FEATURE_BUCKETS = 2**18

# Context token offsets: negative is before the candidate's number, positive is after its unit.
CONTEXT_OFFSETS = (-3, -2, -1, 1, 2)

_TOKEN = r"[0-9]+(?:[.,][0-9]+)?|\p{L}+|\S"
_SMOOTHING = 0.1
_LINE_KEY = ("tender_id", "line_no")


class LineModel(NamedTuple):
    """A trained naive Bayes model: feature weights, prior log odds and a word-to-unit mapping."""

    weights: DataFrame
    bias: float
    units: DataFrame


def _extract_quantity_candidates(lines: DataFrame) -> DataFrame:
    """Return a row per number followed by a word, with ``qty``, ``unit_word`` and ``features``."""
    token_pos = col("place")
    shapes = col("_shapes")

    def shape_at(position: Column) -> Column:
        return coalesce(get(shapes, position), lit(""))

    def is_number(token: Column) -> Column:
        return substring(token, 1, 1).between("0", "9")

    def to_token_shape(token: Column) -> Column:
        return when(is_number(token), "0").otherwise(token)

    # Allow one separator token, such as a table's pipe, between a number and its unit.
    unit_pos = when(shape_at(token_pos + 1).rlike(r"^\p{L}"), token_pos + 1).otherwise(
        token_pos + 2
    )
    context = [
        shape_at((token_pos if offset < 0 else col("_unit_place")) + offset)
        for offset in CONTEXT_OFFSETS
    ]
    raw_features = [
        col("unit_word"),
        shape_at(token_pos + 1),
        shape_at(lit(0)),
        *context,
    ]
    hashed_features = [
        pmod(xxhash64(lit(index), feature), lit(FEATURE_BUCKETS))
        for index, feature in enumerate(raw_features)
    ]
    return (
        lines.withColumn(
            "_tokens", regexp_extract_all(lower("source_line"), lit(_TOKEN), 0)
        )
        .withColumn("_shapes", transform("_tokens", to_token_shape))
        .select(
            *lines.columns, shapes, posexplode_outer("_tokens").alias("place", "_token")
        )
        .filter(is_number(col("_token")))
        .withColumn("_unit_place", unit_pos)
        .withColumn("unit_word", shape_at(col("_unit_place")))
        .filter(col("unit_word").rlike(r"^\p{L}"))
        .select(
            *lines.columns,
            token_pos,
            parse_quantity(col("_token")).alias("qty"),
            "unit_word",
            array(*hashed_features).alias("features"),
        )
    )


def fit_line_model(lines: DataFrame) -> LineModel:
    """Train on all lines of the labelled emails, each with its ``source_line`` and ``labels``."""
    matched_label = get(F.filter("labels", lambda label: label.qty == col("qty")), 0)
    candidates = materialize(
        _extract_quantity_candidates(lines).select(
            "unit_word", "features", matched_label.unit.alias("unit")
        )
    )
    is_positive = col("unit").isNotNull()
    class_counts = [
        count_if(is_positive).alias("requests"),
        count_if(~is_positive).alias("others"),
    ]
    num_positive, num_negative = (
        count + 1 for count in candidates.agg(*class_counts).first()
    )

    # Smooth in proportion to the class priors to shrink the weights of rare features toward zero.
    positive_prior = num_positive / (num_positive + num_negative)
    positive_likelihood = (col("requests") + _SMOOTHING * positive_prior) / num_positive
    negative_likelihood = (
        col("others") + _SMOOTHING * (1 - positive_prior)
    ) / num_negative
    feature_counts = (
        candidates.withColumn("feature", explode("features"))
        .groupBy("feature")
        .agg(*class_counts)
    )
    weights = feature_counts.select(
        "feature", log(positive_likelihood / negative_likelihood).alias("weight")
    )

    unit_counts = candidates.filter(is_positive).groupBy("unit_word", "unit").count()
    units = first_per_key(unit_counts, ["unit_word"], [desc("count"), "unit"]).drop(
        "count"
    )
    return LineModel(weights, math.log(num_positive / num_negative), units)


def detect_line_items(lines: DataFrame, model: LineModel) -> DataFrame:
    """Return the predicted line items, indexed by ``item_idx``, with their most likely quantity."""
    # Scale weights to integers because floating-point sums depend on the order of addition.
    scaled_weight = F.round(coalesce("weight", lit(0.0)) * 1000).cast("long")
    scored = (
        join_per_key(_extract_quantity_candidates(lines), model.units, ["unit_word"])
        .withColumn("feature", explode_outer("features"))
        .join(broadcast(model.weights), "feature", "left")
        .groupBy(*_LINE_KEY, "source_line", "place", "qty", "unit")
        .agg(F.sum(scaled_weight).alias("evidence"))
        .filter(col("evidence") / 1000 + model.bias > 0)
        .repartition("tender_id")
    )
    best = first_per_key(scored, _LINE_KEY, [desc("evidence"), "place"])
    item_idx = row_number().over(Window.partitionBy("tender_id").orderBy("line_no")) - 1
    return best.select(
        "tender_id", item_idx.alias("item_idx"), "source_line", "qty", "unit"
    )
