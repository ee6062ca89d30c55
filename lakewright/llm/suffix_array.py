"""A distributed suffix array with its longest-common-prefix (LCP) array and intervals.

Built entirely from joins, sorts and aggregations. To avoid skew, ranks are assigned to distinct
keys in range partitions, so even a symbol that makes up a third of the input is a single key.
Window functions are partitioned by document or by block of the array.
"""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    floor,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from lakewright.llm.corpus import materialize_with_shuffle_cleanup
from lakewright.llm.expressions import array_literal
from lakewright.operators.keyed import join_per_key

# Low bits of monotonically_increasing_id() that hold the row number; the rest hold the partition id.
ROW_BITS = 33


def with_global_rank(df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``rank`` column ordered by ``keys``, which must be unique. Ranks are not consecutive."""
    return df.orderBy(*keys).withColumn("rank", monotonically_increasing_id())


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of ``(doc, at, symbol)`` by prefix doubling; symbols must be non-negative.

    A suffix stops at the end of its document or at a gap in ``at``. Adds ``length``, ``index``
    (zero-based position in the array), ``block`` (id of its range partition) and ``lcp`` (length of
    the prefix shared with the previous suffix).
    """
    suffixes = _with_sorted_index(_rank_by_prefix_doubling(symbols))
    joined = suffixes.join(_compute_adjacent_lcp(suffixes), "index", "left")
    symbol = col("ranks")[0].alias("symbol")
    lcp = coalesce("lcp", lit(0)).alias("lcp")
    return joined.select("doc", "at", symbol, "length", "index", "block", lcp)


def lcp_intervals(suffixes: DataFrame) -> DataFrame:
    """Group ``build_suffix_array`` rows into maximal intervals that share ``depth`` leading symbols.

    ``depth`` is an extra input column; suffixes with the same first symbol must have the same
    depths. Returns ``(doc, at)`` for each suffix in a non-singleton interval, with the interval's
    size (``copies``), first occurrence (``first``) and longest common prefix length (``shared``).
    """
    is_interval_start = col("lcp") < col("depth")
    latest_start = F.max(when(is_interval_start, col("index")))
    df = suffixes.filter("length >= depth")
    block_keys = ["depth", "symbol", "block"]
    # An interval's id is the index of its first row, which may be in an earlier block.
    block_window = Window.partitionBy("depth", "symbol").orderBy("block")
    previous_start = F.max("last").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = df.groupBy(block_keys).agg(latest_start.alias("last"))
    carryover = carryover.select(*block_keys, previous_start.alias("carried")).dropna()
    df = df.withColumn(
        "opened", latest_start.over(Window.partitionBy(block_keys).orderBy("index"))
    )
    df = df.join(carryover, block_keys, "left").withColumn(
        "interval", coalesce("opened", "carried")
    )
    df = materialize_with_shuffle_cleanup(
        df.select("doc", "at", "lcp", "depth", "interval")
    )
    intervals = df.groupBy("depth", "interval").agg(
        count("*").alias("copies"),
        F.min(struct("doc", "at")).alias("first"),
        F.min(when(~is_interval_start, col("lcp"))).alias("shared"),
    )
    members = join_per_key(df, intervals.filter("copies > 1"), ["depth", "interval"])
    return members.select("doc", "at", "copies", "first", "shared")


def _rank_by_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Return ``(doc, at, length, ranks)``; ``ranks[k]`` ranks a suffix's first ``2**k`` symbols.

    A contiguous segment is excluded from further iterations once the prefix length covers it.
    """
    doc_window = Window.partitionBy("doc").orderBy("at")
    segment_window = Window.partitionBy("doc", "stretch")
    df = symbols.withColumn(
        "stretch", col("at") - row_number().over(doc_window)
    ).select(
        "doc",
        "at",
        (F.max("at").over(segment_window) - col("at") + 1).alias("length"),
        count("*").over(segment_window).alias("extent"),
        array(col("symbol").cast("long")).alias("ranks"),
    )

    def with_rank_pairs(df: DataFrame, step: int) -> DataFrame:
        head = element_at("ranks", -1)
        tail = when(col("length") > step, lead(head, step).over(doc_window)).otherwise(
            -1
        )
        return materialize_with_shuffle_cleanup(
            df.withColumns({"head": head, "tail": tail})
        )

    df, step, finished_dfs = with_rank_pairs(df, 1), 1, []
    max_segment_length = df.agg(F.max("extent")).first()[0] or 0
    while step < max_segment_length:
        finished_dfs.append(df.filter(col("extent") <= step))
        df = df.filter(col("extent") > step)
        ranked_pairs = with_global_rank(
            df.select("head", "tail").distinct(), "head", "tail"
        )
        df = df.join(ranked_pairs, ["head", "tail"])
        df = df.withColumn("ranks", array_append("ranks", col("rank"))).drop("rank")
        step *= 2
        df = with_rank_pairs(df, step)
    return reduce(DataFrame.unionByName, finished_dfs, df).select(
        "doc", "at", "length", "ranks"
    )


def _with_sorted_index(suffixes: DataFrame) -> DataFrame:
    """Sort by ``ranks`` and assign consecutive indices using per-partition row counts."""
    ordered = materialize_with_shuffle_cleanup(
        with_global_rank(suffixes, "ranks", "doc", "at")
    )
    partition_id = shiftright("rank", ROW_BITS).cast("int")
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    index = (
        array_literal(list(offsets), "array<long>")[partition_id]
        + col("rank") % 2**ROW_BITS
    )
    return ordered.withColumns({"index": index, "block": partition_id}).drop("rank")


def _compute_adjacent_lcp(suffixes: DataFrame) -> DataFrame:
    """Return ``(index, lcp)`` for suffixes that share their first symbol with the previous suffix.

    The highest level at which two suffixes have equal ranks gives a common prefix of power-of-two
    length. Both advance by that length and are compared again, taking one iteration per LCP bit.
    """

    def select_side(side: str, index: Column) -> DataFrame:
        location = struct("doc", "at", "length").alias(side)
        return suffixes.select(
            index.alias("index"), location, col("ranks").alias(f"{side}_ranks")
        )

    def advance_side(pairs: DataFrame, side: str) -> DataFrame:
        ranks = suffixes.select("doc", "at", col("ranks").alias(f"{side}_ranks"))
        join_keys = {"doc": col(side)["doc"], "at": col(side)["at"] + col("lcp")}
        return pairs.withColumns(join_keys).join(ranks, ["doc", "at"])

    pairs = select_side("own", col("index")).join(
        select_side("other", col("index") + 1), "index"
    )
    pairs = pairs.filter("own_ranks[0] = other_ranks[0]").withColumn("lcp", lit(0))
    max_lcp = least("own.length", "other.length")
    rank_matches = zip_with(
        "own_ranks", "other_ranks", lambda left, right: left == right
    )
    stride = floor(
        F.pow(lit(2), size(F.filter(rank_matches, lambda is_match: is_match)) - 1)
    )
    lcp = least(col("lcp") + stride, max_lcp).cast("int")
    can_extend = ((stride > 1) & (lcp < max_lcp)).alias("more")
    finished_dfs = []
    while True:
        pairs = materialize_with_shuffle_cleanup(
            pairs.select("index", "own", "other", can_extend, lcp.alias("lcp"))
        )
        finished_dfs.append(pairs.filter("not more").select("index", "lcp"))
        pairs = pairs.filter("more")
        if not pairs.count():
            return reduce(DataFrame.union, finished_dfs)
        pairs = advance_side(advance_side(pairs, "own"), "other")
