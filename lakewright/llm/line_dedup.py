"""Line-level deduplication using a suffix array over line ids, keeping first occurrences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lakewright.execution import materialize
from lakewright.functions.logic import let
from lakewright.llm.corpus import join_result_fields, select_keyed_texts
from lakewright.llm.suffix_array import (
    lcp_intervals,
    with_global_rank,
    build_suffix_array,
)

# Match a newline only before a non-blank line, so blank lines stay attached to the preceding line.
LINE_BREAK = r"\n(?![ \t\r]*+(?:\n|\z))"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 20, min_docs: float = 10
) -> DataFrame:
    """Deduplicate runs of ``min_lines`` or more lines in ``text``, keeping the first occurrence.

    A single duplicate line is also removed if it has at least ``min_chars`` characters or appears
    in at least ``min_docs`` documents, which drops short footers but keeps rare short lines. Set
    ``min_docs`` to ``math.inf`` if common short lines are content, like "}" in code. Occurrences are
    ordered by ``doc_id``, then line number. Lines are trimmed and compared by a 96-bit hash. Blank
    lines are not counted and are kept or removed with the preceding line. No UDFs are used.

    Adds ``n_lines``, ``n_removed`` and ``repeated_runs``. The latter lists the removed maximal
    repeats, which may overlap. Each has a zero-based line range from ``start`` to ``end`` (exclusive),
    an occurrence count ``copies``, and its first occurrence's ``first_doc_id`` and ``first_line``.

    Null and empty texts have no lines and are left unchanged. Rows with a null id cannot be ordered
    and are also left unchanged. A text becomes empty if all its lines are removed. Long texts are
    not truncated. Duplicate rows count as one document and get identical results; different texts
    with the same id are ordered by hash. Empty input gives empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive.")
    suffixes = build_suffix_array(_encode_repeated_lines(docs, min_chars, min_docs))
    is_removable_alone = col("symbol") % 2 == 1
    depths = when(is_removable_alone, lit(sorted({1, min_lines}))).otherwise(
        lit([min_lines])
    )
    occurrences = lcp_intervals(suffixes.withColumn("depth", explode(depths)))
    duplicates = occurrences.filter(struct("doc", "at") != col("first"))
    return join_result_fields(
        docs, _find_maximal_runs(duplicates), lambda row: _remove_runs(row.runs)
    )


def _split_lines() -> Column:
    return when(col("text") != "", split("text", LINE_BREAK)).otherwise(array())


def _encode_repeated_lines(
    docs: DataFrame, min_chars: int, min_docs: float
) -> DataFrame:
    """Encode repeated lines as ``(doc, at, symbol)``; long or common lines get odd symbols.

    A repeated run cannot contain a unique line, so unique lines are dropped, leaving gaps.
    """
    exploded = select_keyed_texts(docs).select(
        "doc", posexplode_outer(_split_lines()).alias("at", "line")
    )
    exploded = exploded.withColumn("line", btrim("line", lit(" \t\r\n")))
    key_cols = {
        "wide_hash": xxhash64("line"),
        "narrow_hash": F.hash("line"),
        "is_long": length(left("line", lit(min_chars))) >= min_chars,
    }
    lines = materialize(
        exploded.filter("line != ''").withColumns(key_cols).drop("line")
    )
    n_occurrences = count("*").alias("count")
    is_common = (count_distinct("doc") >= min_docs).alias("goes_alone")
    short_lines = (
        lines.filter("not is_long").groupBy(*key_cols).agg(n_occurrences, is_common)
    )
    long_lines = (
        lines.filter("is_long")
        .groupBy(*key_cols)
        .agg(n_occurrences, lit(True).alias("goes_alone"))
    )
    alphabet = with_global_rank(
        short_lines.unionByName(long_lines).filter("count > 1"), *key_cols
    )
    symbol = (2 * col("rank") + col("goes_alone").cast("int")).alias("symbol")
    return lines.join(alphabet, list(key_cols)).select("doc", "at", symbol).distinct()


def _find_maximal_runs(duplicates: DataFrame) -> DataFrame:
    """Return ``(doc, runs)`` with sorted duplicate runs, excluding any contained in another run."""
    runs = duplicates.withColumn("end", col("at") + col("shared"))
    doc_window = Window.partitionBy("doc").orderBy("at", desc("end"))
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn("reached", coalesce(prev_max_end, lit(0)))
    run = struct(
        col("at").alias("start"),
        "end",
        "copies",
        col("first.doc.id").alias("first_doc_id"),
        col("first.at").alias("first_line"),
    )
    maximal_runs = runs.filter(col("end") > col("reached"))
    return maximal_runs.groupBy("doc").agg(sort_array(collect_list(run)).alias("runs"))


def _remove_runs(runs: Column) -> Column:
    """Keep only the lines outside ``runs`` and return the result columns as a struct."""
    runs = coalesce(runs, array())

    def build_result(lines: Column) -> Column:
        retained_slices = zip_with(
            array_prepend(runs["end"], 0),
            array_append(runs["start"], size(lines)),
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )
        return let(
            flatten(retained_slices),
            lambda retained_lines: struct(
                when(col("text").isNotNull(), array_join(retained_lines, "\n")).alias(
                    "text"
                ),
                size(lines).cast("long").alias("n_lines"),
                (size(lines) - size(retained_lines)).cast("long").alias("n_removed"),
                runs.alias("repeated_runs"),
            ),
        )

    return let(_split_lines(), build_result)
