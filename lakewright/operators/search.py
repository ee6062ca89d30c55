"""Exact top-k search without materializing the cross join of queries and corpus.

Each Spark task scores a block of queries against a block of the corpus and emits only the top k
hits per query. Scores are ranked at six decimal places, so that the order does not depend on
floating-point noise.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from lakewright.execution import create_local_dataframe, materialize, ensure_parallelism
from lakewright.functions.similarity import RANK_SCALE, Candidates, SimilarityMeasure
from lakewright.functions.sizes import MB
from lakewright.operators.keyed import join_per_key, top_n_per_key

# Maximum size of either side within a task, and therefore also the broadcast threshold.
BLOCK_BYTES = 32 * MB

CELL = "cell_no"

# Maps queries to their hits.
SearchFunction = Callable[[DataFrame], DataFrame]

# Given a query block, returns a function from a cell to the indices of the queries that probe it.
Router = Callable[[pa.Table], Callable[[int], np.ndarray]]

_FEATURE_COLUMNS = ("terms", "weights", "vector", "words")

# A block packed into one value gets this fraction of the block size, since a task holds several.
_PACKED_FRACTION = 1 / 4
# Minimum number of tasks that the corpus is split across for each query block.
_MIN_SPLITS = 4


@dataclass(frozen=True)
class TopKSearch:
    """Search for the ``k`` highest-scoring corpus rows per query.

    ``query_key`` identifies a query, and ``tiebreak`` names the corpus columns that break score
    ties. Results contain ``score``, ``rank`` and all non-feature columns from both sides, so those
    column names must not collide.
    """

    measure: SimilarityMeasure
    k: int
    query_key: Sequence[str]
    tiebreak: Sequence[str]
    block_bytes: int = BLOCK_BYTES

    def with_few_queries(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Search a large corpus, without shuffling it if the queries can be broadcast."""
        queries = materialize(queries)
        if not self._fits(queries):
            return self._in_one_cell(queries, materialize(corpus))
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )
        schema = _build_result_schema(queries, corpus)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._searcher(schema, pa.table(batch))(
                    broadcast_queries.value
                ).to_batches()

        return self.merge(corpus.mapInArrow(search_partition, schema))

    def index(self, corpus: DataFrame) -> SearchFunction:
        """Prepare a corpus for many queries, broadcasting it if it is small enough."""
        corpus = materialize(corpus)
        if not self._fits(corpus):
            return lambda queries: self._in_one_cell(materialize(queries), corpus)
        broadcast_corpus = corpus.sparkSession.sparkContext.broadcast(corpus.toArrow())

        def search(queries: DataFrame) -> DataFrame:
            schema = _build_result_schema(queries, corpus)

            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                search_block = self._searcher(schema, broadcast_corpus.value)
                for batch in batches:
                    yield from search_block(pa.table(batch)).to_batches()

            return ensure_parallelism(queries).mapInArrow(search_partition, schema)

        return search

    def within_cells(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Search only the corpus rows in a query's ``CELL``; a query may appear in several cells.

        Each side of a cell is split into blocks of bounded size, so a skewed cell is spread across
        many tasks. Term queries go only to blocks that contain one of their terms. There must be
        few enough cells to broadcast one row per cell.
        """
        block_counts = self._block_counts(queries, "_query_blocks").join(
            self._block_counts(corpus, "_corpus_blocks"), CELL
        )

        def assign_blocks(
            df: DataFrame, key: Sequence[str], block_column: str
        ) -> DataFrame:
            with_counts = df.join(broadcast(block_counts), CELL)
            return with_counts.withColumn(
                block_column, pmod(xxhash64(*key), f"{block_column}s")
            )

        def replicate_and_group(
            df: DataFrame, block_column: str, blocks: Column | None = None
        ) -> GroupedData:
            all_blocks = sequence(lit(0), col(f"{block_column}s") - 1)
            replicated = df.withColumn(
                block_column, explode(all_blocks if blocks is None else blocks)
            )
            # Re-alias the columns to avoid ambiguity when both sides derive from the same table.
            return replicated.toDF(*replicated.columns).groupBy(
                CELL, "_query_block", "_corpus_block"
            )

        query_blocks = assign_blocks(queries, self.query_key, "_query_block")
        corpus_blocks = assign_blocks(corpus, self.tiebreak, "_corpus_block")
        if self.measure.feature == "terms":
            left = replicate_and_group(
                self._with_holders(query_blocks, corpus_blocks),
                "_corpus_block",
                col("_holders"),
            )
        else:
            left = replicate_and_group(query_blocks, "_corpus_block")
        right = replicate_and_group(corpus_blocks, "_query_block")
        schema = _build_result_schema(queries.drop(CELL), corpus.drop(CELL))

        def search_block_pair(
            query_block: pa.Table, corpus_block: pa.Table
        ) -> pa.Table:
            return self._searcher(schema, corpus_block)(query_block)

        return self.merge(left.cogroup(right).applyInArrow(search_block_pair, schema))

    def across_cells(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        router: Router,
        cells: Sequence[int],
    ) -> DataFrame:
        """Search the ``cells`` that ``router`` selects for each query, however many there are.

        Rows are not replicated per cell, so shuffle and disk usage are linear in the input size.
        Each side is stored once, in blocks of bounded size clustered by ``CELL``. A task holds one
        query block and its running top-k hits, and streams through its split of the corpus blocks.
        Only cells probed by at least one query are read from the corpus.
        """

        def get_probed_cells(blocks: pa.Array) -> pa.Array:
            routes = (router(_unpack_block(block)) for block in blocks)
            cells_per_block = [
                [cell for cell in cells if len(get_query_indices(cell))]
                for get_query_indices in routes
            ]
            return pa.array(cells_per_block, pa.list_(pa.int32()))

        packed_bytes = self.block_bytes * _PACKED_FRACTION
        query_blocks, num_query_blocks = _pack_blocks(
            queries, self.query_key, "_queries", packed_bytes
        )
        probed_cells = arrow_udf(get_probed_cells, "array<int>")("_queries")
        query_blocks = materialize(query_blocks.withColumn("_reached", probed_cells))
        pruned_corpus = filter_to_query_cells(
            corpus, query_blocks.select(explode("_reached").alias(CELL))
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_splits = max(_MIN_SPLITS, math.ceil(parallelism / num_query_blocks))
        corpus_blocks, _ = _pack_blocks(
            pruned_corpus, self.tiebreak, "_corpus", packed_bytes, num_splits
        )
        corpus_blocks = materialize(
            corpus_blocks.withColumn("_held", array_distinct(f"_corpus.{CELL}"))
        )
        # This join needs no shuffle: a task buffers a right partition and streams a left partition.
        streamed = corpus_blocks.coalesce(num_splits).hint("shuffle_replicate_nl")
        pairs = streamed.join(query_blocks, arrays_overlap("_held", "_reached"))
        schema = _build_result_schema(queries.drop(CELL), corpus.drop(CELL))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_pairs = (
                tuple(map(_unpack_block, pair))
                for batch in batches
                for pair in zip(*batch.columns)
            )
            for query_block, group in groupby(block_pairs, itemgetter(0)):
                hits = self._sweep(
                    schema, query_block, map(itemgetter(1), group), router
                )
                yield from hits.to_batches()

        return self.merge(
            pairs.select("_queries", "_corpus").mapInArrow(search_partition, schema)
        )

    def merge(self, partial_hits: DataFrame) -> DataFrame:
        """Re-rank hits from separate parts of the corpus and keep the top k per query."""
        quantized_score = floor(col("score") * RANK_SCALE + 0.5)
        order = [quantized_score.desc(), *self.tiebreak]
        return top_n_per_key(
            partial_hits.drop("rank"), self.query_key, order, self.k, "rank"
        )

    def _in_one_cell(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        return self.within_cells(
            *(df.withColumn(CELL, lit(0)) for df in (queries, corpus))
        )

    def _fits(self, df: DataFrame) -> bool:
        return (
            df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
        ) <= self.block_bytes

    def _block_counts(self, df: DataFrame, count_column: str) -> DataFrame:
        num_blocks = ceil(F.sum(_estimate_row_bytes(df)) / self.block_bytes)
        return df.groupBy(CELL).agg(num_blocks.alias(count_column))

    def _with_holders(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return the queries that share a term with the corpus, with the matching block IDs."""
        term = explode("terms").alias("_term")
        key = [CELL, *self.query_key]
        postings = corpus.select(CELL, "_corpus_block", term).groupBy(CELL, "_term")
        blocks_by_term = postings.agg(collect_set("_corpus_block").alias("_blocks"))
        matches = join_per_key(
            queries.select(*key, term), blocks_by_term, [CELL, "_term"]
        )
        matches = matches.select(*key, explode("_blocks").alias("_block")).groupBy(key)
        return join_per_key(
            queries, matches.agg(collect_set("_block").alias("_holders")), key
        )

    def _sweep(
        self,
        schema: StructType,
        queries: pa.Table,
        blocks: Iterable[pa.Table],
        router: Router,
    ) -> pa.Table:
        """Scan corpus blocks cell by cell and return the top-k hits for a query block."""
        get_query_indices = router(queries)
        thresholds = np.full(len(queries), self.measure.floor)
        queries = queries.append_column("_row", pa.array(np.arange(len(queries))))
        schema = StructType([*schema]).add("_row", "long")
        hits = [to_arrow_schema(schema).empty_table()]
        for block in blocks:
            cells = block[CELL].to_numpy()
            for cell in np.unique(cells):
                if len(query_indices := get_query_indices(cell)):
                    search_block = self._searcher(schema, block.filter(cells == cell))
                    hits.append(
                        search_block(
                            queries.take(query_indices), thresholds[query_indices]
                        )
                    )
                if sum(map(len, hits)) > 2 * self.k * len(queries):
                    hits = [self._leaders(hits)]
                    kth_hits = hits[0].filter(hits[0]["rank"].to_numpy() == self.k)
                    # Prune later hits that cannot at least tie the k-th best at six decimal places.
                    min_scores = kth_hits["score"].to_numpy() - 2 / RANK_SCALE
                    np.maximum.at(thresholds, kth_hits["_row"].to_numpy(), min_scores)
        return self._leaders(hits).drop_columns("_row")

    def _leaders(self, partial_hits: Sequence[pa.Table]) -> pa.Table:
        """Merge hits within a task, like :meth:`merge`, for queries identified by ``_row``."""
        hits = pa.concat_tables(partial_hits).combine_chunks()
        negated_scores = pa.array(
            -np.floor(hits["score"].to_numpy() * RANK_SCALE + 0.5)
        )
        order = [(name, "ascending") for name in ("_row", "_lack", *self.tiebreak)]
        hits = (
            hits.append_column("_lack", negated_scores)
            .sort_by(order)
            .drop_columns("_lack")
        )
        ranks = _ranks(hits["_row"].to_numpy())
        ranked = hits.set_column(
            hits.column_names.index("rank"), "rank", [ranks.astype(np.int32)]
        )
        return ranked.filter(ranks <= self.k)

    def _searcher(
        self, schema: StructType, corpus: pa.Table
    ) -> Callable[..., pa.Table]:
        """Prepare a corpus block and return a function that finds its top-k rows for a query block.

        The function optionally takes per-query thresholds that a hit's score must exceed.
        """
        arrow_schema = to_arrow_schema(schema)
        if not len(corpus):
            return lambda *_: arrow_schema.empty_table()
        corpus = corpus.sort_by([(name, "ascending") for name in self.tiebreak])
        scorer = self.measure.prepare(corpus)

        def search_block(
            queries: pa.Table, thresholds: np.ndarray | float = self.measure.floor
        ) -> pa.Table:
            candidate_batches = scorer(queries, self.k) if len(queries) else []
            thresholds = np.broadcast_to(thresholds, len(queries))
            top_hits = [
                _select_top_k(batch, self.k, thresholds[batch[0]])
                for batch in candidate_batches
            ]
            if not top_hits:
                return arrow_schema.empty_table()
            query_indices, corpus_indices, scores, ranks = map(
                np.concatenate, zip(*top_hits)
            )
            columns = {"score": scores, "rank": ranks}
            for table, indices in ((queries, query_indices), (corpus, corpus_indices)):
                output_columns = [
                    name for name in table.column_names if name in schema.names
                ]
                columns |= {name: table[name].take(indices) for name in output_columns}
            return pa.table(columns, arrow_schema)

        return search_block


def filter_to_query_cells(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """Filter the corpus to the queries' cells, with a predicate that allows partition pruning."""
    cell_ids = [str(cell) for (cell,) in queries.select(CELL).distinct().collect()]
    return corpus.where(f"{CELL} in ({','.join(cell_ids) or -1})")


def _pack_blocks(
    df: DataFrame,
    key: Sequence[str],
    output_column: str,
    block_bytes: float,
    multiple: int = 1,
) -> tuple[DataFrame, int]:
    """Pack rows into evenly sized blocks, and return the blocks and their count.

    Each block is an array in ``output_column``, in its own partition. Cells are concatenated in
    order and split evenly, so small cells share a block and a large cell spans several. The block
    count is divisible by ``multiple``.
    """
    cell_sizes = sorted(df.groupBy(CELL).agg(F.sum(_estimate_row_bytes(df))).collect())
    *starts, total_bytes = accumulate((size for _, size in cell_sizes), initial=0)
    num_blocks = multiple * max(1, math.ceil(total_bytes / block_bytes / multiple))
    cell_ranges = [
        (cell, size, start) for (cell, size), start in zip(cell_sizes, starts)
    ]
    cell_ranges = create_local_dataframe(
        df.sparkSession, cell_ranges, f"{CELL} int, _size bigint, _start bigint"
    )
    offset = col("_start") + pmod(xxhash64(*key), "_size")
    block_id = floor(offset / (total_bytes // num_blocks + 1)).cast("int")
    with_block_id = df.join(broadcast(cell_ranges), CELL).select(
        *df.columns, block_id.alias("_block")
    )
    blocks = with_block_id.repartitionById(num_blocks, "_block").groupBy("_block")
    return (
        blocks.agg(collect_list(struct(*df.columns)).alias(output_column)).select(
            output_column
        ),
        num_blocks,
    )


def _unpack_block(block: pa.ListScalar) -> pa.Table:
    return pa.Table.from_struct_array(block.values)


def _ranks(indices: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each sorted index within its run of equal values."""
    return np.arange(1, len(indices) + 1) - np.searchsorted(indices, indices)


def _select_top_k(
    candidates: Candidates, k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, corpus index, score and rank of each query's top ``k`` candidates.

    Ties go to the lower corpus index.
    """
    query_indices, corpus_indices, scores = (
        values[candidates[2] > thresholds] for values in candidates
    )
    order = np.lexsort((-np.floor(scores * RANK_SCALE + 0.5), query_indices))
    ranks = _ranks(query_indices)
    top_k = order[ranks <= k]
    return query_indices[top_k], corpus_indices[top_k], scores[top_k], ranks[ranks <= k]


def _build_result_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    fields = [
        field
        for field in (*queries.schema, *corpus.schema)
        if field.name not in _FEATURE_COLUMNS
    ]
    return StructType(fields).add("score", "double").add("rank", "integer").toNullable()


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row in bytes."""
    size = lit(8 * len(df.columns))
    for field in df.schema:
        if field.name in ("weights", "vector"):
            size += 8 * F.size(field.name)
        elif isinstance(field.dataType, StringType | ArrayType | StructType):
            size += 2 * coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size
