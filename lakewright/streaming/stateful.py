"""Order-dependent keyed state: counters, count windows, reordering and deduplication.

The operators run in ``foreachBatch``. A per-key state function would send all rows for a hot key
to a single Python worker, so row numbers are assigned with regular distributed operators instead.
Each batch writes only its own keys and rows rather than rewriting those of earlier batches.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from lakewright.execution import cached, create_local_dataframe, run_concurrently
from lakewright.lake import Lake
from lakewright.operators.keyed import (
    first_per_key,
    row_number_per_key,
    union_all,
    semi_join,
)
from lakewright.streaming.sinks import (
    BatchChangelog,
    BatchTable,
    create_multi_table_sink,
)


class KeyedCounter:
    """Assigns consecutive row numbers per key across micro-batches."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        output_column: str,
    ):
        self._counts = BatchChangelog(lake, f"{name}__counts", self._sum)
        self._keys = keys
        self._order = order_by
        self._column = output_column

    def number(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add per-key row numbers, offset by the counts from earlier batches."""
        self._counts.fold_before(batch_id)
        previous_counts_df = self._counts.before(batch_id)
        if previous_counts_df is not None:
            previous_counts_df = semi_join(previous_counts_df, df, self._keys)
        return row_number_per_key(
            df, self._keys, self._order, self._column, previous_counts_df
        )

    def advance(self, df: DataFrame, batch_id: int) -> None:
        """Write this batch's per-key row counts to the changelog."""
        increments_df = df.select(*self._keys, lit(1).cast("long").alias(self._column))
        self._counts.write(self._sum(increments_df), batch_id)

    def _sum(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self._keys).agg(
            F.sum(self._column).alias(self._column)
        )


class RunningCount:
    """Writes each row with ``running_count``, the cumulative row count for its key."""

    def __init__(
        self, lake: Lake, name: str, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._spark = lake.spark
        self._output = BatchTable(lake, name)
        self._counter = KeyedCounter(lake, name, keys, order_by, "running_count")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self._spark,
            partial(
                self._output.write, self._counter.number(batch_df, batch_id), batch_id
            ),
            partial(self._counter.advance, batch_df, batch_id),
        )


class CountWindows:
    """Writes aggregates for each complete tumbling window of ``size`` rows per key.

    ``aggregations`` may reference ``row_no``, the row number within a key. Rows in windows that
    span multiple batches stay in a changelog until the first compaction after the window completes.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        size: int,
        aggregations: Sequence[Column],
    ):
        self._output = BatchTable(lake, name)
        self._begun = BatchChangelog(lake, f"{name}__begun", self._still_open)
        self._counter = KeyedCounter(lake, name, keys, order_by, "row_no")
        self._window = [*keys, "window_no"]
        self._size, self._measures = size, aggregations

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counter.advance(batch_df, batch_id)
        self._begun.fold_before(batch_id)
        numbered_df = self._counter.number(batch_df, batch_id)
        windowed_df = numbered_df.withColumn(
            "window_no", ceil(col("row_no") / self._size)
        )
        df = windowed_df.withColumn("_is_new", lit(True))
        if (buffered_df := self._begun.before(batch_id)) is not None:
            df = union_all([df, semi_join(buffered_df, windowed_df, self._window)])
        count_columns = {"_rows": self._count("*"), "_new_rows": self._count("_is_new")}
        with cached(df.withColumns(count_columns)) as df:
            complete_df = df.filter(col("_rows") == self._size)
            self._output.write(
                complete_df.groupBy(*self._window).agg(*self._measures), batch_id
            )
            cross_batch_df = df.filter(col("_is_new") & (col("_new_rows") < self._size))
            self._begun.write(cross_batch_df.drop("_is_new", *count_columns), batch_id)

    def _count(self, column: str) -> Column:
        return count(column).over(Window.partitionBy(*self._window))

    def _still_open(self, changelog_df: DataFrame) -> DataFrame:
        counted_df = changelog_df.withColumn("_rows", self._count("*"))
        return counted_df.filter(col("_rows") < self._size).drop("_rows")


class ReorderBuffer:
    """Buffers rows for ``allowed_lateness`` and writes each key's rows in event-time order.

    Batches must be ordered by ``arrival_column``, which drives a global watermark, so idle keys
    are flushed too. Rows that arrive more than ``allowed_lateness`` after their event time go to
    the ``<name>_too_late`` table. Rows with a null key or event time only advance the watermark.

    Each buffered row is written to a changelog once. A batch reads back only the event-time range
    between the previous watermark and the current one.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        arrival_column: str,
        allowed_lateness: timedelta,
    ):
        self._spark = lake.spark
        self._output = BatchTable(lake, name)
        self._too_late = BatchTable(lake, f"{name}_too_late")
        self._held = partial(BatchChangelog, lake, f"{name}__held")
        self._clocks = BatchChangelog(lake, f"{name}__clocks", self._latest)
        self._counter = KeyedCounter(lake, name, keys, order_by, "seq_no")
        self._required = [*keys, order_by[0]]
        self._event_time = col(order_by[0])
        self._arrival = col(arrival_column)
        self._delay = allowed_lateness

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_micros, current_micros = self._clock_around(batch_df, batch_id)
        was_ready = self._due_at(previous_micros)
        is_ready = self._due_at(current_micros)
        buffer = self._held(fold=lambda df: df.filter(~was_ready))
        buffer.fold_before(batch_id)
        valid_df = batch_df.dropna(subset=self._required)
        is_on_time = self._arrival <= self._event_time + self._delay
        ready_df = valid_df.filter(is_on_time & is_ready)
        if (buffered_df := buffer.before(batch_id)) is not None:
            ready_df = ready_df.unionByName(buffered_df.filter(is_ready & ~was_ready))
        run_concurrently(
            self._spark,
            partial(
                self._output.write, self._counter.number(ready_df, batch_id), batch_id
            ),
            partial(self._counter.advance, ready_df, batch_id),
            partial(buffer.write, valid_df.filter(is_on_time & ~is_ready), batch_id),
            partial(self._too_late.write, valid_df.filter(~is_on_time), batch_id),
            partial(
                self._clocks.write,
                create_local_dataframe(self._spark, [(current_micros,)], "micros long"),
                batch_id,
            ),
        )

    def _clock_around(self, batch_df: DataFrame, batch_id: int) -> Row:
        """Return the max arrival time (epoch microseconds or None) before and after this batch."""
        self._clocks.fold_before(batch_id)
        arrivals_df = batch_df.select(unix_micros(self._arrival).alias("micros"))
        arrivals_df = arrivals_df.withColumn("before", lit(None).cast("long"))
        if (previous_df := self._clocks.before(batch_id)) is not None:
            arrivals_df = arrivals_df.unionByName(
                previous_df.withColumn("before", col("micros"))
            )
        return arrivals_df.agg(F.max("before"), F.max("micros")).first()

    def _due_at(self, max_arrival_micros: int | None) -> Column:
        if max_arrival_micros is None:
            return lit(False)
        return (
            self._event_time < timestamp_micros(lit(max_arrival_micros)) - self._delay
        )

    @staticmethod
    def _latest(arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.agg(F.max("micros").alias("micros"))


def create_dedup_sink(
    stream_df: DataFrame, lake: Lake, name: str, id_column: str, arrival_column: str
) -> DataStreamWriter:
    """Create a sink that keeps the first record per ID and drops duplicates, however late.

    Spark's state store tracks seen IDs and flags the new ones in each batch, which avoids scanning
    the history. It cannot identify the earliest record within a batch, so the sink selects it.
    """
    new_ids_df = (
        stream_df.select(id_column).dropDuplicates().withColumn("_is_new", lit(True))
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        earliest_df = first_per_key(
            batch_df.filter("_is_new is null"), [id_column], [arrival_column]
        )
        return semi_join(earliest_df, batch_df.filter("_is_new"), [id_column]).drop(
            "_is_new"
        )

    return create_multi_table_sink(
        stream_df.unionByName(new_ids_df, allowMissingColumns=True),
        lake,
        {name: deduplicate_batch},
    )
