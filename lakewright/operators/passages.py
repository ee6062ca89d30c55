"""Text chunking, top-k chunk retrieval and context assembly for question answering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from lakewright.functions.models import Embedder, embed
from lakewright.functions.similarity import POSITIVE_COSINE, WORD_SET_COSINE
from lakewright.functions.text import words
from lakewright.operators.search import TopKSearch

CHUNK_WORDS = 200
OVERLAP_WORDS = 40


def chunk_texts(
    df: DataFrame,
    column: str = "text",
    size: int = CHUNK_WORDS,
    overlap: int = OVERLAP_WORDS,
) -> DataFrame:
    """Split a text column into overlapping word chunks that cover the full text, one per row."""
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be at least 0 and less than the chunk size.")
    other_columns = [name for name in df.columns if name != column]
    word_count = array_size("_words")
    # Skip a trailing chunk that would be fully contained in the previous one.
    max_offset = greatest(word_count - overlap - 1, lit(0))
    offsets = when(word_count > 0, sequence(lit(0), max_offset, lit(size - overlap)))
    return (
        df.select(*other_columns, words(column).alias("_words"))
        .select("*", posexplode(offsets).alias("chunk_no", "first_word"))
        .select(
            *other_columns,
            "chunk_no",
            "first_word",
            least(word_count - col("first_word"), lit(size)).alias("word_count"),
            concat_ws(" ", F.slice("_words", col("first_word") + 1, size)).alias(
                "chunk_text"
            ),
        )
    )


def retrieve_chunks(
    questions: DataFrame,
    chunks: DataFrame,
    question_key: str,
    chunk_key: Sequence[str],
    k: int = 5,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Return the ``k`` chunks most similar to each question's ``text``, with ``score`` and ``rank``.

    Without an embedder, texts are compared as sets of lowercase words.
    """
    valid_questions = questions.dropna(subset=["text"])
    measure = WORD_SET_COSINE if embedder is None else POSITIVE_COSINE
    query, passage = (
        (lower(column) if embedder is None else embed(column, embedder)).alias(
            measure.feature
        )
        for column in ("text", "chunk_text")
    )
    search = TopKSearch(measure, k, [question_key], chunk_key)
    return search.with_few_queries(
        valid_questions.select(question_key, query), chunks.select("*", passage)
    )


def build_context(
    questions: DataFrame, hits: DataFrame, question_key: str, word_budget: int
) -> DataFrame:
    """Add each question's top-ranked hits within the word budget, as ``chunks`` and ``context``."""
    cumulative_words = F.sum("word_count").over(
        Window.partitionBy(question_key).orderBy("rank")
    )
    detail_columns = [
        name for name in hits.columns if name not in (question_key, "rank")
    ]
    selected_chunks = (
        hits.withColumn("_words", cumulative_words)
        .filter(col("_words") <= word_budget)
        .groupBy(question_key)
        .agg(
            sort_array(collect_list(struct("rank", *detail_columns))).alias("chunks"),
            F.max("_words").cast("int").alias("word_count"),
        )
    )
    return (
        questions.join(selected_chunks, question_key, "left")
        .withColumn("chunks", coalesce("chunks", array()))
        .withColumn("context", array_join("chunks.chunk_text", "\n\n"))
        .fillna({"word_count": 0})
    )
