"""Retrieval-augmented generation: chunk retrieval, context assembly and answer generation."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    lit,
    try_divide,
)

from lakewright.execution import ensure_parallelism
from lakewright.functions.models import Embedder, LanguageModel, complete
from lakewright.functions.text import word_set
from lakewright.lake import Lake
from lakewright.operators import passages
from lakewright.operators.privacy import redact
from lakewright.sources.datasets import read_dataset

CHUNKS_PER_QUESTION = 5
WORD_BUDGET = 600

_INSTRUCTION = (
    "Answer the question from the context alone. If it holds no answer, say nothing."
)
_CONTEXT_MARK = "\n\nContext:\n"
_QUESTION_MARK = "\n\nQuestion:\n"


def quoting_model(prompts: list[str]) -> list[str]:
    """Stub language model that returns the context sentence sharing the most question words."""

    def extract_answer(prompt: str) -> str:
        context, _, question = prompt.partition(_CONTEXT_MARK)[2].partition(
            _QUESTION_MARK
        )
        question_words = set(question.lower().split())
        sentences = re.split(r"(?<=[.!?]) |\n\n", context)
        return max(
            sentences,
            key=lambda sentence: len(
                question_words.intersection(sentence.lower().split())
            ),
        )

    return [extract_answer(prompt) for prompt in prompts]


def add_context(
    questions: DataFrame,
    documents: DataFrame,
    embedder: Embedder | None = None,
    k: int = CHUNKS_PER_QUESTION,
    word_budget: int = WORD_BUDGET,
) -> DataFrame:
    """Add context to each question from its top ``k`` chunks, up to ``word_budget`` words.

    ``questions`` must have ``item_id`` and ``text`` columns.
    """
    chunks = passages.chunk_texts(documents.select("doc_id", "text")).drop("first_word")
    hits = passages.retrieve_chunks(
        questions, chunks, "item_id", ["doc_id", "chunk_no"], k, embedder
    )
    return passages.build_context(questions, hits, "item_id", word_budget)


def answer_questions(
    contexts: DataFrame, lake: Lake, model: LanguageModel
) -> DataFrame:
    """Generate and score answers from the retrieved contexts, and write them to ``answers``.

    PII is redacted before the model is called. ``groundedness`` is the fraction of distinct answer
    words found in the context; ``relevance`` is the fraction of distinct question words found in
    the answer.
    """
    redacted = redact(redact(contexts, "context"), "text")
    prompt = concat(
        lit(_INSTRUCTION + _CONTEXT_MARK), "context", lit(_QUESTION_MARK), "text"
    )
    answers = redacted.select(
        "item_id",
        col("text").alias("question"),
        col("chunks.doc_id").alias("doc_ids"),
        "context",
        complete(coalesce(prompt, lit(_INSTRUCTION)), model).alias("answer"),
    )
    scores = {
        "groundedness": _compute_word_overlap("answer", within="context"),
        "relevance": _compute_word_overlap("question", within="answer"),
    }
    return lake.save("answers", answers.withColumns(scores))


def _compute_word_overlap(text_col: str, within: str) -> Column:
    shared_words = array_intersect(word_set(text_col), word_set(within))
    return try_divide(array_size(shared_words), array_size(word_set(text_col)))


def _build_benchmark_contexts(
    spark: SparkSession, data_dir: str, embedder: Embedder | None
) -> DataFrame:
    documents = ensure_parallelism(read_dataset(spark, data_dir, "documents"))
    return add_context(read_dataset(spark, data_dir, "benchmark"), documents, embedder)


def assemble_context(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Return up to 600 words of top-ranked chunks per question, with their source references."""
    return _build_benchmark_contexts(spark, data_dir, embedder).select(
        "item_id",
        col("chunks.doc_id").alias("doc_ids"),
        col("chunks.chunk_no").alias("chunk_nos"),
        "word_count",
        "context",
    )


def retrieval_answer_generation(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel = quoting_model,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Generate an answer per question, with its sources and groundedness and relevance scores."""
    contexts = _build_benchmark_contexts(spark, data_dir, embedder)
    answers = answer_questions(contexts, Lake.scratch(spark, "answers"), model)
    return answers.select("item_id", "doc_ids", "answer", "groundedness", "relevance")
