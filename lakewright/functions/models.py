"""Batch inference over a column with a user-supplied embedding or language model.

A model is any picklable function that maps a list of texts to one result per text. It runs in the
executors' Python workers, so it should load its weights or open its connection lazily.
"""

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lakewright.functions.vectors import to_list_array, normalize_rows

Embedder = Callable[[list[str]], np.ndarray]
LanguageModel = Callable[[list[str]], Sequence[str | None]]

HASHED_DIMENSIONS = 64


def hashed_words(texts: list[str]) -> np.ndarray:
    """Embed texts in 64 dimensions by signed feature hashing, a fallback that needs no weights."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(pa.array(texts, pa.string())))
    encoded = pc.dictionary_encode(word_lists.flatten())
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(vocabulary, categorize=False).view(np.int64)
    hashes = hashes[encoded.indices.to_numpy()]
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    flat_indices = row_indices * HASHED_DIMENSIONS + hashes % HASHED_DIMENSIONS
    sums = np.bincount(
        flat_indices, np.sign(hashes), minlength=len(texts) * HASHED_DIMENSIONS
    )
    vectors = sums.reshape(len(texts), HASHED_DIMENSIONS)
    # Signed counts can cancel out, and a zero vector cannot be normalized.
    vectors[~vectors.any(axis=1), 0] = 1
    return vectors


def embed(
    text: Column | str, model: Embedder = hashed_words, batch_size: int = 1024
) -> Column:
    """Compute L2-normalized embeddings for a non-null text column."""

    def embed_texts(texts: pa.Array) -> pa.Array:
        # Convert only one model batch to Python strings at a time.
        batches = (
            texts.slice(start, batch_size) for start in range(0, len(texts), batch_size)
        )
        normalized = (
            normalize_rows(np.asarray(model(batch.to_pylist()))) for batch in batches
        )
        return to_list_array(
            np.concatenate([batch.astype(np.float32) for batch in normalized])
        )

    return arrow_udf(embed_texts, "array<float>")(text)


def complete(
    prompt: Column | str, model: LanguageModel, batch_size: int = 32
) -> Column:
    """Generate a reply to each prompt. Persist the result, as every evaluation calls the model."""

    def complete_prompts(prompts: pa.Array) -> pa.Array:
        batches = batched(prompts.to_pylist(), batch_size)
        return pa.array(
            [reply for batch in batches for reply in model(list(batch))], pa.string()
        )

    return arrow_udf(complete_prompts, "string").asNondeterministic()(prompt)


def try_complete(
    prompt: Column | str, model: LanguageModel, batch_size: int = 32
) -> Column:
    """Like :func:`complete`, but return a struct of ``reply`` and ``error`` instead of raising.

    If a batch fails, its prompts are retried individually, so a bad prompt fails only its own row.
    """

    def call_model(prompts: list[str]) -> list[tuple]:
        try:
            replies = pa.array(model(prompts), pa.string()).to_pylist()
            return [(reply, None) for reply, _ in zip(replies, prompts, strict=True)]
        except Exception as exc:
            if len(prompts) == 1:
                return [(None, repr(exc))]
            return [
                result
                for prompt_text in prompts
                for result in call_model([prompt_text])
            ]

    def complete_prompts(prompts: pa.Array) -> pa.Array:
        batches = batched(prompts.to_pylist(), batch_size)
        results = [result for batch in batches for result in call_model(list(batch))]
        return pa.array(
            results, pa.struct({"reply": pa.string(), "error": pa.string()})
        )

    return arrow_udf(
        complete_prompts, "struct<reply: string, error: string>"
    ).asNondeterministic()(prompt)
