"""Five-stage pipeline that turns raw documents into a training mixture, persisting each stage.

Every stage takes ``(spark, docs, sf_dir)``. ``docs`` has the schema of the ``documents`` table;
extra columns are dropped. ``sf_dir`` is the data directory containing the labels and benchmark.
All columns are nullable, texts are never truncated, and empty input produces empty output.
"""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lakewright.execution import ensure_parallelism
from lakewright.llm.corpus import read_documents
from lakewright.llm.decontamination import decontaminate
from lakewright.llm.jobs import GOOD_FROM, fit_balanced_mixture, train_quality_model
from lakewright.llm.line_dedup import remove_repeated_lines
from lakewright.llm.mixing import sample_mixture
from lakewright.llm.near_dedup import drop_near_duplicates
from lakewright.llm.quality import score_quality
from lakewright.session import build_session, get_shared_scratch_dir
from lakewright.sources.datasets import read_dataset

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5.

    The model is trained on the labelled documents in the data directory. Null text is scored as
    an empty string, and duplicate rows are kept or dropped together.
    """
    scored_df = score_quality(
        ensure_parallelism(docs.select(COLUMNS)), train_quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= GOOD_FROM).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    Rows with null or empty text or a null id are unchanged. Duplicate rows get the same result.
    """
    cleaned_df = remove_repeated_lines(ensure_parallelism(docs.select(COLUMNS)))
    return _drop_emptied_documents(cleaned_df, "n_removed")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicate documents, choosing the smallest id.

    Documents are linked when they share 80% of their five-word shingles. Rows with null or blank
    text or a null id are unchanged.
    """
    return drop_near_duplicates(ensure_parallelism(docs.select(COLUMNS)))


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark, and drop documents that become blank.

    Rows with null or empty text are unchanged. Duplicate rows get the same result.
    """
    benchmark_df = read_dataset(spark, sf_dir, "benchmark")
    return _drop_emptied_documents(
        decontaminate(ensure_parallelism(docs.select(COLUMNS)), benchmark_df), "n_hit"
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mixture balanced by language and source, with one row per document ``copy``.

    Texts with no words are excluded. Null sources are grouped as one source, the language is
    predicted whether or not ``lang`` is null, and each duplicate row is sampled.
    """
    docs = docs.select(COLUMNS)
    return sample_mixture(docs, fit_balanced_mixture(ensure_parallelism(docs)))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture, writing each stage's output to the shared scratch directory."""
    run_dir = f"{get_shared_scratch_dir(spark)}/corpus_{uuid.uuid4().hex[:12]}"
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def _drop_emptied_documents(cleaned_df: DataFrame, removed_count_col: str) -> DataFrame:
    """Recompute ``n_chars`` for modified documents and drop those that are now blank."""
    is_unchanged = col(removed_count_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument("data", help="folder with the documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mixture")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
