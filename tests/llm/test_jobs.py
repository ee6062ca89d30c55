"""Tests for the built-in corpus jobs and pipeline, using sample data and synthetic cases."""

import shutil
import zlib

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import avg, col, expr, when

import corpus_pipeline
from lakewright.llm import jobs, sql
from lakewright.llm.corpus import DOCUMENT_SCHEMA, read_documents, read_labels
from lakewright.llm.substring_dedup import remove_repeated_passages
from lakewright.sources.datasets import dataset_path, read_dataset
from tests.llm.support import make_edge_case_rows, with_conflicting_columns


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (jobs.near_duplicates, sql.NEAR_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, job, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(dataset_path(data_dir, name)).create_view(name)
        expected = conn.sql(query)
        result = job(spark, data_dir)
        assert result.columns == expected.columns
        assert sorted(result.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    ("job", "is_right", "accuracy"),
    [
        (jobs.quality_scores, "predicted = quality", 0.99),
        (jobs.toxicity_scores, "predicted = toxic", 0.97),
        (jobs.document_languages, "lang_pred = lang", 0.99),
    ],
)
def test_held_out_accuracy(spark, large_data_dir, job, is_right, accuracy):
    ground_truth_df = read_labels(spark, large_data_dir).join(
        read_documents(spark, large_data_dir), "doc_id"
    )
    held_out_df = (
        job(spark, large_data_dir).filter("held_out").join(ground_truth_df, "doc_id")
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= accuracy


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [
        (jobs.quality_scores, 1, 3),
        (jobs.toxicity_scores, 2, 4),
        (jobs.document_languages, 1, 3),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, job, fold, folds
):
    before = sorted(job(spark, data_dir).collect())
    held_out_ids = [
        row.doc_id for row in before if zlib.crc32(b"%d" % row.doc_id) % folds == fold
    ]
    assert held_out_ids == [row.doc_id for row in before if row.held_out]

    def corrupt_label(column, replacement):
        return {
            column: when(col("doc_id").isin(held_out_ids), replacement).otherwise(
                col(column)
            )
        }

    flipped_labels = corrupt_label("quality", 1 - col("quality")) | corrupt_label(
        "toxic", 1 - col("toxic")
    )
    labels_df = read_labels(spark, data_dir).withColumns(flipped_labels)
    docs = read_documents(spark, data_dir).withColumns(corrupt_label("lang", "xx"))
    labels_df.write.parquet(dataset_path(str(tmp_path), "labels"))
    docs.write.parquet(dataset_path(str(tmp_path), "documents"))
    after = sorted(job(spark, str(tmp_path)).collect())
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=2e-5
    )


def test_task_retries_do_not_change_result(spark, data_dir):
    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost.")
        yield from batches

    docs = read_documents(spark, data_dir)
    flaky_docs = docs.mapInArrow(fail_once, docs.schema)
    expected, actual = (
        sorted(remove_repeated_passages(df).collect()) for df in (docs, flaky_docs)
    )
    assert actual == expected


def test_each_stage_removes_injected_defects_and_preserves_clean_documents(
    spark, data_dir, frame
):
    high_quality_df = read_labels(spark, data_dir).filter("quality = 1")
    uncontaminated_df = jobs.benchmark_overlap(spark, data_dir).filter(
        "not contaminated"
    )
    unique_df = jobs.repeated_lines(spark, data_dir).filter(
        "n_removed = 0 and length(text) > 1500"
    )
    clean_df = (
        unique_df.join(high_quality_df, "doc_id", "semi")
        .join(uncontaminated_df, "doc_id", "semi")
        .orderBy("doc_id")
    )
    texts = dict(enumerate(row.text for row in clean_df.take(12)))
    benchmark_text = max(
        (row.text for row in read_dataset(spark, data_dir, "benchmark").collect()),
        key=len,
    )
    footer = "All rights reserved by nobody in particular."
    # Inject synthetic spam, duplicates and benchmark contamination.
    injected_texts = {
        0: f"{texts[0]}\n{footer}",
        1: f"{texts[1]}\n{footer}",
        2: f"{texts[2]}\n{benchmark_text}",
        20: "CLICK!! HERE!! " * 80,
        21: texts[3],
        22: texts[4].replace("\n", " ") + " End.",
    }
    changes_per_stage = [
        {20: None},
        {1: texts[1], 21: None},
        {22: None},
        {2: texts[2] + "\n"},
        {},
    ]
    expected = texts | injected_texts
    docs = frame(
        DOCUMENT_SCHEMA, *((*row, "en", "web", len(row[1])) for row in expected.items())
    )
    for (_, stage), changes in zip(
        corpus_pipeline.STAGES, changes_per_stage, strict=True
    ):
        docs = stage(spark, docs, data_dir).checkpoint()
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        rows = docs.select("doc_id", "text", "n_chars").collect()
        assert sorted(rows) == [
            (doc_id, text, len(text)) for doc_id, text in expected.items()
        ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, frame, name, stage):
    docs = with_conflicting_columns(
        frame(
            DOCUMENT_SCHEMA,
            *((*row, None, None, None) for row in make_edge_case_rows()),
        )
    )
    result = stage(spark, docs, data_dir)
    assert result.schema[:5] == docs.schema[:5] and (
        len(result.columns) == 5 or name == "mixing"
    )
    output_rows = set(map(tuple, result.select("doc_id", "text").collect()))
    assert output_rows <= set(make_edge_case_rows()) and (
        output_rows == set(make_edge_case_rows()) or name in ("quality", "mixing")
    )
    assert stage(spark, frame(DOCUMENT_SCHEMA), data_dir).collect() == []


def test_pipeline_cleans_and_rebalances_corpus(spark, data_dir):
    def get_english_fraction(docs):
        return docs.selectExpr(
            "sum(if(lang = 'en', n_chars, 0)) / sum(n_chars)"
        ).first()[0]

    mixed_df = corpus_pipeline.run(spark, data_dir)
    first_copies_df = mixed_df.filter("copy = 1")
    assert (
        500
        < first_copies_df.count()
        == first_copies_df.select("text").distinct().count()
    )
    assert (
        mixed_df.join(read_labels(spark, data_dir), "doc_id")
        .filter("quality = 0")
        .isEmpty()
    )
    assert (
        get_english_fraction(mixed_df)
        < 0.5
        < get_english_fraction(read_documents(spark, data_dir))
    )


def test_pipeline_handles_empty_corpus(spark, data_dir, frame, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copy(dataset_path(data_dir, name), tmp_path)
    frame(DOCUMENT_SCHEMA).write.parquet(dataset_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert jobs.mixing_rates(spark, str(tmp_path)).collect() == []
