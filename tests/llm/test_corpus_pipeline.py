"""Tests for the corpus pipeline. The low-quality examples are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

BENCHMARK_ITEM = generate_text(1001, 40)
CLEAN_DOCS = [(n, generate_text(n, 30 + 5 * n)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n, 30 + 9 * n).replace(" ", "### "))
    for n in range(20)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[39][1]),
    (201, replace_words(CLEAN_DOCS[38][1], [50])),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(300, 80)} {replace_words(BENCHMARK_ITEM, [7, 20])}")
]


def create_corpus_df(spark, rows):
    rows_with_source = [
        (doc_id, text, ["web", "books", None][len(text or "") % 3])
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        create_documents_df(spark, rows_with_source, ", source string")
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS
    ]
    create_corpus_df(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + edge_case_rows(),
    ).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.columns == create_corpus_df(spark, []).columns for output in outputs
    )
    filtered, deduplicated, decontaminated, mixed, tokenized = (
        Counter(
            doc_id
            for doc_id, in collect_rows(output.filter("doc_id < 1000").select("doc_id"))
        )
        for output in [*outputs, result_df]
    )
    assert filtered == Counter(
        doc_id for doc_id, _ in CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert deduplicated == Counter(
        doc_id for doc_id, _ in CLEAN_DOCS + CONTAMINATED_DOCS
    )
    assert decontaminated == Counter(doc_id for doc_id, _ in CLEAN_DOCS)
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert tokenized == mixed and result_df.count() == outputs[-1].count()
    assert list((tmp_path / "tokens").glob("*.arrow"))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, stage):
    assert stage(spark, create_corpus_df(spark, []), corpus_dir).collect() == []


@pytest.mark.parametrize(
    ("stage", "blank_rows", "repeated_rows"),
    [
        (corpus_pipeline.keep_one_of_each_copy, 3, 1),
        (corpus_pipeline.drop_benchmark_leaks, 3, 2),
        (corpus_pipeline.write_token_ids, 3, 2),
    ],
)
def test_stage_handles_blank_and_duplicate_rows_as_documented(
    spark, corpus_dir, stage, blank_rows, repeated_rows
):
    id_counts = Counter(
        doc_id
        for doc_id, in collect_rows(
            stage(spark, create_corpus_df(spark, edge_case_rows()), corpus_dir).select(
                "doc_id"
            )
        )
    )
    assert (
        id_counts[9000] + id_counts[9001] + id_counts[9002],
        id_counts[9101],
        id_counts[None],
    ) == (blank_rows, repeated_rows, 2)
