"""Tests for the quality and toxicity classifiers. The toxic and low-quality examples are synthetic."""

from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, length, when

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tickweave.llm.factorisation import FactorisationMachine, TrainingConfig, SparseRows
from tickweave.llm.quality import QualityClassifier
from tickweave.llm.queries import quality_scores, toxicity_scores
from tickweave.llm.toxicity import ToxicityClassifier, Training
from tickweave.llm.training import SampleLimits, sample_labelled_docs


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, label int")


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        rng.normal(size=1), rng.normal(size=9), rng.normal(size=(9, 3))
    )
    rows = SparseRows(
        rng.integers(9, size=8), rng.normal(size=8), np.array([0, 5, 5, 6, 8])
    )
    expected = []
    for indices in np.split(np.arange(8), rows.bounds[1:-1]):
        features = list(zip(rows.columns[indices], rows.values[indices]))
        interactions = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        expected.append(
            model.bias[0]
            + sum(model.weights[i] * x for i, x in features)
            + interactions
        )
    assert model.logits(rows) == pytest.approx(expected)


def test_quality_classifier_learns_word_metadata_interaction(spark):
    """The label is the XOR of word and source, which a linear model cannot represent."""
    cases = list(product(["code", "poem"], ["forum", None])) * 10
    docs = create_documents_df(
        spark, [(n, *case) for n, case in enumerate(cases)], ", source string"
    )
    labels = [
        (n, int((word == "code") == (source is None)))
        for n, (word, source) in enumerate(cases)
    ]
    model = QualityClassifier.fit(
        docs,
        create_labels_df(spark, labels),
        metadata=["source"],
        fitting=TrainingConfig(steps=150),
    )
    assert_same_rows(model.score(docs).select("doc_id", "predicted"), labels)


def test_counterfactual_pairing_accepts_neutral_mentions_and_flags_abuse(spark):
    toxic_texts = [
        f"{generate_text(n, 6)} gay {['idiot', 'creep', 'vermin'][n % 3]}"
        for n in range(90)
    ]
    docs = create_documents_df(
        spark, enumerate(toxic_texts + [generate_text(100 + n, 8) for n in range(200)])
    )
    labels = create_labels_df(spark, [(n, int(n < 90)) for n in range(290)])
    eval_texts = [
        "she is a proud gay nurse",
        "she is a proud straight nurse",
        "she is a proud straight idiot",
    ]

    def fit_and_score(pairing_weight):
        model = ToxicityClassifier.fit(
            docs, labels, training=Training(pairing=pairing_weight)
        )
        return [
            row.score
            for row in model.score(create_documents_df(spark, enumerate(eval_texts)))
            .orderBy("doc_id")
            .collect()
        ]

    mention_score, swapped_score, _ = fit_and_score(0.0)
    assert mention_score >= 0.7 > swapped_score
    mention_score, swapped_score, insult_score = fit_and_score(1.0)
    assert (
        mention_score < 0.1
        and abs(mention_score - swapped_score) < 0.05
        and insult_score >= 0.7
    )


def test_dropout_learns_insult_that_only_cooccurs_with_stronger_feature(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} contemptible" + " oaf" * (n % 2) for n in range(90)
    ]
    docs = create_documents_df(
        spark, enumerate(toxic_texts + [generate_text(100 + n, 30) for n in range(200)])
    )
    labels = create_labels_df(spark, [(n, int(n < 90)) for n in range(290)])

    def fit_and_predict(config):
        eval_docs = create_documents_df(
            spark, enumerate([f"{generate_text(500, 30)} oaf", generate_text(500, 30)])
        )
        scored_df = ToxicityClassifier.fit(docs, labels, training=config).score(
            eval_docs
        )
        return [row.predicted for row in scored_df.orderBy("doc_id").collect()]

    assert fit_and_predict(Training(dropout=0.0)) == [0, 0]
    assert fit_and_predict(Training()) == [1, 0]


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_edge_case_scores_depend_only_on_text(spark, classifier):
    rows = [
        (n, generate_text(n, 40) + " ### idiot" * (n % 2)) for n in range(20)
    ] + edge_case_rows()
    labels = [(n, n % 2) for n in [*range(20), *range(9000, 9008), 9100, 9101]]
    labels += [(1, 0), (2, None), (None, 1), (77, 1)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    model = classifier.fit(docs, create_labels_df(spark, labels))
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns
    actual = collect_rows(scored_df.select("text", "score", "predicted"))
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 and predicted in (0, 1) for _, score, predicted in actual
    )
    score_by_text = dict(
        collect_rows(
            model.score(
                create_documents_df(spark, [(0, text) for _, text in rows]).coalesce(1)
            )["text", "score"]
        )
    )
    assert [score for _, score, _ in actual] == pytest.approx(
        [score_by_text[text or ""] for text, _, _ in actual], abs=1e-9
    )


@pytest.mark.parametrize(
    ("classifier", "score"), [(QualityClassifier, 0.5), (ToxicityClassifier, 0.0)]
)
def test_empty_tables(spark, classifier, score):
    model = classifier.fit(create_documents_df(spark, []), create_labels_df(spark, []))
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert (
        model.score(create_documents_df(spark, [(1, "some text")])).first().score
        == score
    )


def test_sample_respects_row_and_byte_limits_without_truncating(spark):
    docs = create_documents_df(
        spark, [(n, f"{n:010d}") for n in range(50)] + [(50, "x" * 500)]
    )
    labels = create_labels_df(spark, [(n, 1) for n in range(500)])
    features = {"length": length("text")}
    assert (
        sample_labelled_docs(
            docs, labels, features, SampleLimits(max_examples=7)
        ).num_rows
        == 7
    )
    assert (
        collect_rows(
            sample_labelled_docs(docs, labels, features, SampleLimits(max_bytes=125))
        )
        == [(1.0, 10)] * 12
    )


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.9)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, larger_dir, query, column, least
):
    labels = dict(read_table_rows(larger_dir, "labels", "doc_id", column))
    predictions = collect_rows(
        query(spark, larger_dir).filter("held_out").select("doc_id", "predicted")
    )
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, predicted in predictions
            if labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= least


@pytest.mark.parametrize(
    ("query", "column"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_labels_language_and_source_do_not_affect_scores(
    spark, sample_dir, tmp_path, query, column
):
    original_df = query(spark, sample_dir)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").join(
        original_df, "doc_id"
    )
    flipped_label = (
        when(col("held_out"), 1 - col(column)).otherwise(col(column)).alias(column)
    )
    labels.select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), original_df)
