import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from tests.llm.support import (
    create_documents_df,
    lowercase_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickweave.llm import language_model
from tickweave.llm.language_model import LatticeModel, read_pieces
from tickweave.llm.lattice import SubwordVocabulary
from tickweave.llm.queries import lattice_scores

WEIGHTS = {
    b" a": 40.0,
    b"a": 30.0,
    b"ab": 20.0,
    b"bab": 50.0,
    b" abba": 9.0,
    "é".encode(): 7.0,
    b"b": 1.0,
}
TOTAL = sum(WEIGHTS.values()) + 254
PIECES = SubwordVocabulary.weighted(WEIGHTS)


def enumerate_segmentations(word_bytes: bytes):
    """Yield (probability, piece count) for every segmentation of the bytes."""
    if not word_bytes:
        yield 1.0, 0
    for length in range(1, len(word_bytes) + 1):
        if weight := WEIGHTS.get(word_bytes[:length], length == 1):
            yield from (
                (weight / TOTAL * suffix_prob, n_pieces + 1)
                for suffix_prob, n_pieces in enumerate_segmentations(
                    word_bytes[length:]
                )
            )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé中", min_size=1, max_size=7), min_size=1, max_size=5))
def test_forward_backward_matches_sum_over_all_segmentations(words):
    segmentations = [
        list(enumerate_segmentations(f" {word}".encode())) for word in words
    ]
    marginals = [sum(prob for prob, _ in paths) for paths in segmentations]
    assert PIECES.log_likelihoods(pa.array(words)) == pytest.approx(np.log(marginals))
    mean_pieces = sum(
        prob * n_pieces / marginal
        for paths, marginal in zip(segmentations, marginals)
        for prob, n_pieces in paths
    )
    assert PIECES.expected_uses(
        pa.array(words), np.full(len(words), 3)
    ).sum() == pytest.approx(3 * mean_pieces)


@pytest.mark.parametrize("frequent_words", [2**21, 50, 1])
def test_edge_case_scores_match_brute_force_for_any_broadcast_limit(
    spark, monkeypatch, frequent_words
):
    monkeypatch.setattr(language_model, "_MAX_FREQUENT_WORDS", frequent_words)
    rows = [(n, generate_text(n, 80)) for n in range(20)] + edge_case_rows()
    train_rows = rows[::2]
    model = LatticeModel.fit(
        with_conflicting_columns(create_documents_df(spark, train_rows)),
        PIECES,
        iterations=1,
    )
    counts = Counter(
        token for _, text in train_rows for token in [*lowercase_words(text), None]
    )
    expected = []
    for doc_id, text in rows:
        words = lowercase_words(text)
        token_counts = [counts[token] for token in [*words, None]]
        unigram_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        lattice_log_prob = model.pieces.log_likelihoods(
            pa.array(words, pa.string())
        ).sum() + math.log(model.end_probability)
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                unigram_score,
                float(lattice_log_prob / math.log(10)),
            )
        )
    assert model.n_tokens == counts.total()
    assert np.exp(
        model.pieces.log_probabilities
    ).sum() + model.end_probability == pytest.approx(1)
    assert_same_rows(
        model.score(with_conflicting_columns(create_documents_df(spark, rows))),
        expected,
    )


def test_training_improves_held_out_likelihood(spark):
    vocabulary = read_pieces(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    train_docs = create_documents_df(
        spark, [(n, generate_text(n, 200)) for n in range(50)]
    )
    held_out_docs = create_documents_df(spark, [(0, generate_text(99, 200))])
    score_before, score_after = (
        LatticeModel.fit(train_docs, vocabulary, iterations)
        .score(held_out_docs)
        .first()
        .score
        for iterations in (0, 2)
    )
    assert score_before < score_after < 0


def test_low_quality_held_out_docs_have_lower_likelihood(spark, sample_dir):
    scores_df = lattice_scores(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    per_token_scores = dict(
        collect_rows(
            scores_df.filter("held_out")
            .groupBy("quality")
            .agg(avg(expr("score / n_tokens")))
        )
    )
    assert per_token_scores[0] < per_token_scores[1] < 0


def test_empty_tables(spark):
    model = LatticeModel.fit(create_documents_df(spark, []), PIECES)
    assert model.score(create_documents_df(spark, [])).collect() == []
    scored_row = model.score(create_documents_df(spark, [(1, "ab")])).first()
    assert scored_row[:4] == (1, 2, 0, 0.0) and -math.inf < scored_row.score < 0
