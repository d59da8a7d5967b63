import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    replace_words,
    get_final_plan,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from tickweave.llm import repeated_passages
from tickweave.llm.repeated_passages import remove_repeated_passages
from tickweave.llm.words import Words

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "removed_spans", "kept_text"]


def brute_force_remove_passages(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(words_of(text))
    )
    for doc_id, text in rows:
        words = words_of(text)
        removed_indices = {
            start + offset
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        removed_ranges = [
            list(indices)
            for is_removed, indices in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        spans = [
            {"start": indices[0], "end": indices[-1] + 1} for indices in removed_ranges
        ]
        yield doc_id, len(words), len(removed_indices), spans, " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def small_vocabulary_rows():
    rng = random.Random(3)
    return [
        (doc_id, " ".join(rng.choices(["a", "aa", "b"], k=rng.randrange(40))))
        for doc_id in range(60)
    ]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 2000)
    huge_word = "y" * 300_000
    texts = [
        *(
            f"{generate_text(10 + n, 30)} {passage}\n{generate_text(50 + n, n)}"
            for n in range(30)
        ),
        *(
            long_text,
            long_text.replace(" ", "\t"),
            replace_words(long_text, [100, 135, 171, 1500]),
        ),
        *(f"{generate_text(3, 34)} {suffix}" for suffix in ("left", "right")),
        *(
            f"{generate_text(4, 20)} {huge_word}{suffix} {generate_text(5, 20)}"
            for suffix in ("a", "a", "b")
        ),
        *(
            "echo " * 36,
            "once " * 35,
            (generate_text(6, 30) + " ") * 5,
            passage.upper(),
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), window=35
    )
    assert set(result_df.columns) == {*RESULT_COLUMNS, *CONFLICTING_COLUMN_NAMES}
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), brute_force_remove_passages(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 7])
def test_overlapping_repeats_in_tiny_shards_match_brute_force(spark, window):
    rows = small_vocabulary_rows()
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, min_shard_bytes=1
    )
    assert_same_rows(result_df, brute_force_remove_passages(rows, window))


def test_fingerprint_collisions_do_not_affect_results(spark, monkeypatch):
    original_window_keys = repeated_passages._window_keys

    def get_colliding_keys(words, window, buckets):
        keys, starts = original_window_keys(words, window, buckets)
        return keys % np.uint64(301), starts

    monkeypatch.setattr(repeated_passages, "_window_keys", get_colliding_keys)
    rows = small_vocabulary_rows()
    assert_same_rows(
        remove_repeated_passages(create_documents_df(spark, rows), 8),
        brute_force_remove_passages(rows, 8),
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_shards(spark, monkeypatch, doc_id):
    original_cut_out = repeated_passages._cut_out

    def cut_out_with_row_limit(shard, passages, automaton_bytes):
        if shard.num_rows > 100:
            raise MemoryError
        return original_cut_out(shard, passages, automaton_bytes)

    monkeypatch.setattr(repeated_passages, "_cut_out", cut_out_with_row_limit)
    rows = [(n, generate_text(n, 40)) for n in range(600)] + [
        (doc_id, generate_text(1000, 40))
    ] * 300
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)),
        35,
        min_shard_bytes=1,
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), brute_force_remove_passages(rows, 35)
    )


@pytest.mark.parametrize("size", [8, 64, 125_000, 700_000])
def test_automata_distinguish_all_vocabulary_words(size):
    tokenized = Words.of(pa.array([" ".join(map(str, range(size)))]))
    target_indices = sorted(
        {0, 1, size - 1, *random.Random(size).sample(range(size), min(size // 2, 200))}
    )
    passages = pa.array([f" {index} ".encode() for index in target_indices])
    assert (
        np.flatnonzero(
            repeated_passages._mark_matched_words(tokenized, passages, 1000)
        ).tolist()
        == target_indices
    )


def test_texts_are_read_and_shuffled_once(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert (
        get_final_plan(
            remove_repeated_passages(docs_df).select("doc_id", "n_removed")
        ).count("FileScan")
        == 1
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
