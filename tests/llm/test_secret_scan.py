"""Tests for secret scanning. All keys, tokens and passwords are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickweave.llm.queries import secret_spans
from tickweave.llm.secret_scan import AllowList, find_secrets, window_entropies

RANDOM_KEY = "q7Zr2LmX9vKd4TbN8wYc1HsJ6fGp3AeU"


def expected_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_secrets_in_texts(spark, texts, **options):
    secrets_by_doc = dict(
        collect_rows(
            find_secrets(
                create_documents_df(spark, enumerate(texts)), **options
            ).select("doc_id", "secrets")
        )
    )
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in secrets_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


@settings(deadline=None, database=None)
@given(st.text("abcd01", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window):
    window_counts = [
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in char_counts)
        for char_counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_known_patterns_in_random_fragments_and_edge_cases_match_brute_force(
    spark, tmp_path
):
    fragments = 'ToKen|api_key|ſecret|=| : |"|abcde|abcdef|AKIA|A1B2C3D4|0a1b2c3d4e5f|😀 '.split(
        "|"
    )
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=200))) for n in range(100)
    ] + edge_case_rows()
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = expected_secret_spans(text or "")
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
            )
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_same_rows(secret_spans(spark, str(tmp_path)).drop("spans"), expected)


def test_entropy_scan_detects_unlabeled_keys_without_duplicating_pattern_matches(spark):
    padded_key = "z" * 200 + RANDOM_KEY
    upper_hex = "9F3A7C1E5B2D8046AC7E91D3"
    assert detect_secrets_in_texts(
        spark,
        [
            f"😀 {RANDOM_KEY}.",
            padded_key,
            upper_hex,
            upper_hex.lower(),
            f"token={RANDOM_KEY}",
        ],
    ) == [
        [("entropy_base64", RANDOM_KEY)],
        [("entropy_base64", padded_key)],
        [("entropy_hex", upper_hex)],
        [("hex", upper_hex.lower())],
        [("assign", f"token={RANDOM_KEY}")],
    ]


@pytest.mark.parametrize(
    "letters",
    ["ABCDEF", string.ascii_uppercase, string.ascii_lowercase, string.ascii_letters],
)
def test_detects_random_keys_with_high_recall(spark, letters):
    rng = random.Random(2)
    keys = ["".join(rng.choices(letters + string.digits, k=32)) for _ in range(500)]
    assert sum(map(bool, detect_secrets_in_texts(spark, keys))) >= 485


@pytest.mark.parametrize("length", [20, 21, 22, 23])
@pytest.mark.parametrize("symbols", ["", "-_"])
def test_detects_short_mixed_case_keys_with_high_recall(spark, symbols, length):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + symbols, k=length))
        for _ in range(500)
    ]
    full_match_count = sum(
        matches == [("entropy_base64", key)]
        for key, matches in zip(keys, detect_secrets_in_texts(spark, keys))
    )
    assert full_match_count >= 485


def test_ignores_identifiers_with_same_length_as_short_keys(spark):
    identifiers = [
        "getUserByIdAndTenant",
        "RowBasedKeyValueBatch",
        "SetCatalogAndNamespace",
        "FunctionForMapNoDefault",
    ]
    assert detect_secrets_in_texts(spark, identifiers) == [[]] * len(identifiers)


def test_ignores_words_identifiers_and_allowlisted_strings(spark):
    benign_texts = [
        generate_text(1, 500),
        "Donaudampfschifffahrtsgesellschaftskapitaen AbstractSingletonProxyFactoryBean 4929173650281947360518",
        "/usr/lib/python3/site-packages/pyspark/java_gateway convertUtf8ToBase64WithPadding",
        "3f2b8c1e-7a4d-4e9b-b5c6-0d1e2f3a4b5c",
        f"{RANDOM_KEY}EXAMPLE data:image/png;base64,{RANDOM_KEY} sha512-{RANDOM_KEY}",
    ]
    assert detect_secrets_in_texts(spark, benign_texts) == [[]] * len(benign_texts)
    allowlist = AllowList(values=frozenset({RANDOM_KEY}))
    assert detect_secrets_in_texts(
        spark, [RANDOM_KEY, f"secret: {RANDOM_KEY}"], allowed=allowlist
    ) == [
        [],
        [("assign", f"secret: {RANDOM_KEY}")],
    ]


def test_handles_conflicting_columns_and_empty_table(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, [(1, None)]))
    scanned_df = find_secrets(docs_df)
    assert (scanned_df.columns, scanned_df.first().secrets) == (docs_df.columns, [])
    assert find_secrets(create_documents_df(spark, [])).collect() == []
