import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tickweave.llm.alignment import GAP, MATCH, MISMATCH, align
from tickweave.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tickweave.llm.queries import benchmark_leaks

SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=15)
ITEM = generate_text(1001, 40)
LONG_ITEM = generate_text(1002, 700)
SHORT_ITEM = "Which moon orbits the planet Zerun?"


def best_alignment_score(passage, item):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for pos, passage_word in enumerate(passage):
            diagonal_score = prev_row[pos] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[pos + 1] + GAP, row[-1] + GAP))
        best_score = max(best_score, *row)
    return best_score


def items(
    spark,
    rows=(
        (1, ITEM),
        (7, ITEM),
        (2, LONG_ITEM),
        (None, SHORT_ITEM),
        (4, "of the"),
        (5, None),
        (6, ""),
    ),
):
    return create_df(spark, rows, "item_id long, text string")


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=4))
def test_alignment_matches_reference_smith_waterman(pairs):
    for (passage, item), alignment in zip(
        pairs, align(*map(pa.array, zip(*pairs))).to_pylist()
    ):
        assert (
            alignment["score"]
            == best_alignment_score(passage, item)
            == best_alignment_score(
                passage[alignment["start"] : alignment["end"]], item
            )
        )


def test_flags_edited_copies_but_not_clean_rows(spark, either_size):
    words = ITEM.split()
    leaks = [
        (ITEM, 1),
        (", ".join(words).upper(), 1),
        (replace_words(ITEM, range(2, 40, 5)), 1),
        (" ".join(word for pos, word in enumerate(words) if pos % 7), 1),
        (
            " ".join(
                word + " indeed" * (pos % 6 == 0) for pos, word in enumerate(words)
            ),
            1,
        ),
        (" ".join(words[20:] + words[:20]), 1),
        (" ".join(LONG_ITEM.split()[600:630]), 2),
        (SHORT_ITEM, None),
    ]
    non_matches = [
        " ".join(words[:6]),
        " ".join(reversed(words)),
        "Which moon orbits the planet",
        "of the",
    ]
    contaminated_rows = [
        (n, f"{generate_text(n, 170 + 97 * n)} {text} {generate_text(50 + n, 300)}")
        for n, (text, _) in enumerate(leaks)
    ]
    clean_rows = [
        (100 + n, f"{generate_text(n, 100)} {text} {generate_text(50 + n, 100)}")
        for n, text in enumerate(non_matches)
    ] + edge_case_rows()
    flagged_df = flag_contaminated(
        with_conflicting_columns(
            create_documents_df(spark, contaminated_rows + clean_rows)
        ),
        items(spark),
    )
    expected = [(n, True, item_id) for n, (_, item_id) in enumerate(leaks)] + [
        (doc_id, False, None) for doc_id, _ in clean_rows
    ]
    assert_same_rows(flagged_df.select("doc_id", "contaminated", "item_id"), expected)


def test_finds_frequent_item_at_every_offset(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n)} {replace_words(ITEM, [10, 20, 30])} {generate_text(2000 + n, n % 50)}",
        )
        for n in range(600)
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows), items(spark)
    ).select("doc_id", "item_id", "score", "start", "end")
    assert_same_rows(
        matches_df, [(n, 1, 37 * MATCH + 3 * MISMATCH, n, n + 40) for n in range(600)]
    )


@pytest.mark.parametrize("leaked_words", [40, 24])
def test_many_edited_copies_and_excerpts_match_brute_force(
    spark, either_size, leaked_words
):
    # The edits are synthetic. With leaked_words=24, no document contains the end of the item.
    rng, rows = random.Random(3), []
    for n in range(1000):
        length = leaked_words if n % 2 else rng.randint(10, 20)
        start = rng.randint(0, leaked_words - length)
        excerpt = " ".join(ITEM.split()[start : start + length])
        edited_excerpt = replace_words(
            excerpt, rng.sample(range(length), rng.randint(0, length // 5)), f"edit{n}x"
        )
        rows.append(
            (
                n,
                f"{generate_text(2000 + n, 10)} {edited_excerpt} {generate_text(4000 + n, 10)}",
            )
        )
    scores = [
        (
            n,
            best_alignment_score(
                text.replace(".", "").split(), ITEM.replace(".", "").split()
            ),
        )
        for n, text in rows
    ]
    expected = [(n, score) for n, score in scores if score >= 13 * MATCH]
    matches_df = find_contamination(
        create_documents_df(spark, rows), items(spark)
    ).select("doc_id", "score")
    assert 500 < len(expected) < 1000
    assert matches_df.count() == len(expected)
    assert_same_rows(matches_df, expected)


def test_drops_rows_by_text_not_doc_id(spark):
    clean_rows = [
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50)),
        (3, None),
        (3, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, ITEM), (None, ITEM), (2, ITEM), (2, ITEM), *clean_rows]
        )
    )
    decontaminated_df = drop_contaminated(docs, items(spark))
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        flag_contaminated(create_documents_df(spark, []), items(spark)).collect() == []
    )
    assert (
        not flag_contaminated(create_documents_df(spark, [(1, ITEM)]), items(spark, []))
        .first()
        .contaminated
    )


def test_flags_all_verbatim_matches_and_few_others_in_sample_data(spark, sample_dir):
    passages = [text for text, in read_table_rows(sample_dir, "benchmark", "text")]
    doc_rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in doc_rows
        if any(passage in text for passage in passages)
    }
    flagged_ids = {
        doc_id
        for doc_id, in collect_rows(
            benchmark_leaks(spark, sample_dir).filter("contaminated").select("doc_id")
        )
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= len(verbatim_ids) / 3
    )
