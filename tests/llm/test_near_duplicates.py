import random
from itertools import combinations

import pytest

from tests.llm.support import (
    create_documents_df,
    replace_words,
    lowercase_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickweave.llm import near_duplicates
from tickweave.llm.chosen_path import ChosenPathForest
from tickweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_duplicate_groups(rows, config):
    shingle_size = config.shingle_words
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in (lowercase_words(text) for _, text in rows)
    ]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if (
            overlap
            and labels[i] != labels[j]
            and 100 * overlap >= config.percent * (len(a) + len(b) - overlap)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        min_doc_id = min(
            (
                row[0]
                for row, label in zip(rows, labels)
                if label == doc_label and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, min_doc_id == doc_id


def test_chains_borderline_pairs_and_edge_cases_match_brute_force(spark):
    base_text = generate_text(1, 200)
    short_words = generate_text(2, 22).split()
    texts = [
        *(replace_words(base_text, range(5, 5 + 12 * steps, 4)) for steps in range(12)),
        *(" ".join(short_words), " ".join(short_words[:19]), " ".join(short_words[4:])),
        *(
            generate_text(3, 80),
            generate_text(3, 80).upper(),
            generate_text(3, 80).replace(" ", "\n"),
        ),
        *(
            "one",
            "ONE",
            "two words",
            "words two",
            "one one",
            "É a b",
            "é a b",
            "",
            generate_text(90_002, 70),
        ),
        *(generate_text(100 + n, 50) for n in range(20)),
    ]
    rows = [*enumerate(reversed(texts)), *edge_case_rows()]
    config = SimilarityConfig(3, 85)
    result_df = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows)), config
    )
    assert_same_rows(result_df, brute_force_duplicate_groups(rows, config))


def test_oversized_nodes_preserve_connected_components(spark, as_if_large):
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    rows = [
        (n, replace_words(base_text, rng.sample(range(3, 97, 6), rng.randrange(3, 6))))
        for n in range(150)
    ]
    config = SimilarityConfig(3, 85, leaf_size=8)
    expected = list(brute_force_duplicate_groups(rows, config))
    assert 10 < sum(is_representative for *_, is_representative in expected) < 140
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, rows), config), expected
    )


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of texts in each tile compared during the test."""
    original_compare = near_duplicates.compare_within_tiles
    sizes = []

    def record_sizes_and_compare(tiles_df, *args):
        sizes.extend(size for _, size in collect_rows(tiles_df.groupBy("tile").count()))
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(
        near_duplicates, "compare_within_tiles", record_sizes_and_compare
    )
    return sizes


def test_large_near_duplicate_group_scales_linearly(spark, tile_sizes):
    base_text = generate_text(1, 150)
    rows = [
        (n, replace_words(base_text, [n % 150], f"copy{n}-")) for n in range(1500)
    ] + [(n, base_text) for n in range(1500, 3000)]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(leaf_size=30)
    )
    assert collect_rows(groups_df.groupBy("component_id").count()) == [(0, 3000)]
    assert max(tile_sizes) <= 60 and sum(tile_sizes) <= 2 * 1500


def test_templated_documents_scale_linearly(spark, tile_sizes):
    templated_texts = [
        replace_words(generate_text(1, 150), range(10, 150, 28), f"field{n}-")
        for n in range(2000)
    ]
    rows = list(
        enumerate(
            templated_texts
            + [replace_words(text, [50, 80]) for text in templated_texts[:20]]
        )
    )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(3, 85, leaf_size=30)
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(n, n % 2000) for n in range(2020)]
    )
    assert sum(tile_sizes) <= 3 * len(rows)


def test_documents_with_common_header_are_split_by_deeper_branching(spark, monkeypatch):
    calls = []
    original_final_nodes = ChosenPathForest.final_nodes
    monkeypatch.setattr(
        ChosenPathForest,
        "final_nodes",
        lambda *args: calls.append(1) or original_final_nodes(*args),
    )
    texts = [f"{generate_text(0, 60)} {generate_text(n, 60)}" for n in range(1, 301)]
    rows = list(
        enumerate(texts + [replace_words(text, [70, 90, 110]) for text in texts[:40]])
    )
    config = SimilarityConfig(3, 85, leaf_size=8)
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, rows), config),
        brute_force_duplicate_groups(rows, config),
    )
    assert calls


def test_deduplication_keeps_one_row_per_group(spark):
    a = generate_text(1, 300)
    b = generate_text(2, 300)
    c = generate_text(3, 300)
    rows = [
        (5, a),
        (2, replace_words(a, [9])),
        (None, a),
        (7, b),
        (7, b),
        (8, c),
        (8, replace_words(c, [9])),
        (10, ""),
        (11, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(2,), (7,), (8,), (10,), (11,)])


def test_forest_uses_minimum_tree_count_for_target_recall():
    forest = ChosenPathForest(0.85, 0.999, 200)
    assert (
        forest.miss_chance(forest.trees) <= 0.001 < forest.miss_chance(forest.trees - 1)
    )
    assert forest.miss_chance(forest.trees, depth=3) < 1e-8
    with pytest.raises(ValueError):
        ChosenPathForest(0.85, 1.0, 200)


def test_empty_table_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
