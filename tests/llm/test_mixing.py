from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows
from tickweave.llm.mixing import MixConfig, mix_sources, plan_mix


def create_docs_with_source(spark, rows):
    return create_documents_df(spark, rows, ", source string")


def test_caps_targets_and_redistributes_excess(spark):
    """With a 1,500-word budget, "B" is capped first, then "é" and null. "a" and "b" split the remaining 1,020 words 2:1."""
    sizes = {"B": 10, "a": 360, "b": 400, "é": 30, None: 200}
    docs = create_docs_with_source(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    plan = plan_mix(docs, MixConfig((5, 2, 1), volume=1.5))
    targets = {"B": 20.0, "a": 680.0, "b": 340.0, "é": 60.0, None: 400.0}
    assert_same_rows(
        plan.select("source", "source_size", "target"),
        [(s, sizes[s], targets[s]) for s in sizes],
    )


def test_deep_tree_meets_targets_without_length_bias(spark, as_if_large):
    rows = [
        (n, "w " * (40 if n % 2 else 3), "hot" if n < 6000 else f"small{n % 3}")
        for n in range(6600)
    ]
    config = MixConfig(
        {"hot": 39, "small0": 0.4, "small1": 1.7}, volume=41.1 / 33, fan_in=12
    )
    plan = plan_mix(create_docs_with_source(spark, rows), config)
    deviations_df = plan.groupBy("source").agg(
        F.abs(F.sum(col("size") * col("copies")) - first("target"))
    )
    assert all(deviation <= 20 for _, deviation in collect_rows(deviations_df))
    for _, mean_copies, min_copies, max_copies in collect_rows(
        plan.filter("source = 'hot'")
        .groupBy("size")
        .agg(avg("copies"), F.min("copies"), F.max("copies"))
    ):
        assert (mean_copies, min_copies, max_copies) == (
            pytest.approx(1.3, abs=0.03),
            1,
            2,
        )
    assert plan.filter("source = 'small2' AND copies > 0").isEmpty()
    assert_same_rows(
        plan_mix(create_docs_with_source(spark, reversed(rows)).repartition(7), config),
        plan,
    )


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [
        (doc_id, text, [None, "a"][len(text or "") % 2])
        for doc_id, text in edge_case_rows()
    ]
    docs = with_conflicting_columns(create_docs_with_source(spark, rows))
    config = MixConfig((1,), volume=1.5)
    plan = plan_mix(docs, config)
    assert_same_rows(
        plan.select("doc_id", "size"),
        [(doc_id, len(words_of(text))) for doc_id, text, _ in rows],
    )
    assert plan.filter("(size = 0) != (copies = 0) OR copies > 2").isEmpty()
    mixed_df = mix_sources(docs, config)
    assert mixed_df.columns == docs.columns
    planned_counts = Counter(
        doc_id
        for doc_id, copies in collect_rows(plan.select("doc_id", "copies"))
        for _ in range(copies)
    )
    assert (
        Counter(doc_id for doc_id, in collect_rows(mixed_df.select("doc_id")))
        == planned_counts
    )


def test_empty_table_returns_no_rows(spark):
    assert plan_mix(create_docs_with_source(spark, []), MixConfig((1,))).collect() == []


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
