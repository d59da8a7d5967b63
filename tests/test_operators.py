"""Test the generic operators against plain Python references, using both small-data and large-data plans."""

import math
import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead, sort_array

from tests.brute_force import brute_force_price_alerts
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_rows,
    spark_options,
)
from tickweave.folders import Workspace
from tickweave.functions.aggregates import STORE_ORDER
from tickweave.functions.clock import MINUTE
from tickweave.limits import MAX_CANDIDATES_PER_TASK
from tickweave.operators import anchors, chains
from tickweave.operators.anchors import ANCHORS_SCHEMA, find_anchor_ticks
from tickweave.operators.chains import find_shortest_paths
from tickweave.operators.components import connected_components
from tickweave.operators.lookup import ROW_COUNT, join_summary
from tickweave.operators.quantiles import exact_percentiles
from tickweave.operators.sequences import join_as_of, with_neighbours, with_running_max
from tickweave.operators.slices import SLICE_COLUMN, with_time_slices
from tickweave.operators.trailing import trailing_sums, with_exponential_averages

TICKS_SCHEMA = "base string, ts timestamp_ntz, uuid string, price double"


def generate_skewed_ticks(seed: int, count: int = 3000) -> list[tuple]:
    """Generate sorted random-walk ticks. Most belong to one coin, and about a third share one timestamp."""
    rng = random.Random(seed)
    keys = sorted(
        (
            rng.choice(["hot", "hot", "hot", "warm", f"cold-{rng.randrange(200)}"]),
            timestamp_at(rng.choice([500, rng.randrange(1000), rng.randrange(1000)])),
            f"{rng.getrandbits(64):016x}",
        )
        for _ in range(count)
    )
    log_prices = accumulate((rng.gauss(0, 0.008) for _ in keys), initial=4)
    return [
        (*key, round(math.exp(log_price), 1))
        for key, log_price in zip(keys, log_prices)
    ]


def group_by_coin(ticks: list[tuple]) -> list[list[tuple]]:
    return [list(rows) for _, rows in groupby(ticks, lambda tick: tick[0])]


def create_shuffled_df(spark, rows, schema):
    return create_df(spark, random.Random(0).sample(rows, len(rows)), schema)


def test_time_slices_are_bounded_and_preserve_order(spark, as_if_large):
    ticks = generate_skewed_ticks(seed=1)
    sliced_rows = sorted(
        collect_rows(
            with_time_slices(create_shuffled_df(spark, ticks, TICKS_SCHEMA), ["base"])
        )
    )
    hot_key_slices = [slice_no for base, *_, slice_no in sliced_rows if base == "hot"]
    assert hot_key_slices == sorted(hot_key_slices)
    assert max(Counter(hot_key_slices).values()) < len(ticks) / 20
    assert {
        slice_no for base, *_, slice_no in sliced_rows if base.startswith("cold")
    } == {None}


def test_small_tables_are_not_sliced(spark):
    assert (
        SLICE_COLUMN
        not in with_time_slices(
            create_df(spark, generate_skewed_ticks(seed=1), TICKS_SCHEMA), ["base"]
        ).columns
    )


def test_lag_and_lead_cross_slice_boundaries(spark, either_size):
    def build_neighbour_columns(window):
        return {
            "two_before": lag("price", 2).over(window),
            "next": lead("price").over(window),
        }

    ticks = generate_skewed_ticks(seed=2)
    sliced_df = with_time_slices(
        create_shuffled_df(spark, ticks, TICKS_SCHEMA), ["base"]
    )
    expected = []
    for coin_ticks in group_by_coin(ticks):
        prices = [price for *_, price in coin_ticks]
        expected += [
            (*tick, *neighbour_prices)
            for tick, *neighbour_prices in zip(
                coin_ticks, [None, None, *prices], [*prices[1:], None]
            )
        ]
    assert_same_rows(
        with_neighbours(
            sliced_df, ["base"], STORE_ORDER, build_neighbour_columns, reach=2
        ),
        expected,
    )


def test_running_max_carries_across_slices(spark, either_size):
    ticks = generate_skewed_ticks(seed=3)
    sliced_df = with_time_slices(
        create_shuffled_df(spark, ticks, TICKS_SCHEMA), ["base"]
    )
    peaks = [
        peak
        for coin_ticks in group_by_coin(ticks)
        for peak in accumulate((price for *_, price in coin_ticks), max)
    ]
    expected = [(*tick, peak) for tick, peak in zip(ticks, peaks)]
    assert_same_rows(
        with_running_max(sliced_df, ["base"], STORE_ORDER, "price", "peak"), expected
    )


def test_as_of_join_never_matches_future_events(spark, either_size):
    rows = generate_skewed_ticks(seed=4)
    events = sorted(
        {(base, ts) for base, ts, *_ in generate_skewed_ticks(seed=5, count=300)}
    )
    events_df = create_df(spark, events, "base string, ts timestamp_ntz").withColumn(
        "event", col("ts")
    )

    def find_latest_event_time(base, ts):
        index = bisect_right(events, (base, ts))
        return events[index - 1][1] if index and events[index - 1][0] == base else None

    joined_df = join_as_of(
        create_shuffled_df(spark, rows, TICKS_SCHEMA),
        events_df,
        ["base"],
        "ts",
        "event",
    )
    assert_same_rows(
        joined_df, [(*row, find_latest_event_time(*row[:2])) for row in rows]
    )


@pytest.mark.parametrize("shape", ["random walk", "steady rise", "zigzag"])
def test_anchor_ticks_match_sequential_reference(spark, either_size, shape):
    price_generators = {
        "steady rise": lambda index: 100 + index / 100,
        "zigzag": lambda index: (100.0, 102.0, 98.0)[index % 3],
    }
    ticks = generate_skewed_ticks(seed=6)
    if shape in price_generators:
        ticks = [
            (*tick[:3], price_generators[shape](index))
            for index, tick in enumerate(ticks)
        ]
    initial_anchors = [("warm", 55.0, 7), ("cold-1", 100.0, 0), ("silent", 1.0, 3)]
    with Workspace(spark, "anchors") as workspace:
        result_df = find_anchor_ticks(
            create_shuffled_df(spark, ticks, TICKS_SCHEMA),
            create_df(spark, initial_anchors, ANCHORS_SCHEMA),
            2,
            workspace,
        )
        assert_same_rows(result_df, brute_force_price_alerts(ticks, initial_anchors))


def test_anchor_search_processes_slowly_rising_prices_in_bounded_batches(
    spark, as_if_large, monkeypatch
):
    original_fn = anchors._thread_slices

    def call_with_row_limit(reports, band):
        if reports.num_rows > 1200:
            raise MemoryError
        return original_fn(reports, band)

    monkeypatch.setattr(anchors, "_thread_slices", call_with_row_limit)
    ticks = [
        ("creeper", timestamp_at(index), f"p{index}", 100 + index / 300)
        for index in range(3000)
    ]
    with spark_options(spark, {MAX_CANDIDATES_PER_TASK.option: 1000}), Workspace(
        spark, "anchors"
    ) as workspace:
        result_df = find_anchor_ticks(
            create_shuffled_df(spark, ticks, TICKS_SCHEMA),
            create_df(spark, [], ANCHORS_SCHEMA),
            2,
            workspace,
        )
        assert_same_rows(result_df, brute_force_price_alerts(ticks))


def test_as_of_join_slices_key_skewed_only_in_events(spark, as_if_large):
    ticks_df = create_df(
        spark,
        [(f"cold-{index}", timestamp_at(0), f"t{index}", 1.0) for index in range(500)],
        TICKS_SCHEMA,
    )
    events_df = create_df(
        spark,
        [("hot", timestamp_at(n), n) for n in range(3000)],
        "base string, ts timestamp_ntz, n int",
    )
    assert (
        SLICE_COLUMN
        in join_as_of(ticks_df, events_df, ["base"], "ts", "n")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_shortest_paths_prune_frontier_to_nodes_with_remaining_edges(
    spark, as_if_large, monkeypatch
):
    original_fn = chains._follow_to_the_end

    def call_with_frontier_limit(edges, frontier):
        if frontier.num_rows > 1:
            raise MemoryError
        return original_fn(edges, frontier)

    monkeypatch.setattr(chains, "_follow_to_the_end", call_with_frontier_limit)
    edges = [(f"ray-{index}", "usd", 2.0, 1) for index in range(300)] + [
        ("tail", "ray-7", 3.0, 1)
    ]
    paths_df = find_shortest_paths(
        create_df(spark, edges, "asset string, via string, rate double, weight bigint"),
        "usd",
    )
    assert_same_rows(
        paths_df.groupBy("hops", "value").count(),
        [(0, 1.0, 1), (1, 2.0, 300), (2, 6.0, 1)],
    )


def test_percentiles_are_exact_beyond_sketch_accuracy(spark, either_size):
    rng = random.Random(8)
    values_by_key = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(60_000)],
        "tied": [float(rng.randrange(3)) for _ in range(20_000)],
        "single": [5.0],
        None: [1.0, 2.0],
    }
    rows = [
        (key, value, f"{index}")
        for key, samples in values_by_key.items()
        for index, value in enumerate(samples)
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        create_df(spark, rows, "key string, value double, uuid string"),
        ["key"],
        "value",
        percentiles,
    )
    expected = [
        (
            key,
            len(samples),
            *(
                sorted(samples)[math.ceil(p * len(samples) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, samples in values_by_key.items()
    ]
    assert_same_rows(result_df, expected)


def test_summary_join_does_not_drop_or_duplicate_rows(spark, either_size):
    rows = [
        (None if index % 7 == 0 else f"key-{max(index - 600, 0)}", str(index))
        for index in range(1000)
    ]
    df = create_df(spark, rows, "key string, uuid string")
    counts_by_key = Counter(key for key, _ in rows)
    joined_df = join_summary(
        df, df.groupBy("key").agg(F.count("*").alias(ROW_COUNT)), ["key"]
    )
    assert_same_rows(joined_df, [(key, uuid, counts_by_key[key]) for key, uuid in rows])


def test_trailing_sums_preserve_precision_after_large_value(spark):
    rows = [
        ("a", timestamp_at(0), 1e18),
        *(("a", timestamp_at(second), 0.25) for second in (1, 30, 30, 60, 61, 90, 200)),
    ]
    series_df = create_df(spark, rows, "key string, ts timestamp_ntz, x double")
    sums_df = trailing_sums(series_df, ["key"], "ts", MINUTE, {"x": col("x")})
    expected = {
        (key, ts, math.fsum(x for _, time, x in rows if ts - MINUTE < time <= ts))
        for key, ts, _ in rows
    }
    assert_same_rows(sums_df, expected)


def test_exponential_averages_use_full_history(spark):
    rng = random.Random(9)
    values = [1e30, *(rng.uniform(1, 100) for _ in range(2000))]
    spans = {"fast": 2, "slow": 200}
    averages = [
        accumulate(
            values,
            lambda average, value, span=span: (2 * value + (span - 1) * average)
            / (span + 1),
        )
        for span in spans.values()
    ]
    rows = [("a", step, value) for step, value in enumerate(values, start=1)]
    result_df = with_exponential_averages(
        create_shuffled_df(spark, rows, "key string, at int, x double"),
        ["key"],
        "at",
        "x",
        spans,
    )
    assert_same_rows(
        result_df,
        [(*row, row[1], *ema_values) for row, *ema_values in zip(rows, *averages)],
    )


def test_connected_components_merge_long_chains_within_each_graph(spark, either_size):
    chain_nodes = [f"chain-{index}" for index in range(40)]
    leaf_nodes = [f"ray-{index}" for index in range(30)]
    edges = (
        [(1, *edge) for edge in pairwise(chain_nodes)]
        + [(1, leaf, "hub") for leaf in leaf_nodes]
        + [(1, "alone", "alone")]
    )
    edges += [(2, chain_nodes[0], "hub")]
    labels_df = connected_components(
        create_df(spark, edges, "graph int, source string, target string")
    )
    components_df = (
        labels_df.groupBy("graph", "component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        components_df,
        [
            (1, sorted(chain_nodes)),
            (1, sorted([*leaf_nodes, "hub"])),
            (1, ["alone"]),
            (2, [chain_nodes[0], "hub"]),
        ],
    )


def test_shortest_paths_prefer_fewest_hops_then_highest_edge_weight(spark, either_size):
    chain_nodes = ["c", "d", "e", "f", "g"]
    edges = [
        ("a", "usd", 2.0, 1),
        ("b", "usd", 3.0, 1),
        ("usd", "a", 0.5, 9),
        ("a", "b", 7.0, 9),
        ("c", "a", 1.0, 1),
        ("c", "b", 10.0, 2),
        ("tied", "b", 1.0, 5),
        ("tied", "a", 1.0, 5),
        *((asset, via, 2.0, 1) for via, asset in pairwise(chain_nodes)),
        ("cut-off", "island", 1.0, 1),
    ]
    paths_df = find_shortest_paths(
        create_df(spark, edges, "asset string, via string, rate double, weight bigint"),
        "usd",
    )
    short_paths = [
        ("usd", 0, None, 1.0),
        ("a", 1, "usd", 2.0),
        ("b", 1, "usd", 3.0),
        ("c", 2, "b", 30.0),
    ]
    long_paths = [
        (asset, hops, via, 7.5 * 2**hops)
        for hops, (via, asset) in enumerate(pairwise(chain_nodes), start=3)
    ]
    assert_same_rows(paths_df, [*short_paths, ("tied", 2, "a", 2.0), *long_paths])
