"""Detection of anchor ticks, where a coin's price has moved by a given percentage since the previous anchor.

The rule is sequential: each anchor is the reference price for the next. To avoid processing a hot coin in a
single task, its ticks are split into time slices and processed in three passes:

1. Summarize each slice's outcome for any possible starting anchor. Its first new anchor must be a running
   high or low of the slice, so the summary lists only those candidate ticks, each with its outcome.
2. Propagate the coin's anchor through the summaries to resolve each slice's starting anchor. Summaries are small
   unless the price drifts in one direction; large ones are processed sequentially in chunks of bounded size.
3. Apply the rule to each slice from its starting anchor. Unsliced coins need only this pass.
"""

import math
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from tickweave.folders import Workspace
from tickweave.functions.aggregates import STORE_ORDER
from tickweave.limits import MAX_CANDIDATES_PER_TASK
from tickweave.operators.slices import SLICE_COLUMN, with_time_slices, is_sliced

ANCHORS_SCHEMA = "base string, price double, alert_no bigint"

_ANCHOR_TICKS_SCHEMA = "uuid string, base string, ts timestamp_ntz, price double, anchor_price double, alert_no bigint"
_SLICE_SUMMARY_SCHEMA = f"base string, {SLICE_COLUMN} bigint, place bigint, price double, last_anchor double, alerts bigint"
_SLICE_STARTS_SCHEMA = f"{ANCHORS_SCHEMA}, {SLICE_COLUMN} bigint"


def find_anchor_ticks(
    ticks: DataFrame, anchors: DataFrame, move_pct: float, workspace: Workspace
) -> DataFrame:
    """Return the ticks that become their coin's anchor, each with the previous ``anchor_price`` and its ``alert_no``.

    Each coin resumes from its row in ``anchors``. A coin without one starts at its first tick, with ``alert_no`` 0.
    The result may depend on tables in ``workspace``.
    """
    band = _ThresholdBand(up=(100 + move_pct) / 100, down=(100 - move_pct) / 100)
    ticks = with_time_slices(ticks, ["base"])
    partition_keys = ["base"]
    if is_sliced(ticks):
        partition_keys = ["base", SLICE_COLUMN]
        slices = ticks.filter(isnotnull(SLICE_COLUMN)).groupBy(*partition_keys)
        summaries = workspace.save(
            slices.applyInArrow(
                lambda table: _summarize_slice(table, band), _SLICE_SUMMARY_SCHEMA
            )
        )
        anchors = anchors.unionByName(
            _resolve_start_anchors(summaries, anchors, band, workspace),
            allowMissingColumns=True,
        )
    # Anchor rows have a null timestamp, so they sort before the ticks they apply to.
    partitioned = ticks.unionByName(anchors, allowMissingColumns=True).repartition(
        *partition_keys
    )
    return partitioned.sortWithinPartitions(*partition_keys, *STORE_ORDER).mapInArrow(
        lambda batches: _emit_anchor_ticks(batches, band), _ANCHOR_TICKS_SCHEMA
    )


@dataclass(frozen=True)
class _ThresholdBand:
    """Upper and lower price thresholds, as multiples of the anchor price."""

    up: float
    down: float

    def is_left(self, anchor: float, price: float) -> bool:
        return price >= anchor * self.up or price <= anchor * self.down

    def next_exit(self, anchor: float | None, prices: np.ndarray, start: int) -> int:
        """Return the first index at or after ``start`` whose price breaches the band, or ``len(prices)`` if none."""
        return (
            start
            if anchor is None
            else _find_next_breach(prices, start, anchor * self.down, anchor * self.up)
        )

    def may_hold(self, low: float, high: float) -> bool:
        """Return False only if no anchor's band contains both prices. Allows a wide margin for rounding error."""
        return high * self.down**2 <= low * self.up


def _find_next_breach(
    prices: np.ndarray, start: int, floor: float, ceiling: float
) -> int:
    """Find the first index from ``start`` whose price is at or beyond a bound, scanning in chunks of doubling size."""
    chunk_size = 32
    while start < len(prices):
        chunk = prices[start : start + chunk_size]
        if len(breaches := np.flatnonzero((chunk <= floor) | (chunk >= ceiling))):
            return start + int(breaches[0])
        start = start + chunk_size
        chunk_size = 2 * chunk_size
    return len(prices)


def _summarize_slice(ticks: pa.Table, band: _ThresholdBand) -> pa.Table:
    """Compute the final anchor and alert count for each tick that could be the slice's first new anchor.

    ``pending`` holds the potential anchors whose band has not been breached yet, sorted by price. Ticks that
    neither breach such a band nor set a new high or low are skipped.
    """
    prices = ticks.sort_by([(name, "ascending") for name in STORE_ORDER])[
        "price"
    ].to_numpy()
    candidates, successor, pending = [], {}, []
    idx, low, high = 0, math.inf, 0.0
    while idx < len(prices):
        price = float(prices[idx])
        if not low <= price <= high and band.may_hold(low, high):
            low, high = min(low, price), max(high, price)
            candidates.append(idx)
        for end in (0, -1):
            while pending and band.is_left(pending[end][0], price):
                successor[pending.pop(end)[1]] = idx
        insort(pending, (price, idx))
        floor = pending[-1][0] * band.down
        ceiling = pending[0][0] * band.up
        if band.may_hold(low, high):
            floor = max(floor, math.nextafter(low, 0))
            ceiling = min(ceiling, math.nextafter(high, math.inf))
        idx = _find_next_breach(prices, idx + 1, floor, ceiling)

    outcomes = {idx: (price, 1) for price, idx in pending}
    for idx in sorted(successor, reverse=True):
        last_anchor, alerts = outcomes[successor[idx]]
        outcomes[idx] = last_anchor, alerts + 1
    last_anchors, alerts = zip(*(outcomes[idx] for idx in candidates))
    key_columns = {
        name: pa.repeat(ticks[name][0], len(candidates))
        for name in ("base", SLICE_COLUMN)
    }
    return pa.table(
        {
            **key_columns,
            "place": candidates,
            "price": prices[candidates],
            "last_anchor": last_anchors,
            "alerts": alerts,
        }
    )


def _resolve_start_anchors(
    reports: DataFrame, anchors: DataFrame, band: _ThresholdBand, workspace: Workspace
) -> DataFrame:
    """Return the starting anchor of each slice whose coin already has an anchor at that point."""
    # One row per slice number, so a few thousand at most. Only the first slice number of each chunk is collected.
    slice_sizes = (
        reports.groupBy("base", SLICE_COLUMN)
        .count()
        .groupBy(SLICE_COLUMN)
        .agg(F.max("count").alias("size"))
    )
    preceding_size = F.sum("size").over(Window.orderBy(SLICE_COLUMN)) - col("size")
    chunks = slice_sizes.withColumn(
        "leg",
        F.floor(preceding_size / MAX_CANDIDATES_PER_TASK.of(reports.sparkSession)),
    )
    boundaries = sorted(
        start_slice
        for _, start_slice in chunks.groupBy("leg").min(SLICE_COLUMN).collect()
    )

    starts_location = workspace.new_location()
    for start_slice, end_slice in pairwise([*boundaries, np.iinfo(np.int64).max]):
        chunk = reports.filter(
            (col(SLICE_COLUMN) >= start_slice) & (col(SLICE_COLUMN) < end_slice)
        )
        by_coin = chunk.join(
            anchors.toDF("base", "first_anchor", "first_alert_no"), "base", "left"
        ).groupBy("base")
        resolved = (starts_location / f"leg={start_slice}").save(
            by_coin.applyInArrow(
                lambda table: _thread_slices(table, band), _SLICE_STARTS_SCHEMA
            )
        )
        if start_slice != boundaries[-1]:
            end_anchors = resolved.filter(isnull(SLICE_COLUMN)).drop(SLICE_COLUMN)
            anchors = workspace.save(
                anchors.join(end_anchors, "base", "left_anti").union(end_anchors)
            )
    return starts_location.read(_SLICE_STARTS_SCHEMA).filter(isnotnull(SLICE_COLUMN))


def _thread_slices(reports: pa.Table, band: _ThresholdBand) -> pa.Table:
    """Return the starting anchor of each of a coin's slices, plus the final anchor with a null slice number."""
    reports = reports.sort_by([(SLICE_COLUMN, "ascending"), ("place", "ascending")])
    slices = reports[SLICE_COLUMN].to_numpy()
    prices = reports["price"].to_numpy()
    anchor = reports["first_anchor"][0].as_py()
    alert_no = -1 if anchor is None else reports["first_alert_no"][0].as_py()
    start_anchors = []
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slices, prepend=-1)), len(slices)]
    ):
        if anchor is not None:
            start_anchors.append((anchor, alert_no, slices[start]))
        if (idx := band.next_exit(anchor, prices[:end], start)) < end:
            anchor = reports["last_anchor"][idx].as_py()
            alert_no = alert_no + reports["alerts"][idx].as_py()
    anchors, alert_numbers, slice_numbers = zip(
        *start_anchors, (anchor, alert_no, None)
    )
    base = pa.repeat(reports["base"][0], len(anchors))
    return pa.table(
        {
            "base": base,
            "price": anchors,
            "alert_no": alert_numbers,
            SLICE_COLUMN: pa.array(slice_numbers, pa.int64()),
        }
    )


def _emit_anchor_ticks(
    batches: Iterator[pa.RecordBatch], band: _ThresholdBand
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor ticks of a sorted partition. Input rows with an ``alert_no`` are starting anchors."""
    coin, anchor, alert_no = None, None, -1
    for batch in batches:
        indices, anchors, alert_numbers = [], [], []
        prices = batch["price"].to_numpy()
        is_start_anchor = batch["alert_no"].is_valid().to_numpy(zero_copy_only=False)
        is_new_coin = (
            np.diff(batch["base"].dictionary_encode().indices.to_numpy(), prepend=-1)
            != 0
        )
        for idx, end in pairwise(
            [*np.flatnonzero(is_new_coin | is_start_anchor).tolist(), len(prices)]
        ):
            if batch["base"][idx].as_py() != coin:
                coin = batch["base"][idx].as_py()
                anchor = None
                alert_no = -1
            if is_start_anchor[idx]:
                anchor = prices[idx]
                alert_no = batch["alert_no"][idx].as_py()
                idx = idx + 1
            while (idx := band.next_exit(anchor, prices[:end], idx)) < end:
                indices.append(idx)
                anchors.append(anchor)
                anchor = prices[idx]
                alert_no = alert_no + 1
                idx = idx + 1
                alert_numbers.append(alert_no)
        yield (
            batch.select(["uuid", "base", "ts", "price"])
            .take(pa.array(indices, pa.int64()))
            .append_column("anchor_price", pa.array(anchors, pa.float64()))
            .append_column("alert_no", pa.array(alert_numbers, pa.int64()))
        )
