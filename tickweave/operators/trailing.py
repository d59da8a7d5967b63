"""Rolling sums and exponential moving averages, computed in linear time."""

import math
import sys
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from tickweave.functions.clock import interval, period_number

# Weights grow geometrically within a block, so limit the block size to avoid overflow.
_STEPS_PER_BLOCK = 128

# Log of the weight below which even the largest double underflows to zero.
_LOG_UNDERFLOW_THRESHOLD = math.log(math.ulp(0.0)) - math.log(sys.float_info.max)


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute rolling sums of ``values`` over ``(t - width, t]`` for each key and timestamp ``t``.

    A sliding frame would recompute every range, and subtracting cumulative sums loses precision when small
    values follow large ones. Instead, each range is split into a prefix of its own time bucket and a suffix of
    the previous one. Each timestamp is copied one bucket forward, making the two parts cumulative sums in
    opposite directions. Rows are pre-aggregated, so window size depends only on the distinct timestamps.
    """
    ts_totals = df.groupBy(*keys, time_col).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    is_shifted = col("_is_echo")
    expanded = (
        ts_totals.withColumn("_is_echo", explode(lit([False, True])))
        .withColumn(
            time_col,
            when(is_shifted, col(time_col) + interval(width)).otherwise(col(time_col)),
        )
        .withColumn("_period", period_number(time_col, width))
    )
    period_window = Window.partitionBy(*keys, "_period").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = period_window.orderBy(time_col)
    desc_window = period_window.orderBy(desc(time_col), is_shifted)

    def rolling_sum(name: str) -> Column:
        prefix_sum = F.sum(when(~is_shifted, col(name))).over(asc_window)
        suffix_sum = F.sum(when(is_shifted, col(name)).otherwise(0)).over(desc_window)
        return prefix_sum + suffix_sum

    return (
        expanded.withColumns({name: rolling_sum(name) for name in values})
        .filter(~is_shifted)
        .select(ts_totals.columns)
    )


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add ``step_no`` and one exponential moving average (EMA) of ``value_col`` per named span.

    Each EMA is seeded with the first value and uses a smoothing factor of ``2 / (span + 1)``. It is computed as
    a weighted cumulative sum within each block of steps, plus a carry-over aggregated from earlier block totals.
    ``df`` should already be aggregated into time buckets, since each key is numbered in one window partition.
    """
    if min(spans.values()) < 2:
        raise ValueError("A span must be at least 2 steps.")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    step = col("step_no")
    block_offset = (step - 1) % _STEPS_PER_BLOCK
    steps = df.withColumn(
        "step_no",
        row_number().over(Window.partitionBy(*keys).orderBy(order_col)).cast("long"),
    )
    weighted_terms = steps.withColumn(
        "_block", floor((step - 1) / _STEPS_PER_BLOCK)
    ).withColumns(
        {
            name: col(value_col)
            * when(step == 1, 1.0).otherwise(1 - decay)
            / F.pow(decay, block_offset)
            for name, decay in decays.items()
        }
    )
    lookback_blocks = math.ceil(
        _LOG_UNDERFLOW_THRESHOLD / math.log(max(decays.values())) / _STEPS_PER_BLOCK
    )
    lookback_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(-lookback_blocks, -1)
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_carryover(name: str) -> Column:
        block_decay = decays[name] ** _STEPS_PER_BLOCK
        block_totals = collect_list(F.sum(name)).over(lookback_window)
        return aggregate(
            block_totals, lit(0.0), lambda acc, total: (acc + total) * block_decay
        ).alias(name)

    carryovers = weighted_terms.groupBy(*keys, "_block").agg(
        struct(*map(compute_carryover, decays)).alias("_carried")
    )
    averages = {
        name: (col("_carried")[name] + F.sum(name).over(block_window))
        * F.pow(decay, block_offset)
        for name, decay in decays.items()
    }
    return (
        weighted_terms.join(carryovers, [*keys, "_block"])
        .withColumns(averages)
        .drop("_block", "_carried")
    )
