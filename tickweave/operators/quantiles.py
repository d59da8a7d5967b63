"""Exact percentiles per key, without sorting or buffering a key's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    percentile_approx,
    raise_error,
    struct,
    when,
)

from tickweave.operators.lookup import ROW_COUNT, join_summary

SKETCH_ACCURACY = 10_000

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY. Brackets allow for three times that.
_BRACKET_MARGIN = 3 / SKETCH_ACCURACY


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    totals: Mapping[str, Column] | None = None,
    row_id: str = "uuid",
) -> DataFrame:
    """Return each key's ``row_count`` n and, for each named percentile p, the value at rank ``ceil(p * n / 100)``.

    The first pass brackets every percentile with a sketch and computes any additional aggregates in ``totals``.
    The second pass builds a histogram with one bucket per value inside a bracket and one per gap between brackets,
    so only a small fraction of each key's values is ranked. ``value_col`` must not contain nulls.
    """
    totals = totals or {}
    quantiles = [percentile / 100 for percentile in sorted(percentiles.values())]
    bracket_quantiles = [
        min(max(quantile + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for quantile in quantiles
        for sign in (-1, 1)
    ]
    summary = df.groupBy(*keys).agg(
        count("*").alias(ROW_COUNT),
        percentile_approx(value_col, bracket_quantiles, SKETCH_ACCURACY).alias(
            "_brackets"
        ),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    histogram = (
        join_summary(df.select(*keys, value_col, row_id), summary, keys, row_id)
        .withColumn(
            "_cell",
            coalesce(
                *(
                    _histogram_bucket(col(value_col), bracket_idx)
                    for bracket_idx in range(len(quantiles))
                )
            ),
        )
        .filter(isnotnull("_cell"))
        .groupBy(*keys, ROW_COUNT, *totals, "_cell")
        .agg(count("*").alias("_rows"))
    )
    ranked = histogram.withColumn(
        "_rank", F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_cell"))
    )
    return ranked.groupBy(*keys, ROW_COUNT, *totals).agg(
        *(
            _value_at_percentile(percentile).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _histogram_bucket(value: Column, bracket_idx: int) -> Column:
    """Give each value inside the bracket its own bucket; lower values share one that sorts just before the bracket."""
    low = get("_brackets", 2 * bracket_idx)
    high = get("_brackets", 2 * bracket_idx + 1)
    return when(
        value <= high,
        struct(greatest(value, low).alias("value"), (value >= low).alias("exact")),
    )


def _value_at_percentile(percentile: int) -> Column:
    bucket = F.min(
        when(col("_rank") * 100 >= col(ROW_COUNT) * percentile, col("_cell"))
    )
    return when(bucket["exact"], bucket["value"]).otherwise(
        raise_error("A percentile lies outside its bracket.")
    )
