"""Window functions over series too large for one task.

A window partitioned by coin sorts all rows of a hot coin in one task. These operators partition by key and
slice instead, and handle slice boundaries in a second window that reads only a few rows per slice.
``slice_no`` must be non-decreasing in each key's sort order; see ``operators.slices``. Unsliced input falls
back to a regular window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lead, lit

from tickweave.operators.slices import SLICE_COLUMN, TimeSlices, is_sliced


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns with offsets up to ``reach``, as if partitioned by ``keys`` alone.

    Interior rows are computed within their slice. Boundary rows are computed in a second window over the
    boundary rows of all the key's slices. ``order_by`` must be unique within a key.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    if not is_sliced(df):
        return df.withColumns(build_columns(key_window))
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)

    def is_near_boundary(offset: int) -> Column:
        lag_slice = lag(SLICE_COLUMN, offset).over(slice_window)
        lead_slice = lead(SLICE_COLUMN, offset).over(slice_window)
        return ~(
            lag_slice.eqNullSafe(col(SLICE_COLUMN))
            & lead_slice.eqNullSafe(col(SLICE_COLUMN))
        )

    flagged = df.withColumns(
        {
            "_at_cut": is_near_boundary(reach),
            "_in_reach_of_cut": is_near_boundary(2 * reach),
        }
    )
    interior_rows = flagged.withColumns(build_columns(slice_window)).filter(
        ~col("_at_cut")
    )
    boundary_rows = (
        flagged.filter("_in_reach_of_cut")
        .withColumns(build_columns(key_window))
        .filter("_at_cut")
    )
    return interior_rows.unionByName(boundary_rows).drop(
        SLICE_COLUMN, "_at_cut", "_in_reach_of_cut"
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_col`` per key, including the current row.

    Each slice starts from a seed row that holds the maximum of the preceding slices, so no join is needed.
    """
    running_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    if not is_sliced(df):
        return df.withColumn(
            output_col,
            F.max(value_col).over(running_window.partitionBy(*keys).orderBy(*order_by)),
        )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        df.filter(isnotnull(SLICE_COLUMN))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.max(value_col).alias(value_col))
        .withColumns(
            {value_col: F.max(value_col).over(preceding_slices), "_is_row": lit(False)}
        )
    )
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.max(value_col).over(
                running_window.partitionBy(*keys, SLICE_COLUMN).orderBy(
                    "_is_row", *order_by
                )
            ),
        )
        .filter("_is_row")
        .drop(SLICE_COLUMN, "_is_row")
    )


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    row_id: str = "uuid",
) -> DataFrame:
    """Add the maximum ``value_col`` among the ``events`` with the same keys at or before each row's ``time_col``.

    To get the latest event, make ``value_col`` a struct whose first field is the event time. Deduplicate the events
    by key and timestamp first. Rows and events are unioned into one sequence, which avoids a range join and
    shuffles each row once. Key matching is null-safe.
    """
    merged = df.withColumn("_asks", lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    sliced = TimeSlices.of(merged.select(*keys, time_col), keys, time_col).assign(
        merged, row_id
    )
    return (
        with_running_max(sliced, keys, [time_col, "_asks"], value_col, value_col)
        .filter("_asks")
        .drop("_asks")
    )
