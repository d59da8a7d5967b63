"""Aggregate expressions shared across reports. All of them support map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, min_by, struct, when

from tickweave.functions import ColumnOrName, as_column

# Stored rows often share a timestamp, so the id is the tiebreaker.
STORE_ORDER = ("ts", "uuid")


def earliest(
    value: ColumnOrName, order_by: Sequence[ColumnOrName] = STORE_ORDER
) -> Column:
    return min_by(value, struct(*order_by))


def latest(
    value: ColumnOrName, order_by: Sequence[ColumnOrName] = STORE_ORDER
) -> Column:
    return max_by(value, struct(*order_by))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning zero if none do."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values. Avoids the floating-point error of a variance check."""
    return F.min(value) < F.max(value)
