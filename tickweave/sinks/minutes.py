"""Read selected minutes from a table using partition pruning and predicate pushdown.

The table must have ``period=...`` partition folders and a ``minute`` column with each row's minute index. The column
is numeric because Parquet file and page skipping works for numbers but not for ``timestamp_ntz`` values.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickweave.folders import Location
from tickweave.functions import ColumnOrName
from tickweave.functions.clock import (
    MINUTE,
    format_period_label,
    period_label,
    period_number,
)

# Maximum number of minute ranges per filter. Above this, ranges merge across the smallest gaps, which are read too.
_MAX_RANGES = 32


def time_partition_columns(
    time_col: ColumnOrName, width: timedelta
) -> dict[str, Column]:
    """Derive the ``minute`` index and ``period`` partition columns from ``time_col``."""
    return {
        "minute": period_number(time_col, MINUTE),
        "period": period_label(time_col, width),
    }


@dataclass(frozen=True)
class MinuteSet:
    """Minute indexes in a table partitioned into periods of ``width``. The set's size is bounded by its time span."""

    numbers: frozenset[int]
    width: timedelta

    @classmethod
    def of(cls, df: DataFrame, width: timedelta) -> MinuteSet:
        return cls(
            frozenset(minute for (minute,) in df.select("minute").distinct().collect()),
            width,
        )

    def shifted(self, offsets: Iterable[int]) -> MinuteSet:
        return MinuteSet(
            frozenset(minute + offset for offset in offsets for minute in self.numbers),
            self.width,
        )

    def read(self, table: Location, schema: StructType | str) -> DataFrame:
        """Read all rows for these minutes, possibly with extra rows. Partition folders may have a ``--`` suffix."""
        periods = {
            f"period={format_period_label(datetime.min + minute * MINUTE, self.width)}"
            for minute in self.numbers
        }
        folders = [name for name in table.names() if name.partition("--")[0] in periods]
        return table.read(schema, folders).filter(self._runs())

    def pick(self, df: DataFrame) -> DataFrame:
        """Apply the same minute filter as ``read`` to an existing DataFrame."""
        return df.filter(self._runs())

    def _runs(self) -> Column:
        minutes = sorted(self.numbers)
        gaps = sorted(
            (gap for gap in pairwise(minutes) if gap[1] - gap[0] > 1),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [
                *minutes[:1],
                *(bound for gap in gaps[: _MAX_RANGES - 1] for bound in gap),
                *minutes[-1:],
            ]
        )
        range_predicates = (
            col("minute").between(start, end)
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        return reduce(operator.or_, range_predicates, lit(False))
