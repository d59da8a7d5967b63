"""Time-based slicing of hot keys into contiguous, similarly sized ranges to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    greatest,
    lit,
    rpad,
    when,
    xxhash64,
)

from tickweave.functions.clock import EPOCH, timestamp_literal, seconds_between
from tickweave.limits import MIN_SLICE_ROWS
from tickweave.session import get_shuffle_partitions

SLICE_COLUMN = "slice_no"
SLICES_PER_TASK = 8
MAX_SLICES = 16_384

_SAMPLES_PER_SLICE = 100

# Doubles retain microsecond precision up to this many seconds from the epoch.
_EXACT_SECONDS = 2.0**32
_ID_PREFIX_BYTES = 3


@dataclass(frozen=True)
class TimeSlices:
    """Slice boundaries for a table's hot keys (``busy``), whose row counts exceed the target slice size.

    Keys are stored as hashes and ``borders`` as epoch seconds. ``crowded`` lists hot timestamps that exceed a
    slice on their own, such as a trade replayed millions of times. These are split further by a prefix of
    each row's random ID. Slicing only affects load balancing, never results.
    """

    keys: Sequence[str]
    time: str
    busy: Sequence[int] = ()
    borders: Sequence[float] = ()
    crowded: Sequence[float] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], time_col: str) -> TimeSlices:
        """Detect hot keys by row count and estimate slice boundaries from a sample of their timestamps.

        If ``keys`` is empty, the whole table is treated as one series and sliced regardless of its size.
        """
        spark = df.sparkSession
        max_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
        min_slice_size = MIN_SLICE_ROWS.of(spark) if keys else 0
        key_counts = df.groupBy(_key_hash(keys).alias("key")).agg(
            count("*").alias("size")
        )
        slice_size = key_counts.agg(
            greatest(F.sum("size") / max_slices, lit(min_slice_size))
        ).scalar()
        # The collect is bounded because fewer than max_slices keys can exceed the slice size.
        hot_keys = (
            key_counts.withColumn("slices", col("size") / slice_size)
            .filter(col("slices") > 1)
            .collect()
        )
        if not hot_keys:
            return cls(keys, time_col)

        hashes = [row.key for row in hot_keys]
        num_slices = math.ceil(sum(row.slices for row in hot_keys))
        fraction = min(
            _SAMPLES_PER_SLICE * num_slices / sum(row.size for row in hot_keys), 1.0
        )
        sample = (
            df.filter(_key_hash(keys).isin(hashes))
            .sample(fraction, seed=0)
            .select(_to_epoch_seconds(time_col).alias("at"))
        )
        quantiles = sample.approxQuantile(
            "at", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
        )
        hot_timestamps = {
            ts
            for ts, next_ts in pairwise(quantiles)
            if ts == next_ts and abs(ts) < _EXACT_SECONDS
        }
        boundaries = {
            0.0,
            *quantiles,
            *(math.nextafter(ts, math.inf) for ts in hot_timestamps),
        }
        return cls(keys, time_col, hashes, sorted(boundaries), sorted(hot_timestamps))

    def assign(self, df: DataFrame, id_col: str = "uuid") -> DataFrame:
        """Add ``slice_no``, which is non-decreasing within a key ordered by time and then ID, nulls first.

        The value is null for unsliced keys. The column is omitted if there are no hot keys.
        """
        if not self.busy:
            return df
        hot_key_ts = when(
            _key_hash(self.keys).isin(self.busy), _to_epoch_seconds(self.time)
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.borders, math.inf],
            inputCol="_at",
            outputCol="_bucket",
        )
        id_prefix = conv(rpad(F.hex(id_col), 2 * _ID_PREFIX_BYTES, "0"), 16, 10).cast(
            "long"
        )
        sub_bucket = coalesce(when(col("_at").isin(self.crowded), id_prefix), lit(0))
        slice_no = col("_bucket").cast("long") * 256**_ID_PREFIX_BYTES + sub_bucket
        return bucketizer.transform(df.withColumn("_at", hot_key_ts)).select(
            *df.columns, slice_no.alias(SLICE_COLUMN)
        )


def with_time_slices(
    df: DataFrame, keys: Sequence[str], time_col: str = "ts", id_col: str = "uuid"
) -> DataFrame:
    """Fit ``TimeSlices`` to ``df`` and assign its rows to slices."""
    return TimeSlices.of(df, keys, time_col).assign(df, id_col)


def is_sliced(df: DataFrame) -> bool:
    return SLICE_COLUMN in df.columns


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _to_epoch_seconds(time_col: str) -> Column:
    return seconds_between(timestamp_literal(EPOCH), time_col).cast("double")
