"""Tests that timestamp arithmetic uses UTC regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import col

from tests.support import assert_same_rows, create_df, collect_rows
from tickweave.functions import clock

# Range boundaries, the epoch, and the DST gap and overlap in the test session's time zone.
TIMES = [
    datetime(1900, 1, 1, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30, 15, 500),
    datetime(2024, 11, 3, 1, 30),
    datetime.max,
]


def test_timestamp_truncation_formatting_and_arithmetic_use_utc(spark):
    result_df = create_df(spark, [(ts,) for ts in TIMES], "time timestamp_ntz").select(
        clock.floor_time("time", clock.HOUR),
        clock.format_to_seconds("time"),
        clock.period_label("time", clock.HOUR),
        clock.millis_between(clock.timestamp_literal(clock.EPOCH), "time"),
        clock.from_epoch_micros(clock.epoch_micros("time")),
    )
    expected = [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            f"{ts:%Y-%m-%d %H:%M:%S}",
            f"{ts:%Y-%m-%d_%H-00}",
            (ts - clock.EPOCH) // clock.MILLISECOND,
            ts,
        )
        for ts in TIMES
    ]
    assert_same_rows(result_df, expected)


def test_out_of_range_epoch_millis_return_null(spark):
    epoch_millis = [
        -1,
        0,
        clock.LAST_EPOCH_MILLISECOND,
        clock.LAST_EPOCH_MILLISECOND + 1,
        2**63 - 1,
    ]
    timestamps_df = create_df(
        spark, [(millis,) for millis in epoch_millis], "ms bigint"
    ).select(clock.from_epoch_millis(col("ms")))
    max_timestamp = datetime.max.replace(microsecond=999000)
    assert collect_rows(timestamps_df) == [
        (None,),
        (clock.EPOCH,),
        (max_timestamp,),
        (None,),
        (None,),
    ]


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    noon_in_seoul = datetime(2024, 3, 10, 12, tzinfo=timezone(timedelta(hours=9)))
    assert spark.range(1).select(clock.timestamp_literal(noon_in_seoul)).first()[
        0
    ] == datetime(2024, 3, 10, 3)
