"""Audits of message delivery completeness and latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    shiftright,
    struct,
    when,
)

from tickweave.feeds.messages import PRICES_TOPIC, TRADES_TOPIC, deduplicate_messages
from tickweave.folders import materialize
from tickweave.functions.aggregates import earliest
from tickweave.functions.clock import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    floor_time,
    interval,
    millis_between,
    period_number,
    period_start,
    seconds_between,
)
from tickweave.operators.lookup import ROW_COUNT, join_summary
from tickweave.operators.quantiles import exact_percentiles
from tickweave.operators.sequences import join_as_of, with_neighbours
from tickweave.operators.slices import SLICE_COLUMN
from tickweave.schemas import MESSAGE_KEY

OFFSETS_PER_SLICE_BITS = 16
LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per ``topic`` and partition, with the receive times around each gap."""
    offset = col("offset_no")
    prev_offset = col("before.offset_no")
    sliced = deduplicate_messages(
        messages.select("topic", *MESSAGE_KEY, "received_at")
    ).withColumn(SLICE_COLUMN, shiftright(offset, OFFSETS_PER_SLICE_BITS))
    lagged = with_neighbours(
        sliced,
        ["topic", "partition_no"],
        ["offset_no"],
        lambda window: {"before": lag(struct(offset, "received_at")).over(window)},
    )
    return lagged.filter(offset - prev_offset > 1).select(
        "topic",
        "partition_no",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("lost_messages"),
        col("before.received_at").alias("before_at"),
        col("received_at").alias("after_at"),
    )


def feed_outages(messages: DataFrame, gap_threshold: timedelta = MINUTE) -> DataFrame:
    """Find outages per ``topic`` and count the messages the other topic received during each one.

    An outage cannot fit inside one time bucket of length ``gap_threshold``, so the first and last message of
    each bucket are enough to detect them all. Each message is joined to the other topic's bucket summary to
    check whether it arrived during an outage, and only matching messages are shuffled.
    """
    bucketed = messages.withColumn(
        "period", period_number("received_at", gap_threshold)
    )
    other_topic = (
        when(col("topic") == TRADES_TOPIC, PRICES_TOPIC)
        .otherwise(TRADES_TOPIC)
        .alias("topic")
    )
    lookback_window = (
        Window.partitionBy("topic")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    period_stats = (
        bucketed.select("topic", "period", "received_at")
        .unionByName(bucketed.select(other_topic, "period"), allowMissingColumns=True)
        .groupBy("topic", "period")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count_if(isnull("received_at")).alias(ROW_COUNT),
        )
        .withColumn("last_before", F.max("last_at").over(lookback_window))
    )
    period_stats = materialize(period_stats, "feed-periods")

    received = col("received_at")
    first = col("first_at")
    last = col("last_at")
    gap_start = when(first.isNull() | (received < first), col("last_before")).when(
        received > last, last
    )
    probe_messages = bucketed.select(other_topic, "period", *MESSAGE_KEY, received)
    other_feed_counts = (
        join_summary(
            probe_messages,
            period_stats.filter(col(ROW_COUNT) > 0),
            ["topic", "period"],
            "offset_no",
        )
        .filter(gap_start.isNotNull())
        .groupBy("topic", gap_start.alias("silent_from"))
        .agg(count_distinct(*MESSAGE_KEY).alias("other_feed_messages"))
    )
    outages = period_stats.filter(
        first > col("last_before") + interval(gap_threshold)
    ).select(
        "topic",
        col("last_before").alias("silent_from"),
        first.alias("silent_until"),
        seconds_between("last_before", first).cast("double").alias("silent_seconds"),
    )
    return outages.join(other_feed_counts, ["topic", "silent_from"], "left").fillna(0)


def intake_backlog(
    messages: DataFrame, headroom_pcts: tuple[int, ...] = (0, 25, 50, 100, 200)
) -> DataFrame:
    """Simulate the peak consumer backlog per ``topic`` under different ingestion rate limits.

    Each ``minute_limit`` is ``headroom_pct`` above the mean message count of non-empty minutes. The backlog
    after each minute is the cumulative excess of arrivals over the limit, measured from its running minimum.
    """
    minute = col("minute")
    arrivals = col("arrived")
    rate_limit = col("minute_limit")
    window = Window.partitionBy("topic", "headroom_pct")
    running_window = window.orderBy("minute")
    target_rate = (
        F.sum(arrivals).over(window)
        * (100 + col("headroom_pct"))
        / (100 * count("*").over(window))
    )
    peak_minute = period_start(earliest(minute, [-col("backlog"), minute]), MINUTE)
    return (
        deduplicate_messages(
            messages.select(
                "topic",
                *MESSAGE_KEY,
                period_number("received_at", MINUTE).alias("minute")
            )
        )
        .groupBy("topic", minute)
        .agg(count("*").alias("arrived"))
        .withColumn("headroom_pct", explode(lit(list(headroom_pcts))))
        .withColumn("minute_limit", ceil(target_rate))
        .withColumn(
            "surplus_before",
            F.sum(arrivals).over(running_window) - arrivals - rate_limit * minute,
        )
        .withColumn(
            "carried",
            col("surplus_before") - F.min("surplus_before").over(running_window),
        )
        .withColumn("backlog", greatest(col("carried") + arrivals - rate_limit, lit(0)))
        .groupBy("topic", "headroom_pct", rate_limit)
        .agg(
            F.max("backlog").alias("peak_backlog"),
            when(F.max("backlog") > 0, peak_minute).alias("peak_minute"),
        )
        .withColumn("peak_delay_minutes", col("peak_backlog") / rate_limit)
    )


def ingest_latency(trades: DataFrame, slow_threshold: timedelta = MINUTE) -> DataFrame:
    """Compute exact percentiles of the latency from event time to write time, per exchange and write hour."""
    latencies = trades.withColumns(
        {
            "hour_start": floor_time("written_at", HOUR),
            "delay": millis_between("ts", "written_at"),
        }
    )
    extra_aggs = {
        "max_ms": F.max("delay"),
        "ahead_trades": count_if(col("delay") < 0),
        "slow_trades": count_if(col("delay") > slow_threshold // MILLISECOND),
    }
    keys = ["exchange", "hour_start"]
    return exact_percentiles(
        latencies, keys, "delay", LATENCY_PERCENTILES, extra_aggs
    ).select(*keys, col(ROW_COUNT).alias("trades"), *LATENCY_PERCENTILES, *extra_aggs)


def late_trade_report(
    trades: DataFrame, allowed_seconds: tuple[int, ...] = (10, 60, 600, 3600)
) -> DataFrame:
    """Count the trades per exchange that a watermark would drop at each allowed lateness.

    Lateness is how far a trade lags behind the maximum event time of all earlier writes (the ``front`` column).
    """
    effective_from = (col("written_at") + interval(MICROSECOND)).alias("written_at")
    max_event_times = trades.groupBy(effective_from).agg(F.max("ts").alias("front"))
    joined = join_as_of(
        trades.select("uuid", "exchange", "ts", "written_at"),
        max_event_times,
        [],
        "written_at",
        "front",
    )
    lateness = col("front") - col("ts")
    late_counts = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            count("*").alias("trades"),
            count_if(lateness > interval(timedelta(seconds=seconds))).alias(
                "late_trades"
            ),
        )
        for seconds in allowed_seconds
    ]
    return (
        joined.groupBy("exchange")
        .agg(array(*late_counts).alias("losses"))
        .select("exchange", inline("losses"))
        .withColumn("late_share", col("late_trades") / col("trades"))
    )
