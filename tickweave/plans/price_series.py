"""Time series analysis of the price store.

Most reports first aggregate ticks into time buckets, which allows map-side partial aggregation. Subsequent
per-coin windows hold one row per bucket, so their size depends on the time range rather than the tick count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    log,
    max_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickweave.feeds.prices import parse_price_ticks
from tickweave.functions.aggregates import (
    STORE_ORDER,
    earliest,
    latest,
    has_multiple_values,
)
from tickweave.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    date_of,
    floor_time,
    interval,
    period_number,
    period_start,
    seconds_between,
)
from tickweave.operators.lookup import ROW_COUNT, join_summary
from tickweave.operators.sequences import with_running_max
from tickweave.operators.trailing import with_exponential_averages
from tickweave.plans.records import (
    get_closing_prices,
    compute_hourly_returns,
    newest,
    get_sliced_ticks,
)

MIN_SHARED_HOURS = 3


def price_grid_filled(
    prices: DataFrame,
    step: timedelta = 5 * MINUTE,
    lookback: timedelta = DAY,
    stale_after: timedelta = HOUR,
) -> DataFrame:
    """Forward-fill each coin's price at every multiple of ``step`` over the ``lookback`` ending at the latest row."""
    last_point = newest(prices.select("ts")).select(period_number("now", step)).scalar()
    first_point = last_point - (lookback // step - 1)
    next_point = period_number(col("ts") - interval(MICROSECOND), step) + 1
    fill_end = coalesce(
        lead("point").over(Window.partitionBy("base").orderBy("point")) - 1, last_point
    )
    return (
        parse_price_ticks(prices)
        .filter(next_point <= last_point)
        .withColumn("point", greatest(next_point, first_point))
        .groupBy("base", "point")
        .agg(latest("price").alias("price"), F.max("ts").alias("tick_ts"))
        .withColumn("held_until", fill_end)
        .withColumn("point", explode(sequence("point", "held_until")))
        .select(
            "base", period_start("point", step).alias("grid_time"), "price", "tick_ts"
        )
        .withColumn("stale", col("tick_ts") + interval(stale_after) <= col("grid_time"))
    )


def price_chart_thinning(prices: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Downsample to the first, last, lowest and highest tick per coin and bucket (M4), preserving the chart shape."""
    tick = struct(*STORE_ORDER, "price")
    agg_exprs = {
        "first": F.min(tick),
        "last": F.max(tick),
        "low": earliest(tick, ["price", *STORE_ORDER]),
        "high": earliest(tick, [-col("price"), *STORE_ORDER]),
    }
    return (
        parse_price_ticks(prices)
        .groupBy("base", period_number("ts", width).alias("period"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn("tick", explode(array_distinct(array(*agg_exprs))))
        .select(
            *("tick.uuid", "base", "tick.ts", "tick.price"),
            *((col("tick") == col(name)).alias(f"is_{name}") for name in agg_exprs),
        )
    )


def time_weighted_price(prices: DataFrame) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP) for each coin.

    A price is valid until the next tick, capped at one hour and at the store's latest timestamp. Only an hour's
    last price can carry over into the next hour, so all others are weighted within their coin and hour partition.
    """
    now = newest(prices.select("ts")).scalar()
    next_ts_in_hour = lead("ts").over(
        Window.partitionBy("base", "hour_start").orderBy("ts")
    )
    hourly_stats = (
        parse_price_ticks(prices)
        .groupBy("ts", "base")
        .agg(max_by("price", "uuid").alias("price"))
        .withColumn("hour_start", floor_time("ts", HOUR))
        .withColumn("seconds", seconds_between("ts", coalesce(next_ts_in_hour, "ts")))
        .groupBy("base", "hour_start")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("price", "ts").alias("last_price"),
            F.sum(col("price") * col("seconds")).alias("settled"),
        )
    )
    next_tick_ts = lead("first_ts").over(
        Window.partitionBy("base").orderBy("hour_start")
    )
    hour_end = col("hour_start") + interval(HOUR)
    split_ts = least("stands_until", hour_end)
    current_hour = struct(
        "hour_start",
        seconds_between("first_ts", split_ts).alias("seconds"),
        (
            col("settled") + col("last_price") * seconds_between("last_ts", split_ts)
        ).alias("weighted"),
    )
    next_hour = struct(
        hour_end.alias("hour_start"),
        seconds_between(split_ts, "stands_until").alias("seconds"),
        (col("last_price") * seconds_between(split_ts, "stands_until")).alias(
            "weighted"
        ),
    )
    return (
        hourly_stats.withColumn(
            "stands_until", least(next_tick_ts, col("last_ts") + interval(HOUR), now)
        )
        .select("base", inline(array(current_hour, next_hour)))
        .filter(col("seconds") > 0)
        .groupBy("base", "hour_start")
        .agg(
            F.sum("seconds").cast("double").alias("covered_seconds"),
            (F.sum("weighted") / F.sum("seconds")).alias("average_price"),
        )
    )


def price_moving_averages(
    prices: DataFrame, window_minutes: tuple[int, ...] = (15, 60)
) -> DataFrame:
    """Compute trailing moving averages of each coin's minute closes. Minutes without ticks are skipped, not filled."""
    coin_window = Window.partitionBy("base").orderBy("minute_no")
    averages = {}
    for minutes in window_minutes:
        trailing_window = coin_window.rangeBetween(1 - minutes, 0)
        averages[f"average_{minutes}m"] = avg("close_price").over(trailing_window)
        averages[f"minutes_{minutes}m"] = count("*").over(trailing_window)
    closes = get_closing_prices(prices, MINUTE, "minute_start")
    return (
        closes.withColumn("minute_no", period_number("minute_start", MINUTE))
        .withColumns(averages)
        .drop("minute_no")
    )


def price_trend_ema(
    prices: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow exponential moving averages over each coin's full history of minute closes."""
    closes = get_closing_prices(prices, MINUTE, "minute_start")
    spans = {"ema_fast": fast_span, "ema_slow": slow_span}
    emas = with_exponential_averages(
        closes, ["base"], "minute_start", "close_price", spans
    )
    return emas.select("base", "minute_start", "step_no", "close_price", *spans)


def realized_volatility(prices: DataFrame, step: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute daily volatility per coin as the square root of the sum of squared close-to-close log returns."""
    previous_close = lag("close_price").over(
        Window.partitionBy("base", "price_date").orderBy("start")
    )
    return (
        get_closing_prices(prices, step, "start")
        .withColumn("price_date", date_of("start"))
        .withColumn("move", F.abs(log(col("close_price") / previous_close)))
        .filter(isnotnull("move"))
        .groupBy("base", "price_date")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(col("move") * col("move"))).alias("volatility"),
            F.max("move").alias("largest_move"),
        )
    )


def price_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, as a fraction of the peak price, and its recovery timestamp.

    A running maximum identifies the trough, taking the earliest on ties. A second pass over the ticks finds when
    the peak was first reached and first recovered. A coin with no drawdown has its first tick as peak and trough.
    """
    price, peak = col("price"), col("peak_price")
    trough = struct(
        "drawdown",
        peak,
        price.alias("trough_price"),
        struct(*STORE_ORDER).alias("trough_tick"),
    )
    troughs = (
        with_running_max(
            get_sliced_ticks(prices), ["base"], STORE_ORDER, "price", "peak_price"
        )
        .withColumn("drawdown", (peak - price) / peak)
        .groupBy("base")
        .agg(
            earliest(trough, [-col("drawdown"), *STORE_ORDER]).alias("trough"),
            count("*").alias(ROW_COUNT),
        )
        .select("base", "trough.*", ROW_COUNT)
    )
    is_recovered = (
        (col("drawdown") > 0)
        & (price >= peak)
        & (struct(*STORE_ORDER) > col("trough_tick"))
    )
    return (
        join_summary(parse_price_ticks(prices), troughs, ["base"])
        .groupBy(
            "base",
            "drawdown",
            peak,
            "trough_price",
            col("trough_tick.ts").alias("trough_ts"),
        )
        .agg(
            F.min(when(price == peak, col("ts"))).alias("peak_ts"),
            F.min(when(is_recovered, col("ts"))).alias("recovered_at"),
        )
        .select(
            "base",
            "drawdown",
            peak,
            "peak_ts",
            "trough_price",
            "trough_ts",
            "recovered_at",
        )
    )


def coin_return_correlation(prices: DataFrame, tracked_coins: DataFrame) -> DataFrame:
    """Compute the correlation of every coin's hourly returns with those of each tracked coin."""
    return_col = "log_return"
    benchmark_col = "benchmark_return"
    correlation = try_divide(
        covar_pop(return_col, benchmark_col),
        stddev_pop(return_col) * stddev_pop(benchmark_col),
    )
    returns = compute_hourly_returns(prices)
    return (
        _join_benchmark_returns(
            returns, returns.join(tracked_coins.toDF("base"), "base")
        )
        .groupBy("base", col("coin").alias("tracked_coin"))
        .agg(
            count("*").alias("shared_hours"),
            when(
                has_multiple_values(return_col) & has_multiple_values(benchmark_col),
                correlation,
            ).alias("correlation"),
        )
        .filter(col("shared_hours") >= MIN_SHARED_HOURS)
    )


def coin_market_beta(prices: DataFrame, benchmark_coin: str) -> DataFrame:
    """Fit a least squares regression of every other coin's hourly returns on those of ``benchmark_coin``."""
    return_col = "log_return"
    benchmark_col = "benchmark_return"
    return (
        _join_benchmark_returns(
            compute_hourly_returns(prices),
            compute_hourly_returns(prices.filter(col("base") == benchmark_coin)),
        )
        .groupBy("base")
        .agg(
            count("*").alias("shared_hours"),
            when(
                has_multiple_values(benchmark_col),
                regr_intercept(return_col, benchmark_col),
            ).alias("alpha"),
            when(
                has_multiple_values(benchmark_col),
                regr_slope(return_col, benchmark_col),
            ).alias("beta"),
            when(
                has_multiple_values(benchmark_col) & has_multiple_values(return_col),
                regr_r2(return_col, benchmark_col),
            ).alias("r_squared"),
        )
        .filter(col("shared_hours") >= MIN_SHARED_HOURS)
    )


def _join_benchmark_returns(
    returns: DataFrame, benchmark_returns: DataFrame
) -> DataFrame:
    """Join each hourly return to the same hour's return of every benchmark ``coin``, excluding self-pairs.

    The benchmarks are a configured list, so the broadcast holds at most that many rows per calendar hour.
    """
    benchmarks = broadcast(
        benchmark_returns.toDF("coin", "hour_start", "benchmark_return")
    )
    return returns.join(benchmarks, "hour_start").filter(col("base") != col("coin"))
