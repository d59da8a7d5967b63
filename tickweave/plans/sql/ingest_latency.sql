SELECT exchange, hour_start, trades,
       delays[(50 * trades + 99) // 100] AS p50_ms,
       delays[(95 * trades + 99) // 100] AS p95_ms,
       delays[(99 * trades + 99) // 100] AS p99_ms,
       delays[trades] AS max_ms, ahead_trades, slow_trades
FROM (
    SELECT exchange, date_trunc('hour', written_at) AS hour_start, count(*) AS trades,
           list(delay ORDER BY delay) AS delays,
           count(*) FILTER (delay < 0) AS ahead_trades, count(*) FILTER (delay > 60000) AS slow_trades
    FROM (SELECT *, floor((epoch_us(written_at) - epoch_us(ts)) / 1000)::BIGINT AS delay FROM stored_trades)
    GROUP BY ALL
)
