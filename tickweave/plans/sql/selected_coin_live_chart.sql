WITH axis AS (
    SELECT date_trunc('minute', {{last_write}}) - to_minutes(back) AS minute_start FROM range(60) AS steps(back)
), trading AS (
    SELECT date_trunc('minute', ts) AS minute_start, count(*) AS trades, sum(volume) AS volume
    FROM {{sized_trades}} WHERE base = 'aurelith' GROUP BY ALL
), pricing AS (
    SELECT date_trunc('minute', ts) AS minute_start, count(*) AS ticks, last(price ORDER BY ts, uuid) AS close_price
    FROM {{ticks}} WHERE base = 'aurelith' GROUP BY ALL
), filled AS (
    SELECT minute_start, coalesce(trades, 0) AS trades, coalesce(volume, 0) AS volume, coalesce(ticks, 0) AS ticks,
           last_value(close_price IGNORE NULLS) OVER (ORDER BY minute_start) AS price
    FROM axis LEFT JOIN trading USING (minute_start) LEFT JOIN pricing USING (minute_start)
    WHERE minute_start IS NOT NULL
)
SELECT *, 100 * (price - lag(price) OVER chart) / lag(price) OVER chart AS change_pct
FROM filled
WINDOW chart AS (ORDER BY minute_start)
