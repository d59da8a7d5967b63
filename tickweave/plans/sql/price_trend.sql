WITH hours AS (
    SELECT base, date_trunc('hour', ts) AS hour_start,
           first(price ORDER BY ts, uuid) AS open_price, max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY ts, uuid) AS close_price, count(*) AS ticks
    FROM {{ticks}}
    GROUP BY ALL
)
SELECT *, 100 * (close_price - previous_close) / previous_close AS change_pct,
       CASE sign(close_price - previous_close) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS trend
FROM (SELECT *, lag(close_price) OVER (PARTITION BY base ORDER BY hour_start) AS previous_close FROM hours)
