SELECT *, price - previous_price AS change_usd, 100 * (price - previous_price) / previous_price AS change_pct
FROM (SELECT *, lag(price) OVER (PARTITION BY base ORDER BY ts, uuid) AS previous_price FROM {{ticks}})
