WITH quotes AS (
    SELECT base, date_trunc('minute', ts) AS minute_start, exchange, last(price_usd ORDER BY ts, uuid) AS usd
    FROM stored_trades
    WHERE base IS NOT NULL AND exchange IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
    GROUP BY ALL
)
SELECT base, minute_start, count(*) AS exchanges,
       first(exchange ORDER BY usd, exchange) AS low_exchange, min(usd) AS low_price_usd,
       first(exchange ORDER BY usd DESC, exchange) AS high_exchange, max(usd) AS high_price_usd,
       100 * (max(usd) - min(usd)) / min(usd) AS spread_pct
FROM quotes
GROUP BY base, minute_start
HAVING count(*) >= 2
