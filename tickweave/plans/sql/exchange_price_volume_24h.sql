SELECT base, exchange, count(*) AS trades, sum(volume) AS volume, sum(volume * usd) AS usd_volume,
       min(usd) AS low_price_usd, max(usd) AS high_price_usd,
       last(usd ORDER BY ts, uuid) FILTER (usd IS NOT NULL) AS last_price_usd
FROM (
    SELECT *, CASE WHEN isfinite(price_usd) AND price_usd > 0 THEN price_usd END AS usd,
           (SELECT max(written_at) FROM stored_trades) AS present
    FROM {{sized_trades}}
)
WHERE exchange IS NOT NULL AND ts > present - INTERVAL 24 HOUR AND ts <= present
GROUP BY base, exchange
