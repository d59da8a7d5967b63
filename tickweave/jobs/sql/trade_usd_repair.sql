WITH instants AS (
    SELECT base, ts, last(price ORDER BY uuid) AS price FROM {{ticks}} GROUP BY ALL
), judged AS (
    SELECT trade.*, tick.price AS quote_price,
           CASE WHEN isfinite(price_usd) AND price_usd > 0 THEN 'kept'
                WHEN NOT coalesce(isfinite(trade.price) AND trade.price > 0, false) THEN 'unknown'
                WHEN quote = 'usd' THEN 'direct'
                WHEN trade.ts < tick.ts + INTERVAL 1 HOUR THEN 'converted'
                ELSE 'unknown' END AS repair
    FROM stored_trades AS trade ASOF LEFT JOIN instants AS tick ON trade.quote = tick.base AND trade.ts >= tick.ts
)
SELECT uuid, base, quote, ts,
       CASE repair WHEN 'kept' THEN price_usd WHEN 'direct' THEN price WHEN 'converted' THEN price * quote_price END
           AS price_usd,
       repair
FROM judged
