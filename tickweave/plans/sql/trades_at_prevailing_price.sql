WITH instants AS (
    SELECT base, ts, last(price ORDER BY uuid) AS price FROM {{ticks}} GROUP BY ALL
)
SELECT uuid, trade.base, trade.ts, price_usd,
       CASE WHEN trade.ts < tick.ts + INTERVAL 1 HOUR THEN tick.price END AS tick_price,
       CASE WHEN trade.ts < tick.ts + INTERVAL 1 HOUR THEN tick.ts END AS tick_ts,
       CASE WHEN isfinite(price_usd) AND price_usd > 0
            THEN 100 * (price_usd - tick_price) / tick_price END AS premium_pct
FROM stored_trades AS trade ASOF LEFT JOIN instants AS tick ON trade.base = tick.base AND trade.ts >= tick.ts
