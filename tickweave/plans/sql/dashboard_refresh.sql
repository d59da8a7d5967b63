WITH pricing AS (
    SELECT base, first(price ORDER BY ts, uuid) AS first_price, last(price ORDER BY ts, uuid) AS last_price
    FROM {{ticks}}
    WHERE ts > {{last_write}} - INTERVAL 1 HOUR
    GROUP BY base
), trading AS (
    SELECT base, count(*) AS trades, sum(volume) AS volume,
           sum(volume) FILTER (direction = 'buy') AS bought, sum(volume) FILTER (direction = 'sell') AS sold
    FROM {{sized_trades}}
    WHERE written_at > {{last_write}} - INTERVAL 1 HOUR
    GROUP BY base
), listings AS (
    SELECT base, count(DISTINCT exchange) AS exchanges,
           sum(volume_usd_24_hr::DOUBLE) FILTER (isfinite(volume_usd_24_hr)) AS reported
    FROM {{daily_listings}}
    WHERE snapshot_date = (SELECT max(ts)::DATE FROM stored_markets)
    GROUP BY base
)
SELECT base, last_price, 100 * (last_price - first_price) / first_price AS change_pct,
       coalesce(trades, 0) AS trades, coalesce(volume, 0) AS volume,
       coalesce(bought, 0) AS buy_volume, coalesce(sold, 0) AS sell_volume,
       coalesce(exchanges, 0) AS exchanges, coalesce(reported, 0) AS volume_usd_24h
FROM pricing FULL JOIN trading USING (base) FULL JOIN listings USING (base)
