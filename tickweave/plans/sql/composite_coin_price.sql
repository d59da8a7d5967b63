WITH quotes AS (
    SELECT snapshot_date, base, price_usd::DOUBLE AS price, volume_usd_24_hr::DOUBLE AS volume
    FROM {{daily_listings}}
    WHERE isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), medians AS (
    SELECT snapshot_date, base, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price FROM quotes GROUP BY ALL
), judged AS (
    SELECT *, price BETWEEN median_price / 2 AND median_price * 2 AS sound
    FROM quotes JOIN medians USING (snapshot_date, base)
)
SELECT snapshot_date, base, count(*) AS markets, count(*) FILTER (NOT sound) AS outliers, median_price,
       sum(price * volume) FILTER (sound) / sum(volume) FILTER (sound) AS composite_price,
       sum(volume) FILTER (sound) AS volume_usd,
       max(volume) FILTER (sound) / sum(volume) FILTER (sound) AS top_market_share
FROM judged
GROUP BY ALL
