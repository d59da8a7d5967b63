SELECT base, date_trunc('hour', ts) AS hour_start, count(*) AS trades, sum(volume) AS volume,
       count(*) FILTER (isfinite(price_usd) AND price_usd > 0) AS priced_trades,
       sum(volume * price_usd) FILTER (isfinite(price_usd) AND price_usd > 0) AS usd_volume
FROM {{sized_trades}}
GROUP BY ALL
