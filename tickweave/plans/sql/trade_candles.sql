SELECT exchange, base, quote, resolution, date_trunc(resolution, ts) AS bucket_start,
       first(price ORDER BY ts, uuid) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts, uuid) AS close_price, count(*) AS trades, sum(volume) AS volume,
       sum(price * volume) / sum(volume) AS vwap
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM {{sized_trades}})
WHERE exchange IS NOT NULL AND quote IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY ALL
