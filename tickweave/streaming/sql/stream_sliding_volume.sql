SELECT base, date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS trades, sum(volume) AS volume,
       coalesce(sum(volume) FILTER (direction = 'buy'), 0) AS buy_volume
FROM (SELECT *, unnest(range(5)) AS back FROM {{trade_fields}})
WHERE base_kind = 'string' AND isfinite(volume) AND volume > 0 AND ts IS NOT NULL
GROUP BY ALL
