SELECT base, exchange, date_trunc('hour', ts) AS hour_start, count(*) AS trades, sum(volume) AS volume,
       count(DISTINCT written_at::DATE) AS loads, max(written_at) AS last_written_at
FROM {{sized_trades}}
GROUP BY ALL
