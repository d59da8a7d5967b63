-- Per coin and minute, the trades that a ten-minute wait must count and may count, and whether the wait is over.
WITH stored_trades AS (SELECT *, max(ts) OVER (ORDER BY written_at) AS front FROM main.stored_trades)
SELECT base, date_trunc('minute', ts) AS minute_start,
       count(*) FILTER (ts > front - INTERVAL 10 MINUTE) AS punctual_trades, count(*) AS trades,
       minute_start + INTERVAL 11 MINUTE < max(max(ts)) OVER () AS is_due
FROM {{sized_trades}}
GROUP BY base, minute_start
