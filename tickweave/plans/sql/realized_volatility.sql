WITH closes AS (
    SELECT base, ts::DATE AS price_date, time_bucket(INTERVAL 5 MINUTE, ts) AS period,
           last(price ORDER BY ts, uuid) AS price
    FROM {{ticks}}
    GROUP BY ALL
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY base, price_date ORDER BY period)) AS log_return FROM closes
)
SELECT base, price_date, count(*) AS return_count, sqrt(sum(log_return * log_return)) AS volatility,
       max(abs(log_return)) AS largest_move
FROM moves
WHERE log_return IS NOT NULL
GROUP BY ALL
