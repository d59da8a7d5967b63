-- Each coin's log return between the closes of two hours in a row.
WITH closes AS (
    SELECT base, date_trunc('hour', ts) AS hour_start, last(price ORDER BY ts, uuid) AS price
    FROM {{ticks}}
    GROUP BY ALL
)
SELECT later.base, later.hour_start, ln(later.price / earlier.price) AS log_return
FROM closes AS later
JOIN closes AS earlier ON earlier.base = later.base AND earlier.hour_start = later.hour_start - INTERVAL 1 HOUR
