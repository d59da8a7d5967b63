WITH timed AS (
    SELECT exchange, ts,
           max(ts) OVER (ORDER BY epoch_us(written_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM stored_trades
)
SELECT exchange, allowed_seconds, count(*) AS trades,
       count(*) FILTER (front > ts + to_seconds(allowed_seconds)) AS late_trades, late_trades / trades AS late_share
FROM (SELECT *, unnest([10, 60, 600, 3600]) AS allowed_seconds FROM timed)
GROUP BY exchange, allowed_seconds
