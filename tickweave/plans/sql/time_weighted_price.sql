WITH standing AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY base ORDER BY ts, uuid), ts + INTERVAL 1 HOUR,
                    (SELECT max(ts) FROM stored_prices)) AS stands_until
    FROM {{ticks}}
), pieces AS (
    SELECT *, unnest(generate_series(date_trunc('hour', ts), stands_until, INTERVAL 1 HOUR)) AS hour_start
    FROM standing
), timed AS (
    SELECT *, epoch_us(least(stands_until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start)) AS micros
    FROM pieces
)
SELECT base, hour_start, sum(micros) / 1e6 AS covered_seconds, sum(price * micros) / sum(micros) AS average_price
FROM timed
WHERE micros > 0
GROUP BY ALL
