WITH lined_up AS (
    SELECT uuid, base, ts, price, lag(price) OVER coin AS previous_price, lead(price) OVER coin AS next_price,
           least(previous_price, next_price) AS low, greatest(previous_price, next_price) AS high
    FROM {{ticks}}
    WINDOW coin AS (PARTITION BY base ORDER BY ts, uuid)
)
SELECT * EXCLUDE (low, high),
       CASE WHEN price > high THEN 100 * (price - high) / high WHEN price < low THEN 100 * (price - low) / low END
           AS spike_pct
FROM lined_up
WHERE previous_price IS NOT NULL AND next_price IS NOT NULL AND abs(spike_pct) > 3
