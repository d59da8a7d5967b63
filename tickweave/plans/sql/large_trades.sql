WITH coins AS (
    SELECT base, list(usd_value ORDER BY usd_value)[(99 * count(*) + 99) // 100] AS threshold_usd,
           sum(usd_value) AS total
    FROM {{valued_trades}}
    GROUP BY base
)
SELECT uuid, base, exchange, direction, ts, usd_value, threshold_usd, usd_value / total AS share_of_coin
FROM {{valued_trades}} JOIN coins USING (base)
WHERE usd_value >= threshold_usd
