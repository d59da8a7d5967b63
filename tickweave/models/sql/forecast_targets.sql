-- The coins and hours that the volume forecast is tested on, with their true volume and that of the hour before.
WITH volumes AS (
    SELECT base, date_trunc('hour', ts) AS hour_start, sum(volume * price_usd) AS usd
    FROM {{valued_trades}}
    GROUP BY ALL
), hours AS (
    SELECT (SELECT date_trunc('hour', max(written_at)) FROM stored_trades) - to_hours(back) AS hour_start
    FROM generate_series(1, 12) AS steps(back)
), coins AS (
    SELECT DISTINCT base FROM volumes WHERE hour_start < (SELECT min(hour_start) FROM hours)
)
SELECT coins.base, hours.hour_start, coalesce(actual.usd, 0) AS actual_usd, coalesce(previous.usd, 0) AS previous_usd
FROM coins
JOIN hours ON true
LEFT JOIN volumes AS actual ON actual.base = coins.base AND actual.hour_start = hours.hour_start
LEFT JOIN volumes AS previous ON previous.base = coins.base AND previous.hour_start = hours.hour_start - INTERVAL 1 HOUR
