WITH grid AS (
    SELECT base, unnest(generate_series(last_point - INTERVAL 1435 MINUTE, last_point, INTERVAL 5 MINUTE)) AS grid_time
    FROM (SELECT DISTINCT base, time_bucket(INTERVAL 5 MINUTE, max(ts) OVER ()) AS last_point FROM stored_prices)
), instants AS (
    SELECT base, ts, last(price ORDER BY uuid) AS price FROM {{ticks}} GROUP BY ALL
)
SELECT grid.base, grid_time, price, ts AS tick_ts, ts <= grid_time - INTERVAL 1 HOUR AS stale
FROM grid ASOF JOIN instants ON grid.base = instants.base AND grid_time >= ts
