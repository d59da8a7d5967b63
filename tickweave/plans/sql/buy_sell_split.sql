SELECT base,
       count(*) FILTER (direction = 'buy') AS buy_trades,
       count(*) FILTER (direction = 'sell') AS sell_trades,
       count(*) FILTER (coalesce(direction, '') NOT IN ('buy', 'sell')) AS other_trades,
       coalesce(sum(volume) FILTER (direction = 'buy'), 0) AS buy_volume,
       coalesce(sum(volume) FILTER (direction = 'sell'), 0) AS sell_volume,
       coalesce(sum(volume) FILTER (coalesce(direction, '') NOT IN ('buy', 'sell')), 0) AS other_volume,
       buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share
FROM {{sized_trades}}
GROUP BY base
