WITH flow AS (
    SELECT base, date_trunc('minute', ts) AS minute_start,
           coalesce(sum(volume) FILTER (direction = 'buy'), 0) AS buy_volume,
           coalesce(sum(volume) FILTER (direction = 'sell'), 0) AS sell_volume
    FROM {{sized_trades}}
    WHERE direction IN ('buy', 'sell')
    GROUP BY ALL
)
SELECT *, sum(buy_volume) OVER today AS day_buy_volume, sum(sell_volume) OVER today AS day_sell_volume,
       day_buy_volume / (day_buy_volume + day_sell_volume) AS day_buy_share
FROM flow
WINDOW today AS (PARTITION BY base, minute_start::DATE ORDER BY minute_start)
