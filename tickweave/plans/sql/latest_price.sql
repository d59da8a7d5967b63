SELECT base, uuid, ts, price,
       (epoch_us((SELECT max(ts) FROM stored_prices)) - epoch_us(ts)) // 1000000 AS age_seconds,
       ts + INTERVAL 1 HOUR > (SELECT max(ts) FROM stored_prices) AS live
FROM {{ticks}}
QUALIFY row_number() OVER (PARTITION BY base ORDER BY ts DESC, uuid DESC) = 1
