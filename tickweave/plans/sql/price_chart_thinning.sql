SELECT *,
       row_number() OVER (coin_hour ORDER BY ts, uuid) = 1 AS is_first,
       row_number() OVER (coin_hour ORDER BY ts DESC, uuid DESC) = 1 AS is_last,
       row_number() OVER (coin_hour ORDER BY price, ts, uuid) = 1 AS is_low,
       row_number() OVER (coin_hour ORDER BY price DESC, ts, uuid) = 1 AS is_high
FROM {{ticks}}
WINDOW coin_hour AS (PARTITION BY base, date_trunc('hour', ts))
QUALIFY is_first OR is_last OR is_low OR is_high
