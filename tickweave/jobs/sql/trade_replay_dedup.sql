SELECT uuid, exchange, base, quote, direction, price, volume, ts, price_usd, written_at,
       count(*) OVER trade AS copies, max(written_at) OVER trade AS last_written_at
FROM stored_trades
WINDOW trade AS (PARTITION BY exchange, base, quote, direction, price, volume, ts)
QUALIFY row_number() OVER (trade ORDER BY written_at, uuid) = 1
