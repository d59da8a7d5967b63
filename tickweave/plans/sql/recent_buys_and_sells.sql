SELECT base, direction,
       (row_number() OVER (PARTITION BY base, direction ORDER BY ts DESC, uuid DESC))::INTEGER AS recency,
       uuid, exchange, quote, price, volume, price_usd, ts
FROM stored_trades
WHERE base IS NOT NULL AND direction IN ('buy', 'sell')
QUALIFY recency <= 10
