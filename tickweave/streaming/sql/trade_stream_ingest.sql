SELECT partition_no, offset_no,
       left(sha256(concat_ws('|', 'trades', partition_no, offset_no)), 32)::UUID::VARCHAR AS uuid,
       exchange, base, quote, direction, price, volume, ts, price_usd, received_at + INTERVAL 1 HOUR AS expires_at
FROM {{trade_fields}}
WHERE ts IS NOT NULL
