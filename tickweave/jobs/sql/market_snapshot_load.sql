SELECT left(sha256(line_no || '|' || file_name), 32)::UUID::VARCHAR AS uuid,
       exchange, base, quote, base_symbol, quote_symbol, volume_usd_24_hr, price_usd, volume_percent,
       snapshot_date::TIMESTAMP AS ts
FROM {{landed_markets}}
