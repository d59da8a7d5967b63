SELECT *
FROM (
    SELECT 'trades' AS store, uuid, base, ts, written_at + INTERVAL 1 HOUR AS expires_at FROM stored_trades
    UNION ALL
    SELECT 'prices', uuid, base, ts, ts + INTERVAL 1 HOUR FROM stored_prices
)
WHERE expires_at > {{last_write}}
