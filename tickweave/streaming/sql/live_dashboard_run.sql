-- The dashboard's table, with the two live tables standing in for the stores.
WITH stored_trades AS (SELECT *, expires_at - INTERVAL 1 HOUR AS written_at FROM {{trade_stream_ingest}}),
     stored_prices AS {{price_stream_ingest}}
SELECT * FROM {{dashboard_refresh}}
