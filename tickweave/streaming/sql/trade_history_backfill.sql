WITH added AS (
    SELECT uuid, exchange, base, quote, direction, price, volume, ts, price_usd,
           expires_at - INTERVAL 1 HOUR AS written_at
    FROM {{trade_stream_ingest}} AS sent
    WHERE NOT EXISTS (
        SELECT 1 FROM stored_trades AS kept
        WHERE kept.ts = sent.ts
          AND (kept.exchange, kept.base, kept.quote, kept.direction, kept.price, kept.volume)
              IS NOT DISTINCT FROM (sent.exchange, sent.base, sent.quote, sent.direction, sent.price, sent.volume)
    )
)
SELECT *, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, 'topic' AS origin FROM added
UNION ALL BY NAME
SELECT *, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, 'store' AS origin FROM stored_trades
