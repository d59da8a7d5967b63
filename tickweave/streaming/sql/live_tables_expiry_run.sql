SELECT *
FROM (
    SELECT 'trades' AS store, partition_no, offset_no, base, ts, expires_at FROM {{trade_stream_ingest}}
    UNION ALL
    SELECT 'prices', partition_no, offset_no, base, ts, expires_at FROM {{price_stream_ingest}}
)
WHERE expires_at > (SELECT max(received_at) FROM {{topic_messages}})
