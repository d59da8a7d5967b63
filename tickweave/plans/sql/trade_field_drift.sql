SELECT exchange, key AS field_name, kind AS json_type, count(*) AS messages,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       key IN ('exchange', 'base', 'quote', 'direction', 'price', 'volume', 'timestamp', 'price_usd') AS declared
FROM (
    SELECT *, max(text) FILTER (key = 'exchange' AND kind = 'string') OVER (PARTITION BY partition_no, offset_no)
                  AS exchange
    FROM {{message_entries}}
    WHERE topic = 'trades'
)
GROUP BY ALL
