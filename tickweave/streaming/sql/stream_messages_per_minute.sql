SELECT topic, date_trunc('minute', received_at) AS minute_start, count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM {{topic_messages}}
GROUP BY ALL
