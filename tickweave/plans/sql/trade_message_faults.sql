SELECT partition_no, offset_no, received_at, reason,
       reason IN ('empty', 'not_object', 'no_timestamp', 'bad_timestamp') AS rejected, payload_bytes
FROM (
    SELECT *, coalesce(octet_length(payload), 0) AS payload_bytes,
           CASE WHEN payload_bytes = 0 THEN 'empty'
                WHEN object IS NULL THEN 'not_object'
                WHEN coalesce(timestamp_kind, 'null') = 'null' THEN 'no_timestamp'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN NOT coalesce(exchange <> '' AND base <> '' AND quote <> '', false) THEN 'no_market'
                WHEN coalesce(direction, '') NOT IN ('buy', 'sell') THEN 'bad_direction'
                WHEN NOT coalesce(isfinite(price) AND price > 0, false) THEN 'bad_price'
                WHEN NOT coalesce(isfinite(volume) AND volume > 0, false) THEN 'bad_volume'
           END AS reason
    FROM {{message_objects}} LEFT JOIN {{trade_fields}} USING (partition_no, offset_no, received_at)
    WHERE topic = 'trades'
)
WHERE reason IS NOT NULL
