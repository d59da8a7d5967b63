SELECT partition_no, offset_no, key AS base, text AS price,
       left(sha256(concat_ws('|', topic, partition_no, offset_no, key)), 32)::UUID::VARCHAR AS uuid,
       date_trunc('second', received_at) AS ts, ts + INTERVAL 1 HOUR AS expires_at
FROM {{message_entries}}
WHERE topic = 'prices'
