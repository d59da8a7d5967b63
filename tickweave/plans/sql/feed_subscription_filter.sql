SELECT 'trades' AS topic, partition_no, offset_no, base, received_at FROM {{trade_fields}} WHERE exchange = 'quorvane'
UNION ALL
SELECT topic, partition_no, offset_no, key, received_at
FROM {{message_entries}}
WHERE topic = 'prices' AND key IN (SELECT coin FROM tracked_coins)
