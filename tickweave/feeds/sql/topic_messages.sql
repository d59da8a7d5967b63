-- Every message of both topics, once.
SELECT DISTINCT 'trades' AS topic, partition_no, offset_no, received_at, payload FROM trade_messages
UNION ALL
SELECT DISTINCT 'prices' AS topic, partition_no, offset_no, received_at, payload FROM price_messages
