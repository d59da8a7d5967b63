-- The usable prices in the price messages.
SELECT partition_no, offset_no, received_at, key AS base, TRY_CAST(trim(text) AS DOUBLE) AS price
FROM {{message_entries}}
WHERE topic = 'prices' AND isfinite(price) AND price > 0
