-- The replies for tracked coins, with the array of markets if they are good.
SELECT reply_id, coin, fetched_at, status_code,
       CASE WHEN status_code = 200 AND json_type(data) = 'ARRAY' THEN data END AS items
FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data') AS data FROM market_replies)
WHERE coin IN (SELECT coin FROM tracked_coins)
