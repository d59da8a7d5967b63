WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT fetched_at::DATE) FROM market_replies)) AS fetch_date, coin FROM tracked_coins
)
SELECT fetch_date, expected.coin,
       count(items) AS good_replies,
       count(reply_id) FILTER (status_code IS DISTINCT FROM 200) AS failed_replies,
       count(reply_id) FILTER (status_code = 200 AND items IS NULL) AS broken_replies,
       coalesce(sum(json_array_length(items)), 0)::BIGINT AS markets,
       last(status_code ORDER BY fetched_at, reply_id) AS last_status,
       CASE WHEN count(reply_id) = 0 THEN 'missing' WHEN count(items) = 0 THEN 'failed'
            WHEN count(items) = count(reply_id) THEN 'ok' ELSE 'partial' END AS outcome
FROM expected LEFT JOIN {{tracked_replies}} AS reply ON reply.coin = expected.coin AND fetched_at::DATE = fetch_date
GROUP BY fetch_date, expected.coin
