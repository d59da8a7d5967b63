WITH entries AS (
    SELECT partition_no, offset_no, key, kind,
           coalesce(isfinite(TRY_CAST(text AS DOUBLE)) AND TRY_CAST(text AS DOUBLE) > 0, false) AS good
    FROM {{message_entries}}
    WHERE topic = 'prices'
)
SELECT date_trunc('hour', received_at) AS hour_start,
       count(DISTINCT (partition_no, offset_no)) AS messages,
       count(*) FILTER (object IS NULL) AS unreadable,
       count(*) FILTER (object IS NOT NULL AND key IS NULL) AS empty_objects,
       count(key) AS entries,
       count(*) FILTER (kind = 'null') AS null_prices,
       count(*) FILTER (good) AS good_prices,
       count(*) FILTER (NOT good AND kind <> 'null') AS bad_prices,
       count(key) FILTER (coin IS NULL) AS untracked_entries
FROM {{message_objects}} LEFT JOIN entries USING (partition_no, offset_no) LEFT JOIN tracked_coins ON coin = key
WHERE topic = 'prices'
GROUP BY ALL
