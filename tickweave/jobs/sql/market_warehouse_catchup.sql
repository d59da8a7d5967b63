WITH offered AS (
    SELECT *, choice = min(choice) OVER (PARTITION BY snapshot_date) AS is_taken
    FROM (
        SELECT ts::DATE AS snapshot_date, base, 1 AS choice FROM stored_markets
        UNION ALL SELECT snapshot_date, base, 2 FROM {{landed_markets}}
        UNION ALL SELECT snapshot_date, base, 3 FROM {{market_collect}}
    )
), calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM offered
)
SELECT snapshot_date, coalesce(['store', 'files', 'replies'][min(choice)], 'missing') AS source,
       count(*) FILTER (choice = 2) AS file_rows, count(*) FILTER (choice = 3) AS reply_rows,
       count(*) FILTER (is_taken) AS market_rows, count(DISTINCT base) FILTER (is_taken AND base <> '') AS coins
FROM calendar LEFT JOIN offered USING (snapshot_date)
GROUP BY snapshot_date
