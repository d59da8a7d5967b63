WITH listed AS (
    SELECT DISTINCT exchange, base, quote, ts::DATE AS day, dense_rank() OVER (ORDER BY ts::DATE) AS snapshot_no
    FROM stored_markets
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY exchange, base, quote ORDER BY day) AS run
    FROM listed
    WHERE exchange IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL
)
SELECT exchange, base, quote, min(day) AS first_date, max(day) AS last_date, count(*) AS snapshots,
       max(day) = (SELECT max(day) FROM listed) AS is_current
FROM runs
GROUP BY exchange, base, quote, run
