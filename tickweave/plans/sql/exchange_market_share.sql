WITH totals AS (
    SELECT snapshot_date, exchange, count(*) AS markets, count(DISTINCT base) AS coins,
           coalesce(sum(volume_usd_24_hr::DOUBLE) FILTER (isfinite(volume_usd_24_hr) AND volume_usd_24_hr > 0), 0)
               AS volume_usd
    FROM {{daily_listings}}
    GROUP BY ALL
)
SELECT *, 100 * volume_usd / nullif(sum(volume_usd) OVER (PARTITION BY snapshot_date), 0) AS share_pct,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY volume_usd DESC, exchange))::INTEGER AS rank_no
FROM totals
