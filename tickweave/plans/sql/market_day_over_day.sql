WITH listings AS {{daily_listings}}, calendar AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT ts::DATE AS snapshot_date FROM stored_markets)
    QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT snapshot_date, previous_date, exchange, base, quote, uuid AS new_id, price_usd, volume_usd_24_hr
    FROM listings JOIN calendar USING (snapshot_date)
), earlier AS (
    SELECT calendar.*, exchange, base, quote, uuid AS old_id,
           price_usd::DOUBLE AS old_price, volume_usd_24_hr::DOUBLE AS old_volume
    FROM listings JOIN calendar ON listings.snapshot_date = previous_date
)
SELECT snapshot_date, exchange, base, quote, previous_date,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' ELSE 'continued' END AS status,
       price_usd, volume_usd_24_hr,
       CASE WHEN isfinite(price_usd) AND isfinite(old_price) AND old_price > 0
            THEN 100 * (price_usd::DOUBLE - old_price) / old_price END AS price_change_pct,
       CASE WHEN isfinite(volume_usd_24_hr) AND isfinite(old_volume) AND old_volume > 0
            THEN 100 * (volume_usd_24_hr::DOUBLE - old_volume) / old_volume END AS volume_change_pct
FROM later FULL JOIN earlier USING (snapshot_date, previous_date, exchange, base, quote)
