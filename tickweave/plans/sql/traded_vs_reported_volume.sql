WITH traded AS (
    SELECT ts::DATE AS trade_date, lower(exchange) AS exchange, base, sum(usd_value) AS traded_usd
    FROM {{valued_trades}}
    WHERE exchange IS NOT NULL
    GROUP BY 1, 2, 3
), reported AS (
    SELECT snapshot_date - 1 AS trade_date, lower(exchange) AS exchange, base,
           sum(volume_usd_24_hr::DOUBLE) AS reported_usd
    FROM {{daily_listings}}
    WHERE isfinite(volume_usd_24_hr) AND volume_usd_24_hr > 0
    GROUP BY 1, 2, 3
)
SELECT trade_date, exchange, base, traded_usd, reported_usd, reported_usd / traded_usd AS reported_ratio,
       CASE WHEN reported_usd IS NULL THEN 'traded_only' WHEN traded_usd IS NULL THEN 'reported_only' ELSE 'both' END
           AS status
FROM traded FULL JOIN reported USING (trade_date, exchange, base)
WHERE trade_date IN (SELECT trade_date FROM traded INTERSECT SELECT trade_date FROM reported)
