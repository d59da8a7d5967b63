SELECT snapshot_date, base, count(*) AS market_rows, count(*) FILTER (is_new) AS new_rows,
       count(DISTINCT exchange) AS exchanges, sum(volume::DOUBLE) FILTER (isfinite(volume)) AS volume_usd
FROM (
    SELECT ts::DATE AS snapshot_date, exchange, base, volume_usd_24_hr AS volume, false AS is_new FROM stored_markets
    UNION ALL
    SELECT snapshot_date, nullif(exchange, ''), nullif(base, ''), TRY_CAST(volume_usd_24_hr AS FLOAT), true
    FROM {{market_collect}}
)
GROUP BY ALL
