WITH landed AS (
    SELECT * EXCLUDE (file_name, line_no, created_at), true AS is_new
    FROM {{landed_markets}}
    WHERE exchange IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, exchange, base, quote ORDER BY created_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT snapshot_date, exchange, base, quote, base_symbol, quote_symbol, volume_usd_24_hr, price_usd, volume_percent,
       CASE WHEN count(*) OVER market = 2 THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'kept' END AS outcome
FROM (SELECT * FROM landed UNION ALL BY NAME SELECT *, false AS is_new FROM {{daily_listings}})
WINDOW market AS (PARTITION BY snapshot_date, exchange, base, quote)
QUALIFY is_new OR outcome = 'kept'
