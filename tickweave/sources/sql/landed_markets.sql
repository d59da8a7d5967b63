-- The typed market rows of the dated files.
SELECT file_name, line_no, created_at, snapshot_date,
       fields[1] AS exchange, fields[2] AS base, fields[3] AS quote,
       fields[4] AS base_symbol, fields[5] AS quote_symbol,
       TRY_CAST(fields[6] AS FLOAT) AS volume_usd_24_hr,
       TRY_CAST(fields[7] AS FLOAT) AS price_usd,
       TRY_CAST(fields[8] AS FLOAT) AS volume_percent
FROM {{split_lines}}
WHERE snapshot_date IS NOT NULL AND line_no <> 1 AND trim(line_text, ' ') <> ''
