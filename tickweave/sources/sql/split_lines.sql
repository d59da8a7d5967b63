-- The landed lines with their file's date and all their fields. Empty fields are null.
SELECT *,
       TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})_markets\.csv$', 1) AS DATE) AS snapshot_date,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
       ) AS fields
FROM market_csv_lines
