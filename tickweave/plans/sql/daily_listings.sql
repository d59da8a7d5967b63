-- The row of each market and day that was loaded last.
SELECT *, ts::DATE AS snapshot_date
FROM stored_markets
WHERE exchange IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts::DATE, exchange, base, quote ORDER BY ts DESC, uuid DESC) = 1
