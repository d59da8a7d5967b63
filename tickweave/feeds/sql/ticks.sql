-- The usable rows of the price store.
SELECT *
FROM (SELECT uuid, base, ts, TRY_CAST(trim(price) AS DOUBLE) AS price FROM stored_prices)
WHERE isfinite(price) AND price > 0
