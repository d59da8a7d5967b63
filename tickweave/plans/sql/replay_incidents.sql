WITH copies AS (
    SELECT date_trunc('minute', written_at) AS minute, first_value(written_at) OVER same_trade AS original_at
    FROM stored_trades
    WINDOW same_trade AS (PARTITION BY exchange, base, quote, direction, price, volume, ts ORDER BY written_at, uuid)
    QUALIFY row_number() OVER same_trade > 1
)
SELECT min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS copies,
       min(original_at) AS replayed_from, max(original_at) AS replayed_until
FROM (SELECT *, minute - to_minutes(dense_rank() OVER (ORDER BY minute)) AS run FROM copies)
GROUP BY minute::DATE, run
