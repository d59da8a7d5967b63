-- The trades that the side classifier judges, each with the tick rule's guess: a buy if the price went up.
SELECT uuid,
       CASE
           WHEN direction IS NULL OR direction NOT IN ('buy', 'sell') THEN 'unlabeled'
           WHEN written_at > (SELECT max(written_at) FROM stored_trades) - INTERVAL 12 HOUR THEN 'test'
       END AS row_kind,
       direction,
       if(price > lag(price) OVER (PARTITION BY exchange, base, quote ORDER BY ts, uuid), 'buy', 'sell') AS predicted
FROM stored_trades
WHERE exchange IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND isfinite(price) AND price > 0
QUALIFY row_kind IS NOT NULL
