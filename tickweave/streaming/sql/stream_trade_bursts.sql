WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY exchange, base, quote ORDER BY ts) + INTERVAL 30 SECOND AS after_gap
    FROM {{sized_trades}}
    WHERE exchange IS NOT NULL AND quote IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY exchange, base, quote ORDER BY ts) AS burst FROM marked
)
SELECT exchange, base, quote, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS trades,
       count(*) FILTER (direction = 'buy') AS buy_trades, sum(volume) AS volume
FROM numbered
GROUP BY exchange, base, quote, burst
