WITH moves AS (
    SELECT base,
           last(price ORDER BY ts, uuid) FILTER (ts <= cutoff) AS old_price,
           last(price ORDER BY ts, uuid) FILTER (ts > cutoff) AS new_price,
           100 * (new_price - old_price) / old_price AS change_pct
    FROM (SELECT *, (SELECT max(ts) - INTERVAL 24 HOUR FROM stored_prices) AS cutoff FROM {{ticks}})
    GROUP BY base
)
SELECT CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY change_pct > 0 ORDER BY abs(change_pct) DESC, base))::INTEGER AS rank_no, *
FROM moves
WHERE change_pct <> 0
QUALIFY rank_no <= 10
