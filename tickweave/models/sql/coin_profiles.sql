-- The features that the coins are clustered by.
SELECT base, ln(trades) AS log_trades, mean_log_size,
       ln(prices[(9 * trades + 9) // 10] / prices[(trades + 9) // 10]) AS price_range
FROM (
    SELECT base, count(*) AS trades, avg(ln(volume * price_usd)) AS mean_log_size, list_sort(list(price_usd)) AS prices
    FROM {{valued_trades}}
    GROUP BY base
)
WHERE trades >= 10
