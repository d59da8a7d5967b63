SELECT exchange, base, quote, count(*) AS trades_estimate, (sum(count(*)) OVER ())::BIGINT AS total_trades
FROM stored_trades
WHERE exchange IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL
GROUP BY exchange, base, quote
QUALIFY 1000 * trades_estimate >= total_trades
