WITH combinations AS (
    SELECT store, exchange, base, quote, direction, price, volume, ts, count(sent) AS r, count(*) - count(sent) AS s
    FROM (
        SELECT 'trades' AS store, *, true AS sent FROM {{trade_stream_ingest}}
        UNION ALL BY NAME SELECT 'trades' AS store, * FROM stored_trades
        UNION ALL BY NAME SELECT 'prices' AS store, base, ts, true AS sent FROM {{price_stream_ingest}}
        UNION ALL BY NAME SELECT 'prices' AS store, base, ts FROM stored_prices
    )
    GROUP BY ALL
)
SELECT store, date_trunc('hour', ts) AS hour_start, sum(r)::BIGINT AS received, sum(s)::BIGINT AS stored,
       sum(least(r, s))::BIGINT AS matched, sum(r - least(r, s))::BIGINT AS unstored,
       sum(if(r > 0, s - least(r, s), 0))::BIGINT AS doubled, sum(if(r = 0, s, 0))::BIGINT AS unsourced
FROM combinations
GROUP BY ALL
