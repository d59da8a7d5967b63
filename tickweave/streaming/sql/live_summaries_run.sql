WITH ticks AS MATERIALIZED (
    FROM {{message_ticks}}
), trades AS (
    SELECT trade.base, trade.received_at, price_usd, min(tick.price) AS low, max(tick.price) AS high
    FROM {{trade_fields}} AS trade
    LEFT JOIN ticks AS tick ON tick.base = trade.base
        AND tick.received_at >= date_trunc('minute', ts) - INTERVAL 5 MINUTE
        AND tick.received_at < date_trunc('minute', ts)
    WHERE base_kind = 'string' AND ts IS NOT NULL
    GROUP BY trade.partition_no, trade.offset_no, trade.base, trade.received_at, price_usd
), trading AS (
    SELECT base, count(*) AS trades,
           count(*) FILTER (received_at + INTERVAL 1 HOUR > (SELECT max(received_at) FROM {{topic_messages}})) AS live,
           count(*) FILTER (is_checked) AS checked,
           count(*) FILTER (is_checked AND price_usd NOT BETWEEN low * 0.99 AND high * 1.01) AS off_market
    FROM (SELECT *, low IS NOT NULL AND isfinite(price_usd) AND price_usd > 0 AS is_checked FROM trades)
    GROUP BY base
), pricing AS (
    SELECT base, last(price ORDER BY received_at, partition_no, offset_no) AS last_price, count(*) AS ticks
    FROM ticks GROUP BY base
)
SELECT base, last_price, coalesce(ticks, 0) AS ticks, coalesce(trades, 0) AS trades, coalesce(live, 0) AS live_trades,
       coalesce(checked, 0) AS checked_trades, coalesce(off_market, 0) AS off_market_trades
FROM pricing FULL JOIN trading USING (base)
