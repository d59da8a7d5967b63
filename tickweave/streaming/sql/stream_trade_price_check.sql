SELECT trade.uuid, trade.base, trade.ts, price_usd, count(*) AS ticks,
       min(tick.price) AS low_price, max(tick.price) AS high_price,
       price_usd > high_price * 1.01 OR price_usd < low_price * 0.99 AS off_market
FROM stored_trades AS trade
JOIN {{ticks}} AS tick
  ON tick.base = trade.base
 AND tick.ts >= date_trunc('minute', trade.ts) - INTERVAL 5 MINUTE AND tick.ts < date_trunc('minute', trade.ts)
WHERE isfinite(price_usd) AND price_usd > 0
GROUP BY trade.uuid, trade.base, trade.ts, price_usd
