SELECT uuid, exchange, base, quote, direction, price, volume, ts, price_usd, written_at, ts::DATE AS trade_date,
       if(written_at < date_trunc('hour', max(written_at) OVER ()), 'archive', 'open') AS tier
FROM stored_trades
