SELECT (row_number() OVER (
           ORDER BY CASE WHEN isfinite(volume_usd_24_hr) THEN volume_usd_24_hr END DESC NULLS LAST, exchange, quote
       ))::INTEGER AS rank_no,
       snapshot_date, exchange, quote, quote_symbol, price_usd, volume_usd_24_hr, volume_percent
FROM {{daily_listings}}
WHERE base = 'aurelith' AND snapshot_date = (SELECT max(ts)::DATE FROM stored_markets)
QUALIFY rank_no <= 20
