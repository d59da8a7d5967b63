SELECT panel, label, ts, value
FROM (
    SELECT base, 'change' AS panel, uuid AS label, ts, change_pct AS value FROM {{price_change}}
    UNION ALL SELECT base, 'volume', NULL, hour_start, volume FROM {{traded_volume}}
    UNION ALL SELECT base, 'trend', NULL, hour_start, close_price FROM {{price_trend}}
    UNION ALL SELECT base, 'latest', uuid, ts, price FROM {{latest_price}}
    UNION ALL SELECT base, 'recent', uuid, ts, price FROM {{recent_buys_and_sells}}
    UNION ALL SELECT base, 'exchange', exchange, NULL, volume FROM {{exchange_price_volume_24h}}
    UNION ALL
    SELECT base, 'split', if(direction IN ('buy', 'sell'), direction, 'other') AS side, NULL, sum(volume)
    FROM {{sized_trades}} GROUP BY base, side
)
WHERE base = 'aurelith'
