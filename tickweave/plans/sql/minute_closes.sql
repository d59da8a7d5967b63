-- Each coin's last price in each minute.
SELECT base, date_trunc('minute', ts) AS minute_start, last(price ORDER BY ts, uuid) AS close_price
FROM {{ticks}}
GROUP BY ALL
