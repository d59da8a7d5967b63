SELECT *, avg(close_price) OVER short AS average_15m, count(*) OVER short AS minutes_15m,
       avg(close_price) OVER long AS average_60m, count(*) OVER long AS minutes_60m
FROM {{minute_closes}}
WINDOW short AS (PARTITION BY base ORDER BY minute_start RANGE INTERVAL 14 MINUTE PRECEDING),
       long AS (PARTITION BY base ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING)
