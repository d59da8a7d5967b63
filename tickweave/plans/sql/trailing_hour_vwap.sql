SELECT uuid, base, ts, count(*) OVER past AS hour_trades, sum(volume) OVER past AS hour_volume,
       sum(usd_value) OVER past / sum(volume) OVER past AS hour_vwap_usd
FROM {{valued_trades}}
WINDOW past AS (PARTITION BY base ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
