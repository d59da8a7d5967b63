SELECT base, minute_start, len(history) AS step_no, close_price,
       list_reduce(history, lambda average, price: 2 / 13 * price + (1 - 2 / 13) * average) AS ema_fast,
       list_reduce(history, lambda average, price: 2 / 27 * price + (1 - 2 / 27) * average) AS ema_slow
FROM (SELECT *, list(close_price) OVER (PARTITION BY base ORDER BY minute_start) AS history FROM {{minute_closes}})
