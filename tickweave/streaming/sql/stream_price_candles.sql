SELECT base, date_trunc('minute', received_at) AS minute_start,
       first(price ORDER BY received_at, partition_no, offset_no) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY received_at, partition_no, offset_no) AS close_price, count(*) AS ticks
FROM {{message_ticks}}
GROUP BY ALL
