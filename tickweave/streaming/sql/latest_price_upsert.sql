SELECT base, price, ts, origin
FROM (
    SELECT *, 'store' AS origin FROM {{ticks}}
    UNION ALL BY NAME
    SELECT *, date_trunc('second', received_at) AS ts, 'topic' AS origin FROM {{message_ticks}}
)
QUALIFY row_number() OVER (
    PARTITION BY base ORDER BY ts DESC, origin DESC, received_at DESC, partition_no DESC, offset_no DESC, uuid DESC
) = 1
