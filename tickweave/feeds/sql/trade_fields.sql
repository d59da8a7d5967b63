-- The typed fields of every trade message that has any.
SELECT partition_no, offset_no, received_at,
       max(text) FILTER (key = 'exchange') AS exchange,
       max(text) FILTER (key = 'base') AS base,
       max(text) FILTER (key = 'quote') AS quote,
       max(text) FILTER (key = 'direction') AS direction,
       max(number) FILTER (key = 'price') AS price,
       max(number) FILTER (key = 'volume') AS volume,
       epoch_ms(max(whole) FILTER (key = 'timestamp' AND whole BETWEEN 0 AND 253402300799999)) AS ts,
       coalesce(max(number) FILTER (key = 'priceUsd'), max(number) FILTER (key = 'price_usd')) AS price_usd,
       max(kind) FILTER (key = 'base') AS base_kind,
       max(kind) FILTER (key = 'timestamp') AS timestamp_kind
FROM (
    SELECT *,
           CASE WHEN kind = 'number' THEN TRY_CAST(text AS DOUBLE) END AS number,
           CASE WHEN is_integer THEN TRY_CAST(text AS BIGINT) END AS whole
    FROM {{message_entries}}
    WHERE topic = 'trades'
)
GROUP BY ALL
