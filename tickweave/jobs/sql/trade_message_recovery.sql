WITH loose AS (
    SELECT partition_no, offset_no,
           max(quoted) FILTER (key = 'price') AS quoted_price,
           max(quoted) FILTER (key = 'volume') AS quoted_volume,
           coalesce(max(quoted) FILTER (key = 'priceUsd'), max(quoted) FILTER (key = 'price_usd')) AS quoted_usd,
           max(text) FILTER (key = 'timestamp') AS stamp
    FROM (
        SELECT *, TRY_CAST(text AS DOUBLE) AS number, if(kind = 'string' AND isfinite(number), number, NULL) AS quoted
        FROM {{message_entries}}
        WHERE topic = 'trades'
    )
    GROUP BY ALL
), guessed AS (
    SELECT *,
           list_filter(
               [
                   try(epoch_ms(trunc(stamp::DOUBLE)::BIGINT)),
                   try(epoch_ms(trunc(stamp::DOUBLE * 1000)::BIGINT)),
                   if(regexp_matches(stamp, 'T.*(Z|[+-]\d\d:\d\d)$'), try(stamp::TIMESTAMPTZ AT TIME ZONE 'UTC'), NULL)
               ],
               lambda reading: abs(epoch_us(reading) - epoch_us(received_at)) <= 86400e6
           )[1] AS plausible,
           if(abs(epoch_us(ts) - epoch_us(received_at)) <= 86400e6, NULL, plausible) AS guess,
           (price IS NULL AND quoted_price IS NOT NULL) OR (volume IS NULL AND quoted_volume IS NOT NULL)
               OR (price_usd IS NULL AND quoted_usd IS NOT NULL) AS numbers_fixed
    FROM {{trade_fields}} JOIN loose USING (partition_no, offset_no)
)
SELECT partition_no, offset_no,
       left(sha256(concat_ws('|', 'trades', partition_no, offset_no)), 32)::UUID::VARCHAR AS uuid,
       exchange, base, quote, direction, coalesce(price, quoted_price) AS price,
       coalesce(volume, quoted_volume) AS volume, coalesce(guess, ts) AS ts,
       coalesce(price_usd, quoted_usd) AS price_usd, received_at AS written_at,
       guess IS NOT NULL AS time_fixed, numbers_fixed
FROM guessed
WHERE guess IS NOT NULL OR (numbers_fixed AND ts IS NOT NULL)
