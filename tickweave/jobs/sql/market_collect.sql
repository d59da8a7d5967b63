SELECT reply_id, item.key::INTEGER + 1 AS item_no, fetched_at::DATE + 1 AS snapshot_date,
       item.value ->> 'exchangeId' AS exchange, item.value ->> 'baseId' AS base, item.value ->> 'quoteId' AS quote,
       item.value ->> 'baseSymbol' AS base_symbol, item.value ->> 'quoteSymbol' AS quote_symbol,
       item.value ->> 'volumeUsd24Hr' AS volume_usd_24_hr, item.value ->> 'priceUsd' AS price_usd,
       item.value ->> 'volumePercent' AS volume_percent
FROM {{tracked_replies}} AS reply, json_each(reply.items) AS item
