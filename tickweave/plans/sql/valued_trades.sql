-- The trades with a coin, a usable volume and a usable dollar price.
SELECT *, volume * price_usd AS usd_value FROM {{sized_trades}} WHERE isfinite(price_usd) AND price_usd > 0
