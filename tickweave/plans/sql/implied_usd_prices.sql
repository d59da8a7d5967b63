WITH RECURSIVE links AS (
    SELECT base, quote, last(price ORDER BY ts, uuid) AS rate, count(*) AS weight
    FROM stored_trades
    WHERE base <> quote AND isfinite(price) AND price > 0
    GROUP BY ALL
), assets AS (
    SELECT base AS asset FROM links UNION SELECT quote FROM links
), walks(asset, hops) AS (
    SELECT 'usd', 0
    UNION
    SELECT base, hops + 1 FROM walks JOIN links ON quote = asset WHERE hops < (SELECT count(*) FROM assets)
), distances AS (
    SELECT asset, min(hops) AS hops FROM walks GROUP BY asset
), routes AS (
    SELECT links.*
    FROM links JOIN distances AS here ON here.asset = base JOIN distances AS there ON there.asset = quote
    WHERE there.hops = here.hops - 1
    QUALIFY row_number() OVER (PARTITION BY base ORDER BY weight DESC, quote) = 1
), priced(asset, hops, via, usd_price) AS (
    SELECT 'usd', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT base, hops + 1, quote, rate * usd_price FROM priced JOIN routes ON quote = asset
)
SELECT * FROM assets LEFT JOIN priced USING (asset)
