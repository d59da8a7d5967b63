WITH ticks AS (
    SELECT *, row_number() OVER coin AS place, max(price) OVER coin AS peak
    FROM {{ticks}}
    WINDOW coin AS (PARTITION BY base ORDER BY ts, uuid)
), troughs AS (
    SELECT *, (peak - price) / peak AS drawdown
    FROM ticks
    QUALIFY row_number() OVER (PARTITION BY base ORDER BY drawdown DESC, place) = 1
)
SELECT base, drawdown, peak AS peak_price,
       (SELECT min(t.ts) FROM ticks AS t WHERE t.base = troughs.base AND t.price = troughs.peak) AS peak_ts,
       price AS trough_price, ts AS trough_ts,
       (SELECT min(t.ts) FROM ticks AS t
        WHERE t.base = troughs.base AND t.place > troughs.place AND t.price >= troughs.peak
          AND troughs.drawdown > 0) AS recovered_at
FROM troughs
