WITH rates AS (
    SELECT date_trunc('hour', ts) AS hour_start, base, quote, last(price ORDER BY ts, uuid) AS rate
    FROM stored_trades
    WHERE base <> quote AND isfinite(price) AND price > 0
    GROUP BY ALL
)
SELECT direct.hour_start, direct.base, first_leg.quote AS via, direct.quote, direct.rate AS direct_rate,
       first_leg.rate * second_leg.rate AS implied_rate, implied_rate / direct_rate AS rate_ratio
FROM rates AS direct
JOIN rates AS first_leg ON first_leg.hour_start = direct.hour_start AND first_leg.base = direct.base
JOIN rates AS second_leg
  ON second_leg.hour_start = direct.hour_start AND second_leg.base = first_leg.quote AND second_leg.quote = direct.quote
