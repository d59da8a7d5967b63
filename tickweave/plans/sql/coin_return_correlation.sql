WITH moves AS {{hourly_returns}}
SELECT own.base, other.base AS tracked_coin, count(*) AS shared_hours,
       CASE WHEN count(DISTINCT own.log_return) > 1 AND count(DISTINCT other.log_return) > 1
            THEN corr(own.log_return, other.log_return) END AS correlation
FROM moves AS own JOIN moves AS other ON own.hour_start = other.hour_start AND own.base <> other.base
WHERE other.base IN (SELECT coin FROM tracked_coins)
GROUP BY own.base, other.base
HAVING count(*) >= 3
