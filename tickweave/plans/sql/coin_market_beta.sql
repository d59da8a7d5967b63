WITH moves AS {{hourly_returns}}, pairs AS (
    SELECT own.base, own.log_return AS y, leader.log_return AS x
    FROM moves AS own JOIN moves AS leader ON own.hour_start = leader.hour_start AND own.base <> leader.base
    WHERE leader.base = 'aurelith'
)
SELECT base, count(*) AS shared_hours,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM pairs
GROUP BY base
HAVING count(*) >= 3
