WITH names AS (
    SELECT 'coin' AS kind, base AS spelling FROM stored_trades
    UNION ALL SELECT 'coin', base FROM stored_prices
    UNION ALL SELECT 'exchange', exchange FROM stored_trades
)
SELECT *, first_value(spelling) OVER by_use AS usual_spelling, first_value(uses) OVER by_use AS usual_uses
FROM (SELECT kind, spelling, count(*) AS uses FROM names WHERE trim(spelling) <> '' GROUP BY ALL)
WINDOW by_use AS (PARTITION BY kind, lower(trim(spelling)) ORDER BY uses DESC, spelling)
QUALIFY spelling <> usual_spelling
