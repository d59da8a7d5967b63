WITH coins AS (
    SELECT base FROM stored_trades UNION SELECT base FROM stored_prices
    UNION SELECT base FROM stored_markets UNION SELECT coin FROM tracked_coins
), named AS (
    SELECT base,
           (SELECT last(base_symbol ORDER BY ts, uuid) FROM stored_markets AS m
            WHERE m.base = coins.base AND base_symbol IS NOT NULL) AS symbol
    FROM coins
    WHERE base <> ''
)
SELECT base, symbol,
       (SELECT count(*) FROM named AS other
        WHERE other.symbol = named.symbol AND other.base <> named.base) AS symbol_sharers,
       base IN (SELECT coin FROM tracked_coins) AS tracked,
       (SELECT count(*) FROM stored_trades AS t WHERE t.base = named.base) AS trade_rows,
       (SELECT count(*) FROM stored_prices AS p WHERE p.base = named.base) AS price_rows,
       (SELECT count(*) FROM stored_markets AS m WHERE m.base = named.base) AS market_rows
FROM named
