-- The closure of all pairs of symbols that share three quotes.
WITH RECURSIVE quotes AS (
    SELECT DISTINCT symbol, currency, timestamp, price, bid, ask FROM raw_gold WHERE price > 0
),
links AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS other
    FROM quotes a JOIN quotes b USING (currency, timestamp, price, bid, ask)
    WHERE a.symbol <> b.symbol GROUP BY ALL HAVING count(*) >= 3
),
reach AS (
    SELECT DISTINCT symbol, symbol AS other FROM raw_gold WHERE symbol IS NOT NULL
    UNION
    SELECT r.symbol, l.other FROM reach r JOIN links l ON l.symbol = r.other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS link_count
FROM reach r
GROUP BY symbol
