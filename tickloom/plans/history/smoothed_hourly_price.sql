-- The two smoothing recurrences, bar by bar.
WITH RECURSIVE bars AS (
    SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr, max(price) AS price
    FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price > 0 GROUP BY ALL
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY hr) AS n FROM bars
),
lines AS (
    SELECT symbol, hr, price, n, price AS fast_price, price AS slow_price FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.hr, b.price, b.n,
        2 / 13 * b.price + (1 - 2 / 13) * fast_price, 2 / 27 * b.price + (1 - 2 / 27) * slow_price
    FROM lines l JOIN numbered b ON b.symbol = l.symbol AND b.n = l.n + 1
)
SELECT symbol, hr AS rounded_timestamp, price, fast_price, slow_price FROM lines
