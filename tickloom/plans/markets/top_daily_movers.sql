-- Each day's ten greatest gains and losses since the close.
WITH bars AS (
    SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr, max(price) AS price
    FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price > 0 GROUP BY ALL
),
last_bars AS (
    SELECT *, hr::DATE + INTERVAL 3 HOUR AS anchor FROM bars
    QUALIFY hr = max(hr) OVER (PARTITION BY symbol, hr::DATE)
),
moves AS (
    SELECT c.hr::DATE AS price_date, c.symbol, b.price AS close_price, c.price AS current_price,
        (c.price - b.price) / b.price * 100 AS change_percent, if(change_percent > 0, 'gainer', 'loser') AS side
    FROM last_bars c ASOF JOIN bars b ON c.symbol = b.symbol AND c.anchor >= b.hr
)
SELECT price_date, side,
    (row_number() OVER (PARTITION BY price_date, side ORDER BY abs(change_percent) DESC, symbol))::INTEGER AS place,
    symbol, close_price, current_price, change_percent
FROM moves WHERE change_percent <> 0
QUALIFY place <= 10
