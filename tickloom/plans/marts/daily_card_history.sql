-- The card of each symbol at its last bar of each day.
WITH bars AS (
    SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr, max(price) AS price
    FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
),
last_bars AS (
    SELECT *, hr::DATE + INTERVAL 3 HOUR AS anchor FROM bars
    QUALIFY hr = max(hr) OVER (PARTITION BY symbol, hr::DATE)
)
SELECT c.symbol, c.hr::DATE AS card_date, b.price AS close_price, b.hr AS close_price_timestamp,
    c.price AS current_price, c.hr AS current_price_timestamp,
    p.price AS prev_hr_price, p.hr AS prev_hr_price_timestamp,
    TRY_CAST(printf('%.15g', (c.price - b.price) / nullif(b.price, 0) * 100) AS DECIMAL(5, 2)) AS one_day_change,
    TRY_CAST(printf('%.15g', (c.price - p.price) / nullif(p.price, 0) * 100) AS DECIMAL(5, 2)) AS one_hr_change
FROM last_bars c
ASOF JOIN bars b ON c.symbol = b.symbol AND c.anchor >= b.hr
ASOF JOIN bars p ON c.symbol = p.symbol AND c.hr > p.hr
