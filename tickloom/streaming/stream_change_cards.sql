-- The bitcoin card of each exchange.
WITH bars AS (
    SELECT exchange, date_trunc('hour', timezone('Asia/Bangkok', create_at_bi)) AS hr, max(usd) AS price
    FROM raw_bitcoin WHERE exchange IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY exchange ORDER BY hr DESC) AS place FROM bars
),
bases AS (
    SELECT * FROM bars WHERE hr <= TIMESTAMP '2024-03-05 07:00:00'
    QUALIFY row_number() OVER (PARTITION BY exchange ORDER BY hr DESC) = 1
),
cards AS (
    SELECT c.exchange,
        b.price AS open_price, b.hr AS open_price_timestamp,
        c.price AS current_price, c.hr AS current_price_timestamp,
        p.price AS prev_hr_price, p.hr AS prev_hr_price_timestamp,
        TRY_CAST(printf('%.15g', (c.price - b.price) / nullif(b.price, 0) * 100) AS DECIMAL(5, 2)) AS one_day_change,
        TRY_CAST(printf('%.15g', (c.price - p.price) / nullif(p.price, 0) * 100) AS DECIMAL(5, 2)) AS one_hr_change
    FROM ranked c
    JOIN ranked p ON c.exchange IS NOT DISTINCT FROM p.exchange
    JOIN bases b ON c.exchange IS NOT DISTINCT FROM b.exchange
    WHERE c.place = 1 AND p.place = 2
)
SELECT * FROM cards
