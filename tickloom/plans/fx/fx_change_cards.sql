-- The card of every currency pair.
WITH entries AS (
    SELECT base, timestamp, create_at_bi, unnest(rates, recursive := true) FROM fx_snapshots
),
rates AS (
    SELECT * FROM entries
    WHERE base IS NOT NULL AND timestamp IS NOT NULL AND currency IS NOT NULL AND rate > 0
),
bars AS (
    SELECT base, currency, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr,
        max(rate) AS price
    FROM rates GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY base, currency ORDER BY hr DESC) AS place FROM bars
),
bases AS (
    SELECT * FROM bars WHERE hr <= TIMESTAMP '2024-03-05 07:00:00'
    QUALIFY row_number() OVER (PARTITION BY base, currency ORDER BY hr DESC) = 1
),
cards AS (
    SELECT c.base, c.currency,
        b.price AS open_rate, b.hr AS open_rate_timestamp,
        c.price AS current_rate, c.hr AS current_rate_timestamp,
        p.price AS prev_hr_rate, p.hr AS prev_hr_rate_timestamp,
        TRY_CAST(printf('%.15g', (c.price - b.price) / nullif(b.price, 0) * 100) AS DECIMAL(5, 2)) AS one_day_change,
        TRY_CAST(printf('%.15g', (c.price - p.price) / nullif(p.price, 0) * 100) AS DECIMAL(5, 2)) AS one_hr_change
    FROM ranked c
    JOIN ranked p ON c.base IS NOT DISTINCT FROM p.base AND c.currency IS NOT DISTINCT FROM p.currency
    JOIN bases b ON c.base IS NOT DISTINCT FROM b.base AND c.currency IS NOT DISTINCT FROM b.currency
    WHERE c.place = 1 AND p.place = 2
)
SELECT * FROM cards
