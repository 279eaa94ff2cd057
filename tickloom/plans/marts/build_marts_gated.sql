-- The result of every build and check, with everything behind a failed tick check skipped.
WITH all_bars AS (
    SELECT 'btc' AS asset, 'USD' AS currency, date_trunc('hour', timezone('Asia/Bangkok', create_at_bi)) AS hr,
        max(usd) AS price, TIMESTAMP '2024-03-05 07:00:00' AS anchor
    FROM raw_bitcoin GROUP BY hr
    UNION ALL
    SELECT 'gold', currency, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr,
        max(price), TIMESTAMP '2024-03-05 03:00:00'
    FROM raw_gold GROUP BY currency, hr
),
bars AS (
    SELECT * FROM all_bars WHERE hr IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY asset, currency ORDER BY hr DESC) AS place FROM bars
),
bases AS (
    SELECT * FROM bars WHERE hr <= anchor
    QUALIFY row_number() OVER (PARTITION BY asset, currency ORDER BY hr DESC) = 1
),
cards AS (
    SELECT c.asset, c.currency,
        b.price AS base_price, b.hr AS base_price_timestamp,
        c.price AS current_price, c.hr AS current_price_timestamp,
        p.price AS prev_hr_price, p.hr AS prev_hr_price_timestamp,
        TRY_CAST(printf('%.15g', (c.price - b.price) / nullif(b.price, 0) * 100) AS DECIMAL(5, 2)) AS one_day_change,
        TRY_CAST(printf('%.15g', (c.price - p.price) / nullif(p.price, 0) * 100) AS DECIMAL(5, 2)) AS one_hr_change
    FROM ranked c
    JOIN ranked p ON c.asset IS NOT DISTINCT FROM p.asset AND c.currency IS NOT DISTINCT FROM p.currency
    JOIN bases b ON c.asset IS NOT DISTINCT FROM b.asset AND c.currency IS NOT DISTINCT FROM b.currency
    WHERE c.place = 1 AND p.place = 2
),
marts(name, row_count) AS (
    VALUES ('btc_and_gold_price', (SELECT count(*) FROM raw_bitcoin) + (SELECT count(*) FROM raw_gold)),
        ('btc_price_hr', (SELECT count(*) FROM all_bars WHERE asset = 'btc')),
        ('gold_price_hr', (SELECT count(*) FROM all_bars WHERE asset = 'gold')),
        ('btc_price_day_and_hr_change', (SELECT count(*) FROM cards WHERE asset = 'btc')),
        ('gold_price_day_and_hr_change', (SELECT count(*) FROM cards WHERE asset = 'gold'))
),
tick_checks(asset, model, step, failures) AS (
    VALUES ('btc', 'stage_bitcoin_ticks', 'price_not_null', (SELECT count(*) - count(usd) FROM raw_bitcoin)),
        ('btc', 'stage_bitcoin_ticks', 'timestamp_not_null', (SELECT count(*) - count(create_at_bi) FROM raw_bitcoin)),
        ('gold', 'stage_gold_ticks', 'price_not_null', (SELECT count(*) - count(price) FROM raw_gold)),
        ('gold', 'stage_gold_ticks', 'timestamp_not_null', (SELECT count(*) - count(timestamp) FROM raw_gold)),
        ('gold', 'stage_gold_ticks', 'non_negative', (SELECT count(*) FROM raw_gold WHERE price < 0))
),
mart_steps AS (
    SELECT name AS model, 'build' AS step, row_count FROM marts
    UNION ALL SELECT 'btc_and_gold_price', 'accepted_type', 0
    UNION ALL SELECT name, 'anchor_hour', 0 FROM marts WHERE name LIKE '%change'
    UNION ALL
    SELECT name, 'hour_gap', (
        SELECT count(*) FROM cards
        WHERE starts_with(name, asset) AND current_price_timestamp - prev_hr_price_timestamp <> INTERVAL 1 HOUR)
    FROM marts WHERE name LIKE '%change'
),
gated AS (
    SELECT *, EXISTS (FROM tick_checks t WHERE failures > 0 AND contains(s.model, t.asset)) AS blocked
    FROM mart_steps s
)
SELECT 'stage_bitcoin_ticks' AS model, 'build' AS step, 'success' AS status, count(*) AS row_count FROM raw_bitcoin
UNION ALL SELECT 'stage_gold_ticks', 'build', 'success', count(*) FROM raw_gold
UNION ALL SELECT model, step, if(failures > 0, 'error', 'pass'), failures FROM tick_checks
UNION ALL
SELECT model, step,
    CASE WHEN blocked THEN 'skipped' WHEN step = 'build' THEN 'success'
        WHEN row_count > 0 THEN 'warn' ELSE 'pass' END,
    if(blocked, NULL, row_count)
FROM gated
