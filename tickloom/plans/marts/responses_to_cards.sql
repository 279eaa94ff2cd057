-- The dollar card of each feed and polled exchange, straight from the responses.
WITH accepted AS MATERIALIZED (
    SELECT * FROM api_responses
    WHERE status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
ticks AS (
    SELECT feed, exchange, fetched_at AS quoted_at,
        if(json_type(body, '$.USD') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (body ->> '$.USD')::DOUBLE, NULL) AS price
    FROM accepted WHERE feed = 'bitcoin'
    UNION ALL
    SELECT feed, exchange,
        to_timestamp(
            if(json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT'), (body ->> '$.timestamp')::BIGINT, NULL)),
        if(json_type(body, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (body ->> '$.price')::DOUBLE, NULL)
    FROM accepted WHERE feed = 'gold' AND (body ->> '$.currency') = 'USD'
),
bars AS (
    SELECT feed, exchange, date_trunc('hour', timezone('Asia/Bangkok', quoted_at)) AS hr, max(price) AS price,
        if(feed = 'bitcoin', TIMESTAMP '2024-03-05 07:00:00', TIMESTAMP '2024-03-05 03:00:00') AS anchor
    FROM ticks WHERE quoted_at IS NOT NULL AND price IS NOT NULL AND (feed = 'bitcoin' OR price >= 0) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, exchange ORDER BY hr DESC) AS place FROM bars
),
bases AS (
    SELECT * FROM bars WHERE hr <= anchor
    QUALIFY row_number() OVER (PARTITION BY feed, exchange ORDER BY hr DESC) = 1
),
cards AS (
    SELECT c.feed, c.exchange,
        b.price AS base_price, b.hr AS base_price_timestamp,
        c.price AS current_price, c.hr AS current_price_timestamp,
        p.price AS prev_hr_price, p.hr AS prev_hr_price_timestamp,
        TRY_CAST(printf('%.15g', (c.price - b.price) / nullif(b.price, 0) * 100) AS DECIMAL(5, 2)) AS one_day_change,
        TRY_CAST(printf('%.15g', (c.price - p.price) / nullif(p.price, 0) * 100) AS DECIMAL(5, 2)) AS one_hr_change
    FROM ranked c
    JOIN ranked p ON c.feed IS NOT DISTINCT FROM p.feed AND c.exchange IS NOT DISTINCT FROM p.exchange
    JOIN bases b ON c.feed IS NOT DISTINCT FROM b.feed AND c.exchange IS NOT DISTINCT FROM b.exchange
    WHERE c.place = 1 AND p.place = 2
)
SELECT feed, exchange, base_price, prev_hr_price, current_price, current_price_timestamp,
    one_day_change, one_hr_change
FROM cards
WHERE (SELECT count(DISTINCT feed) FROM accepted WHERE feed IN ('bitcoin', 'gold')) = 2
