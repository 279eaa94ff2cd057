-- Ticks per series and interval, against the spelt-out timetable of 2023 and 2024.
WITH ticks AS (
    SELECT 'btc' AS type, exchange AS series, usd AS price, create_at_bi AS quoted_at, create_at_bi
    FROM raw_bitcoin WHERE exchange IS NOT NULL
    UNION ALL
    SELECT 'gold', symbol, price, to_timestamp(timestamp), create_at_bi
    FROM raw_gold WHERE symbol IS NOT NULL
),
cuts AS (
    SELECT timezone('UTC', midnight + time_of_day) AS cut
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) d(midnight),
        unnest([INTERVAL 30 MINUTE, INTERVAL 17 HOUR]) t(time_of_day)
),
intervals AS (
    SELECT cut AS interval_start, lead(cut) OVER (ORDER BY cut) AS interval_end FROM cuts
)
SELECT type, series, interval_start, interval_end, count(*) AS tick_count,
    min(price) AS min_price, max(price) AS max_price
FROM ticks JOIN intervals ON quoted_at > interval_start AND quoted_at <= interval_end
GROUP BY ALL
