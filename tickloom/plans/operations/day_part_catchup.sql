-- Each schedule's outstanding intervals in the spelt-out timetable of 2023 and 2024.
WITH cuts AS (
    SELECT timezone('UTC', midnight + time_of_day) AS cut
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) d(midnight),
        unnest([INTERVAL 30 MINUTE, INTERVAL 17 HOUR]) t(time_of_day)
),
intervals AS (
    SELECT cut AS interval_start, lead(cut) OVER (ORDER BY cut) AS interval_end FROM cuts
),
owed AS (
    SELECT schedule_id, exchange, interval_start, interval_end
    FROM report_schedules JOIN intervals
        ON interval_start < TIMESTAMPTZ '2024-03-05 09:10:00+00' AND (latest IS NULL OR interval_start <= latest)
    WHERE CASE WHEN last_end IS NOT NULL THEN interval_end > last_end
        WHEN catchup THEN interval_end >= earliest
        ELSE interval_end >= earliest AND interval_end >= TIMESTAMPTZ '2024-03-05 09:10:00+00' END
)
SELECT schedule_id, interval_start, interval_end, interval_end <= TIMESTAMPTZ '2024-03-05 09:10:00+00' AS is_due,
    count(create_at_bi) AS poll_count, max(usd) AS max_usd
FROM owed o
LEFT JOIN raw_bitcoin b ON o.exchange = b.exchange AND create_at_bi > interval_start AND create_at_bi <= interval_end
GROUP BY ALL
