-- Each schedule's share of the spelt-out timetable of 2023 and 2024.
WITH cuts AS (
    SELECT timezone('UTC', midnight + time_of_day) AS cut
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) d(midnight),
        unnest([INTERVAL 30 MINUTE, INTERVAL 17 HOUR]) t(time_of_day)
),
intervals AS (
    SELECT cut AS interval_start, lead(cut) OVER (ORDER BY cut) AS interval_end FROM cuts
)
SELECT schedule_id, (row_number() OVER (PARTITION BY schedule_id ORDER BY interval_start))::INTEGER AS interval_number,
    interval_start, interval_end
FROM report_schedules
JOIN intervals ON interval_end >= earliest AND interval_start <= coalesce(latest, TIMESTAMPTZ '2024-03-05 09:10:00+00')
