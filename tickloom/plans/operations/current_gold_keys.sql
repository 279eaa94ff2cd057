-- The first key of each exchange that lies beyond all keys refused this month.
WITH calls AS (
    SELECT * FROM api_responses WHERE feed = 'gold' AND fetched_at <= TIMESTAMPTZ '2024-03-05 09:10:00+00'
),
exchanges AS (
    SELECT exchange, max(fetched_at) FILTER (status < 400) AS last_ok_at FROM calls GROUP BY exchange
),
slots AS (
    SELECT *, NOT EXISTS (
        FROM calls c
        WHERE c.exchange IS NOT DISTINCT FROM e.exchange AND c.key_number >= slot
            AND c.logical_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
            AND c.logical_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
            AND c.status = 403 AND contains(c.body, 'Monthly API quota exceeded')) AS usable
    FROM exchanges e, generate_series(1, 8) s(slot)
)
SELECT exchange, (min(slot) FILTER (usable))::INTEGER AS next_key_number,
    (count(*) FILTER (usable))::INTEGER AS keys_left, last_ok_at
FROM slots
GROUP BY exchange, last_ok_at
