-- Gold calls per exchange, month and key.
WITH classified AS (
    SELECT *, coalesce(status < 400, false) AS ok,
        coalesce(status = 403 AND contains(body, 'Monthly API quota exceeded'), false) AS refused
    FROM api_responses
),
used AS (
    SELECT exchange, date_trunc('month', timezone('UTC', logical_time))::DATE AS month_start, key_number,
        count(*) FILTER (ok) AS ok_count, count(*) FILTER (refused) AS quota_count,
        count(*) FILTER (NOT ok AND NOT refused) AS error_count, min(fetched_at) FILTER (refused) AS first_refused_at
    FROM classified WHERE feed = 'gold' GROUP BY ALL
)
SELECT *, EXISTS (
    FROM used o
    WHERE o.exchange IS NOT DISTINCT FROM u.exchange AND o.month_start = u.month_start
        AND o.key_number = 8 AND o.quota_count > 0) AS month_exhausted
FROM used u
