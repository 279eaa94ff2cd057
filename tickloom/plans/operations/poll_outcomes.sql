-- The retries of each scheduled poll, folded together.
WITH classified AS (
    SELECT *, coalesce(status < 400, false) AS ok,
        coalesce(status = 403 AND contains(body, 'Monthly API quota exceeded'), false) AS refused
    FROM api_responses
)
SELECT feed, exchange, logical_time, count(*) AS attempt_count, count(*) FILTER (refused) AS quota_count,
    CASE WHEN bool_or(ok) THEN 'ok' WHEN bool_or(refused AND key_number = 8) THEN 'exhausted'
        ELSE 'failed' END AS outcome,
    first(response_id ORDER BY fetched_at, response_id) FILTER (ok) AS first_ok_id,
    min(fetched_at) FILTER (ok) AS first_ok_at
FROM classified
GROUP BY feed, exchange, logical_time
