-- Failures chained by gaps of at most two hours.
WITH classified AS (
    SELECT *, coalesce(status < 400, false) AS ok,
        coalesce(status = 403 AND contains(body, 'Monthly API quota exceeded'), false) AS refused
    FROM api_responses
),
failures AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER w + INTERVAL 2 HOUR, true) AS opens
    FROM classified WHERE NOT ok AND NOT (refused AND coalesce(key_number < 8, false))
    WINDOW w AS (PARTITION BY feed, exchange ORDER BY fetched_at, response_id)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY feed, exchange ORDER BY fetched_at, response_id) AS incident
    FROM failures
)
SELECT feed, exchange, min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
    count(*) AS failure_count, count(*) - count(status) AS timeout_count
FROM numbered
GROUP BY feed, exchange, incident
