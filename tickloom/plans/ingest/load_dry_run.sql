-- The verdict that a load would reach on each response, counted by feed and day.
SELECT feed, timezone('UTC', fetched_at)::DATE AS fetch_date,
    CASE WHEN feed NOT IN ('bitcoin', 'gold', 'exchange_rate') THEN 'unknown_feed'
        WHEN status IS NULL THEN 'timed_out'
        WHEN status = 403 AND contains(body, 'Monthly API quota exceeded') THEN 'quota_refused'
        WHEN status >= 400 THEN 'failed_call'
        WHEN body IS NULL THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'not_one_json_object'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_one_json_object'
        ELSE 'accepted' END AS verdict,
    count(*) AS response_count, min(response_id) AS example_id
FROM api_responses
GROUP BY ALL
