-- Each response as ok, quota or error.
SELECT response_id, feed, status,
    CASE WHEN status < 400 THEN 'ok'
        WHEN coalesce(status = 403 AND contains(body, 'Monthly API quota exceeded'), false) THEN 'quota'
        ELSE 'error' END AS outcome
FROM api_responses
