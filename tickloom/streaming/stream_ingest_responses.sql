-- Where each response ends up.
WITH accepted AS MATERIALIZED (
    SELECT * FROM api_responses
    WHERE status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
routed AS (
    SELECT response_id, feed, if(feed = 'gold', logical_time, date_trunc('second', fetched_at)) AS create_at_bi,
        TRY_CAST(json_extract(body, CASE feed WHEN 'bitcoin' THEN '$.USD' WHEN 'gold' THEN '$.price'
            ELSE '$.rates.THB' END)::VARCHAR AS DOUBLE) AS price
    FROM accepted WHERE feed IN ('bitcoin', 'gold', 'exchange_rate')
)
SELECT response_id, coalesce(routed.feed, 'quarantine') AS destination, create_at_bi, price
FROM api_responses LEFT JOIN routed USING (response_id)
