-- One notice per accepted response, with the moment both feeds had delivered in its exchange's hour.
WITH notices AS (
    SELECT *,
        min(fetched_at) FILTER (feed = 'bitcoin') OVER hours AS bitcoin_at,
        min(fetched_at) FILTER (feed = 'gold') OVER hours AS gold_at
    FROM api_responses
    WHERE feed IN ('bitcoin', 'gold', 'exchange_rate') AND status < 400
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    WINDOW hours AS (PARTITION BY exchange, date_trunc('hour', fetched_at))
)
SELECT response_id AS event_id, feed, exchange, fetched_at AS emitted_at,
    if(feed = 'exchange_rate', strftime(fetched_at, 'exchange_rate_%Y-%m-%d_%H:%M:%S.parquet'), NULL) AS file_name,
    if(exchange IS NULL OR bitcoin_at IS NULL OR gold_at IS NULL, NULL, greatest(bitcoin_at, gold_at)) AS ready_at
FROM notices
