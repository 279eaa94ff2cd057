-- Every hour that a series missed, with the earliest response that can fill it.
WITH loads AS (
    SELECT 'btc' AS type, exchange AS series, date_trunc('hour', create_at_bi) AS missing_hour FROM raw_bitcoin
    UNION
    SELECT 'gold', symbol, date_trunc('hour', create_at_bi) FROM raw_gold
),
missed AS (
    SELECT type, series, unnest(generate_series(min(missing_hour), max(missing_hour), INTERVAL 1 HOUR)) AS missing_hour
    FROM loads WHERE series IS NOT NULL GROUP BY type, series
    EXCEPT FROM loads
),
accepted AS MATERIALIZED (
    SELECT *, if(feed = 'gold', '$.price', '$.USD') AS member FROM api_responses
    WHERE feed IN ('bitcoin', 'gold') AND status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
offers AS (
    SELECT if(feed = 'gold', 'gold', 'btc') AS type, response_id, fetched_at,
        CASE WHEN feed = 'bitcoin' THEN exchange WHEN json_type(body, '$.symbol') = 'VARCHAR' THEN body ->> '$.symbol' END
            AS series,
        date_trunc('hour', if(feed = 'gold', logical_time, fetched_at)) AS missing_hour,
        if(json_type(body, member) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (body ->> member)::DOUBLE, NULL) AS price
    FROM accepted
),
winners AS (
    FROM offers WHERE price >= 0
    QUALIFY row_number() OVER (PARTITION BY type, series, missing_hour ORDER BY fetched_at, response_id) = 1
)
SELECT type, series, missing_hour, if(response_id IS NULL, 'open', 'filled') AS status, response_id, price
FROM missed LEFT JOIN winners USING (type, series, missing_hour)
