-- One raw row per bitcoin response whose body is a JSON object.
WITH accepted AS MATERIALIZED (
    SELECT * FROM api_responses
    WHERE feed = 'bitcoin' AND status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
SELECT response_id,
    if(json_type(body, '$.USD') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (body ->> '$.USD')::DOUBLE, NULL) AS usd,
    if(json_type(body, '$.THB') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (body ->> '$.THB')::DOUBLE, NULL) AS thb,
    date_trunc('second', fetched_at) AS create_at_bi, exchange
FROM accepted
