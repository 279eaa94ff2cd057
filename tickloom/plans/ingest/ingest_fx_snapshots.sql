-- The latest answer of each load second, rate by rate.
WITH accepted AS MATERIALIZED (
    SELECT * FROM api_responses
    WHERE feed = 'exchange_rate' AND status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
winners AS (
    SELECT *, json_keys(body, '$.rates') AS names FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY date_trunc('second', fetched_at) ORDER BY fetched_at DESC, response_id DESC) = 1
),
members AS (
    SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS currency FROM winners
)
SELECT strftime(timezone('UTC', fetched_at), 'exchange_rate_%Y-%m-%d_%H:%M:%S.parquet') AS snapshot_name,
    date_trunc('second', fetched_at) AS create_at_bi, response_id,
    if(json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT'), (body ->> '$.timestamp')::BIGINT, NULL) AS timestamp,
    body ->> '$.base' AS base, currency,
    TRY_CAST(json_extract(body, '$.rates."' || currency || '"')::VARCHAR AS DOUBLE) AS rate
FROM members
