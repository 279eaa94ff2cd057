-- One raw row per gold response whose body is a JSON object. A quoted number fails its cast.
WITH accepted AS MATERIALIZED (
    SELECT * FROM api_responses
    WHERE feed = 'gold' AND status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
SELECT response_id,
    if(json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT'), (body ->> '$.timestamp')::BIGINT, NULL) AS timestamp,
    body ->> '$.metal' AS metal,
    body ->> '$.currency' AS currency,
    body ->> '$.exchange' AS exchange,
    body ->> '$.symbol' AS symbol,
    TRY_CAST((body -> '$.prev_close_price')::VARCHAR AS DOUBLE) AS prev_close_price,
    TRY_CAST((body -> '$.open_price')::VARCHAR AS DOUBLE) AS open_price,
    TRY_CAST((body -> '$.low_price')::VARCHAR AS DOUBLE) AS low_price,
    TRY_CAST((body -> '$.high_price')::VARCHAR AS DOUBLE) AS high_price,
    if(json_type(body, '$.open_time') IN ('BIGINT', 'UBIGINT'), (body ->> '$.open_time')::BIGINT, NULL) AS open_time,
    TRY_CAST((body -> '$.price')::VARCHAR AS DOUBLE) AS price,
    TRY_CAST((body -> '$.ch')::VARCHAR AS DOUBLE) AS ch,
    TRY_CAST((body -> '$.chp')::VARCHAR AS DOUBLE) AS chp,
    TRY_CAST((body -> '$.ask')::VARCHAR AS DOUBLE) AS ask,
    TRY_CAST((body -> '$.bid')::VARCHAR AS DOUBLE) AS bid,
    TRY_CAST((body -> '$.price_gram_24k')::VARCHAR AS DOUBLE) AS price_gram_24k,
    TRY_CAST((body -> '$.price_gram_22k')::VARCHAR AS DOUBLE) AS price_gram_22k,
    TRY_CAST((body -> '$.price_gram_21k')::VARCHAR AS DOUBLE) AS price_gram_21k,
    TRY_CAST((body -> '$.price_gram_20k')::VARCHAR AS DOUBLE) AS price_gram_20k,
    TRY_CAST((body -> '$.price_gram_18k')::VARCHAR AS DOUBLE) AS price_gram_18k,
    TRY_CAST((body -> '$.price_gram_16k')::VARCHAR AS DOUBLE) AS price_gram_16k,
    TRY_CAST((body -> '$.price_gram_14k')::VARCHAR AS DOUBLE) AS price_gram_14k,
    TRY_CAST((body -> '$.price_gram_10k')::VARCHAR AS DOUBLE) AS price_gram_10k,
    logical_time AS create_at_bi
FROM accepted
