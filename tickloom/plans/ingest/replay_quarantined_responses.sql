-- Where each response ends up after a strict load and a lenient replay.
WITH responses AS MATERIALIZED (
    SELECT *, CASE feed WHEN 'bitcoin' THEN 'USD' WHEN 'gold' THEN 'price' ELSE 'timestamp' END AS required,
        CASE WHEN status IS NULL OR status >= 400 THEN 'failed_call'
             WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END IS NOT TRUE THEN 'unreadable_body'
        END AS fault
    FROM api_responses WHERE feed IN ('bitcoin', 'gold', 'exchange_rate')
),
members AS (
    SELECT response_id, member.id AS place, member.key = required AS is_exact, member.type = 'VARCHAR' AS is_quoted,
        if(regexp_full_match(member.value ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'),
           (member.value ->> '$')::DOUBLE, NULL) AS number
    FROM responses, json_each(if(fault IS NULL, body, '{}')) member
    WHERE lower(member.key) = lower(required) AND strlen(member.key) = strlen(required)
),
numbers AS (
    SELECT response_id, arg_max_null(number, place) AS lenient,
        arg_max_null(if(is_quoted, NULL, number), place) FILTER (is_exact) AS strict
    FROM members GROUP BY response_id
)
SELECT response_id, feed,
    CASE WHEN strict IS NOT NULL THEN 'loaded' WHEN lenient IS NOT NULL THEN 'recovered' ELSE 'quarantined' END AS outcome,
    if(outcome = 'quarantined', coalesce(fault, 'schema_mismatch'), NULL) AS reason,
    coalesce(strict, lenient) AS required_value,
    if(outcome = 'quarantined', NULL, if(feed = 'gold', logical_time, date_trunc('second', fetched_at))) AS create_at_bi
FROM responses LEFT JOIN numbers USING (response_id)
