-- Every top-level member and JSON type that each feed sent.
WITH accepted AS MATERIALIZED (
    SELECT * FROM api_responses
    WHERE status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
members AS (
    SELECT feed, fetched_at, m.key AS member, m.type AS kind
    FROM accepted, json_each(body) m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
)
SELECT feed, member,
    CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    CASE feed WHEN 'bitcoin' THEN member IN ('USD', 'THB')
        WHEN 'exchange_rate' THEN member IN ('disclaimer', 'license', 'timestamp', 'base', 'rates')
        WHEN 'gold' THEN member <> 'create_at_bi' AND member IN (SELECT column_name FROM (DESCRIBE raw_gold))
        ELSE false END AS is_declared,
    count(*) AS response_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
GROUP BY 1, 2, 3, 4
