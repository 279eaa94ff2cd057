-- From each refresh, the first event by which both feeds have delivered again.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY exchange ORDER BY emitted_at, event_id) AS n
    FROM (SELECT DISTINCT * FROM feed_events WHERE exchange IS NOT NULL AND feed IN ('bitcoin', 'gold'))
),
runs AS (
    SELECT DISTINCT exchange, 0::BIGINT AS run_number, 0::BIGINT AS first_n, 0::BIGINT AS last_n FROM numbered
    UNION ALL
    SELECT r.exchange, r.run_number + 1, r.last_n + 1,
        greatest(min(n) FILTER (feed = 'bitcoin'), min(n) FILTER (feed = 'gold'))
    FROM runs r JOIN numbered e ON e.exchange = r.exchange AND e.n > r.last_n
    GROUP BY r.exchange, r.run_number, r.last_n
    HAVING min(feed) <> max(feed)
)
SELECT r.exchange, run_number, firing.event_id, firing.emitted_at AS triggered_at,
    opening.emitted_at AS waiting_since, last_n - first_n + 1 AS event_count
FROM runs r
JOIN numbered firing ON firing.exchange = r.exchange AND firing.n = last_n
JOIN numbered opening ON opening.exchange = r.exchange AND opening.n = first_n
